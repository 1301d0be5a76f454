"""Possessions, team ratings, shot quality and refresh previews on hand-written rows and on the sample tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clockline.operators.possessions import hold_or_shoot, possession_log
from clockline.operators.refresh import merged_games, refresh_preview
from clockline.operators.series import playoff_series
from clockline.operators.shot_quality import shot_quality
from clockline.operators.strength import game_results, least_squares_ratings, team_strength_ratings
from clockline.plans import games
from clockline.reference_sql import reference_sql
from clockline.schemas import EVENT_SCHEMA
from tests.helpers import duck_rows, same_rows


def events(spark, rows):
    """Made-up event rows; columns that a row does not name are null."""
    defaults = {"game_id": "0042300001", "Season": 2024, "period": 1, "is_field_goal": 0}
    return spark.createDataFrame([tuple((defaults | r).get(f.name) for f in EVENT_SCHEMA) for r in rows], EVENT_SCHEMA)


def ball(number, side, left=None, kind="Missed Shot", **more):
    return {"action_number": number, "location": side, "action_type": kind, "seconds_remaining": left} | more


def test_possessions_alternate(spark):
    rows = [
        ball(1, "h", 700.0), ball(2, "v", 690.0, "Rebound"), ball(3, "h", 680.0), ball(3, "h", 680.0),  # a repeat; the rebound breaks nothing
        ball(4, "v", None, "Turnover"), ball(6, "h", 600.0, "Free Throw"), ball(6, "v", 599.0), ball(7, "x", 1.0), ball(None, "h", 2.0),
        ball(1, "v", 5.0, period=5), ball(1, "v", 5.0, period=None),
    ]
    got = sorted(tuple(r) for r in possession_log(events(spark, rows)).collect())
    game = "0042300001"
    assert got == [
        (game, 1, 1, "h", 1, 3, 700.0, 680.0), (game, 1, 2, "v", 4, 4, None, None), (game, 1, 3, "h", 6, 6, 600.0, 600.0),
        (game, 1, 4, "v", 6, 6, 599.0, 599.0), (game, 5, 1, "v", 1, 1, 5.0, 5.0),
    ]


@pytest.mark.parametrize("name", ["possession_log", "refresh_preview"])
def test_jobs_equal_their_sql(spark, sf001, name):
    got = getattr(games, name)(spark, sf001)
    rows = [tuple(r) for r in got.collect()]
    assert rows and same_rows(rows, duck_rows(sf001, f"SELECT {', '.join(got.columns)} FROM ({reference_sql(name)}) q"))


def test_refresh_preview_tells_added_removed_and_changed_actions(spark):
    def row(number, text="a", game="g1", distance=1.0, season=2024):
        return (season, game, 1, number, text, distance)

    schema = "Season long, game_id string, period long, action_number long, description string, shot_distance double"
    feed = [row(1), row(1), row(2), row(3, "A"), row(None, None), row(5), row(6), row(6, "b"), row(1, game="new"), row(9, season=2023)]
    stored = [row(1), row(2, distance=None), row(3), row(None, None), row(None, None), row(4), row(6), row(1, game="old"), row(8, season=2022)]
    got = refresh_preview(spark.createDataFrame(feed, schema), spark.createDataFrame(stored, schema)).collect()
    assert {(r.game_id, r.Season, r.action_number): r.change for r in got} == {
        ("g1", 2024, 2): "changed", ("g1", 2024, 3): "changed", ("g1", 2024, 4): "removed", ("g1", 2024, 5): "added", ("g1", 2024, 6): "changed",
    }
    assert len(got) == 5
    assert refresh_preview(spark.createDataFrame([], schema), spark.createDataFrame(stored, schema)).count() == 0


def game(number, season, home, away, home_score, away_score):
    """The last actions of a made-up game; a later row of no team holds the final score."""
    own = {"game_id": f"00{number}", "Season": season, "period": 4}
    scores = {"score_home_ff": home_score, "score_away_ff": away_score}
    return [
        ball(1, "h", team_id=home, **own), ball(2, "v", team_id=away, **own), ball(2, "v", team_id=away, **own),
        ball(3, "h", team_id=0, **own), ball(8, "", kind="period", **own, **scores), ball(None, "h", team_id=home, **own),
    ]


def test_ratings_equal_an_exact_solver_in_every_linked_group(spark):
    draw = np.random.default_rng(2)
    played, rows = [], []
    for season, teams in ((2020, 6), (2021, 12)):
        for number in range(40):
            a, b = draw.choice(teams, 2, replace=False)
            if season == 2021 and a // 6 != b // 6:
                continue  # two groups that never meet
            scores = draw.integers(80, 120, 2).astype(float).tolist()
            played.append((season, int(a) + 1, int(b) + 1, *scores))
            rows += game(f"{season}{number}", season, int(a) + 1, int(b) + 1, *scores)
    rows += game("x1", 2020, 1, 1, 90.0, 80.0) + game("x2", 2020, 1, 2, None, 80.0) + game("x3", 2020, 1, None, 9.0, 8.0)
    got = {(r.Season, r.team_id): (r.games, r.rating) for r in team_strength_ratings(events(spark, rows)).collect()}
    for season in (2020, 2021):
        own = [p for p in played if p[0] == season]
        teams = sorted({t for p in own for t in p[1:3]})
        a = np.zeros((len(own), len(teams)))
        for i, (_, h, v, *_s) in enumerate(own):
            a[i, teams.index(h)], a[i, teams.index(v)] = 1, -1
        want = 100 + np.linalg.pinv(a) @ np.array([p[3] - p[4] for p in own])
        for team, rating in zip(teams, want):
            n, found = got.pop((season, team))
            assert n == sum(team in p[1:3] for p in own) and abs(found - rating) < 1e-6
    assert not got


def test_ratings_of_a_long_chain_of_teams():
    teams = 400
    home, away = np.arange(teams - 1), np.arange(1, teams)
    ratings = least_squares_ratings(home, away, np.ones(teams - 1), np.ones(teams - 1), teams)
    assert np.allclose(ratings[:-1] - ratings[1:], 1, atol=1e-4) and abs(ratings.sum()) < 1e-6


def test_final_score_is_that_of_the_greatest_row(spark):
    rows = game("1", 2020, 5, 6, 90.0, 91.0) + [ball(1, "h", team_id=5, game_id="001", Season=2020, period=5, score_home_ff=99.0, score_away_ff=98.0)]
    r = game_results(events(spark, rows)).first()
    assert (r.home_team, r.away_team, r.home_score, r.away_score) == (5, 6, 99.0, 98.0)


def test_shot_quality_is_better_than_the_overall_share(spark, sf001):
    rows = games.shot_quality_model(spark, sf001).collect()
    share = sum(r.made for r in rows) / len(rows)
    loss = lambda p, made: -math.log(p if made else 1 - p)
    assert len(rows) >= 4000 and all(0 < r.make_probability < 1 for r in rows)
    assert sum(loss(r.make_probability, r.made) for r in rows) < sum(loss(share, r.made) for r in rows)
    for near, far in ((0, 10), (22, 100)):
        own = [r for r in rows if r.shot_distance is not None and near <= r.shot_distance < far]
        assert abs(sum(r.make_probability - r.made for r in own) / len(own)) < 0.05


def test_a_shot_is_not_judged_by_its_own_game(spark):
    def shots(outcomes):
        return events(spark, [
            ball(i, "h", left, kind, game_id=g, is_field_goal=1, shot_distance=d) for i, (g, d, left, kind) in enumerate(outcomes)
        ])

    made, missed = "Made Shot", "Missed Shot"
    odd = [("a", None, None, made), ("a", float("nan"), 1.0, made), ("a", -3.0, 900.0, made), ("a", 80.0, 2.0, made)]
    others = [("b", 2.0, 30.0, made), ("b", 2.0, 31.0, missed), ("c", 2.0, 32.0, missed)]
    first = {r.action_number: r for r in shot_quality(shots(odd + others)).collect()}
    changed = {r.action_number: r for r in shot_quality(shots([(g, d, s, missed) for g, d, s, _ in odd] + others)).collect()}
    assert len(first) == 7
    assert all(first[i].make_probability == changed[i].make_probability and first[i].made != changed[i].made for i in range(4))
    assert first[4].make_probability != changed[4].make_probability
    assert all(r.make_probability is None for r in shot_quality(shots(odd)).collect())
    assert shot_quality(events(spark, []).where(F.lit(False))).count() == 0


def test_hold_or_shoot(spark):
    def score(number, left, home, away, **more):
        return ball(number, "", left, "period", score_home_ff=home, score_away_ff=away, **more)

    rows = [
        # Early: h shoots at 30 s, v answers, h has one more turn; h gains 2 - 3 net.
        score(1, 60.0, 10.0, 10.0), ball(2, "v", 50.0, score_home_ff=10.0, score_away_ff=10.0), ball(3, "h", 30.0), ball(3, "h", 30.0), ball(4, "v", 15.0), ball(5, "h", 2.0), score(6, 0.0, 12.0, 13.0),
        # Held: v loses the ball at 4 s.
        score(1, 60.0, 1.0, 0.0, period=2), ball(2, "v", 4.0, "Turnover", period=2), score(3, 0.0, 1.0, 0.0, period=2),
        # No known score before the decision.
        ball(1, "v", 4.0, period=3), score(3, 0.0, 1.0, 0.0, period=3),
    ]
    got = {r.choice: tuple(r)[1:] for r in hold_or_shoot(events(spark, rows)).collect()}
    assert got == {"early": (1, -1.0, 0.0, 1.0), "held": (1, 0.0, 0.0, 0.0)}


def test_series_stand_before_each_game(spark):
    def listed(number, date, match, year=2024, kind="Playoffs"):
        return (year, kind, str(42300000 + number), date, match)

    listing = spark.createDataFrame([
        listed(1, "2024-04-20", "AAA vs. BBB"), listed(1, "2024-04-20", "BBB @ AAA"), listed(2, "2024-04-22", "BBB @ AAA"),
        listed(3, "2024-04-25", "BBB vs. AAA"), listed(4, "2024-04-27", "AAA @ BBB"), listed(5, "2024-04-21", "AAA vs. CCC"),
        listed(6, "2024-05-01", "AAA vs. BBB"), listed(6, "2024-05-02", "AAA vs. BBB"),  # rows that disagree
        listed(7, "2024-13-01", "AAA vs. BBB"), listed(8, "2024-05-03", "AAA - BBB"), listed(9, "2024-05-03", "AAA vs. AAA"),
        listed(10, "2024-01-03", "AAA vs. BBB", kind="Regular Season"), (2024, "Playoffs", None, "2024-05-03", "AAA vs. BBB"),
    ], "playoff_year long, season_type string, GAME_ID string, GAME_DATE string, MATCHUP string")

    def played(number, home, away, period=4, left=0.0):
        return ball(9, "", left, "period", game_id=f"00{42300000 + number}", period=period, score_home_ff=home, score_away_ff=away)

    store = events(spark, [played(1, 90.0, 80.0), played(2, 70.0, 75.0), played(3, 99.0, 98.0, left=4.0), played(5, 1.0, 2.0, period=3)])
    got = {int(r.game_id) - 42300000: tuple(r)[3:] for r in playoff_series(listing, store).collect()}
    assert got == {
        1: ("AAA", "BBB", 1, 90.0, 80.0, 0, 0), 2: ("AAA", "BBB", 2, 70.0, 75.0, 1, 0), 3: ("BBB", "AAA", 3, None, None, 1, 1),
        4: ("BBB", "AAA", 4, None, None, 1, 1), 5: ("AAA", "CCC", 1, None, None, 0, 0),
    }


def test_late_actions_complete_a_game(spark):
    def row(number, home=None, text="old", game="0042300001", filled=None):
        return {"game_id": game, "action_number": number, "score_home": home, "score_home_ff": filled, "description": text}

    stored = events(spark, [row(1, 2.0), row(3, None), row(3, None), row(None), row(1, game="0042300002", filled=7.0)])
    feed = events(spark, [row(2, 5.0, "new"), row(2, 5.0, "new"), row(None, None, "new"), row(1, game="0042300003")])
    once = merged_games(stored, feed)
    got = sorted((r.action_number or 99, r.description, r.score_home_ff) for r in once.collect())
    assert got == [(1, "old", 2.0), (2, "new", 5.0), (2, "new", 5.0), (3, "old", 5.0), (3, "old", 5.0), (99, "new", 5.0)]
    assert sorted(map(str, merged_games(once, feed).collect())) == sorted(map(str, once.collect()))
