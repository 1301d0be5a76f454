"""Chances of winning and matched shots, on hand-written rows and on the sample tables."""

import math
import os

from pyspark.sql import functions as F

from clockline.operators.matching import matched_shot_comparison
from clockline.operators.win_chances import win_probability
from clockline.plans import games
from clockline.reference_sql import reference_sql
from clockline.schemas import EVENT_SCHEMA, LATE_BUCKET, WINDOW_BUCKET
from tests.helpers import duck_rows, same_rows

SHOT = "game_id string, location string, period long, margin_at_fga double, shot_distance double, shot_bucket string, net_pts_rest_of_quarter double"


def test_matched_shots_of_the_same_game_and_side(spark):
    def shot(bucket, swing, period=1, margin=0.0, distance=10.0, side="h", game="g"):
        return (game, side, period, margin, distance, bucket, swing)

    rows = [
        shot(WINDOW_BUCKET, 3.0), shot(WINDOW_BUCKET, 3.0),  # a repeat counts
        shot(LATE_BUCKET, 1.0, 2, 5.0, 15.0), shot(LATE_BUCKET, 0.0, 3, -5.0, 5.0), shot(LATE_BUCKET, 0.0, 3, -5.0, 5.0),
        shot(LATE_BUCKET, 90.0), shot(LATE_BUCKET, 90.0, 2, 5.5), shot(LATE_BUCKET, 90.0, 2, 0.0, 16.0),  # own period, margin, distance
        shot(LATE_BUCKET, 90.0, 2, side="v"), shot(LATE_BUCKET, 90.0, 2, game="f"), shot(LATE_BUCKET, -2.0, 2, distance=None),
        shot(WINDOW_BUCKET, 0.0, 4, distance=None), shot(WINDOW_BUCKET, 50.0, 4, 40.0),  # an unknown distance; no match
    ]
    got = matched_shot_comparison(spark.createDataFrame(rows, SHOT)).collect()
    late = (2 * (1 / 3) - 2) / 3
    assert same_rows(got, [(4, 3, 2.0, late, 2.0 - late)])
    for none in ([], rows[-1:]):
        assert matched_shot_comparison(spark.createDataFrame(none, SHOT)).collect() == [(len(none), 0, None, None, None)]


def test_matched_shots_equal_their_sql(spark, sf001):
    assert same_rows(games.matched_shot_comparison(spark, sf001).collect(), duck_rows(sf001, reference_sql("matched_shot_comparison")))


def action(game, number, home, away, left=0.0, period=4):
    return {"game_id": game, "Season": 2024, "period": period, "action_number": number, "seconds_remaining": left, "score_home_ff": home, "score_away_ff": away}


def chances(spark, rows):
    events = spark.createDataFrame([tuple(r.get(f.name) for f in EVENT_SCHEMA) for r in rows], EVENT_SCHEMA)
    return {(r.game_id, r.action_number): (r.home_won, r.home_win_probability) for r in win_probability(events).collect()}


def test_a_chance_depends_on_the_present_and_on_other_games(spark):
    others = [action("a", 1, 10.0, 8.0, 700.0, 1), action("a", 9, 90.0, 80.0), action("b", 1, 5.0, 8.0, 700.0, 1), action("b", 9, 70.0, 80.0)]
    early = [
        action("g", 1, 9.0, 2.0, 700.0, 1), action("g", 2, None, None, 650.0, 1), action("g", 3, 9.0, 2.0, None, 1),
        action("g", 4, 9.0, 2.0, float("nan"), None), action("g", 5, 9.0, 2.0, -3.0, 40),
    ]
    early[-1]["period"] = 2
    seen = []
    for last in ([action("g", 9, 99.0, 50.0)], [action("g", 9, 50.0, 99.0)], [action("g", 9, 50.0, 50.0)], [action("g", 9, 9.0, 5.0, 3.0)], []):
        got = chances(spark, others + early + last)
        assert all(0 < p < 1 for _, p in got.values())
        seen.append(([got["g", i][1] for i in range(1, 6)], got["g", 1][0]))
    assert all(p == seen[0][0] for p, _ in seen)
    assert [won for _, won in seen] == [True, False, None, None, None]
    assert seen[0][0][1] == 0.5  # no score: one of two other games was won at home


def test_without_other_winners_there_is_no_chance(spark):
    got = chances(spark, [action("g", 1, 1.0, 0.0), action("f", 1, 1.0, 0.0, period=3)])
    assert got == {("g", 1): (True, None), ("f", 1): (None, got["f", 1][1])} and 0 < got["f", 1][1] < 1
    assert chances(spark, []) == {}


def test_chances_tell_winners_better_than_their_share(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    rows = games.win_probability_model(spark, tables)
    assert rows.count() == sum(spark.read.parquet(f"{tables}/{t}.parquet").count() for t in ("stored_events", "legacy_events"))
    p = F.col("home_win_probability")
    loss, share, least, most = rows.where("home_won is not null").agg(
        F.avg(-F.log(F.when(F.col("home_won"), p).otherwise(1 - p))), F.avg(F.col("home_won").cast("int")), F.min(p), F.max(p)
    ).first()
    assert 0 < least < most < 1
    assert loss < 0.7 * -(share * math.log(share) + (1 - share) * math.log(1 - share))
