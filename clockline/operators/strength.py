"""Final results of stored games, and team ratings that allow for who played whom."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAME = ["Season", "game_id"]
#: Mean rating of teams that games link.
AVERAGE = 100.0


def _only_team(side: str) -> Column:
    """The one team that acts for a side; null if there is none or more than one."""
    team = F.when((F.col("location") == side) & (F.col("team_id") != 0), F.col("team_id"))
    return F.when(F.min(team) == F.max(team), F.min(team))


def game_results(events: DataFrame) -> DataFrame:
    """(Season, game_id, home_team, away_team, home_score, away_score) of every game, overtime included.

    The score is that of the greatest row by period, action number and filled
    scores, nulls lowest. A side's team is null unless exactly one acts for it.
    One aggregate with partial results per task; repeated rows change nothing.
    """
    last = F.max(F.struct("period", "action_number", "score_home_ff", "score_away_ff"))
    games = events.groupBy(*GAME).agg(_only_team("h").alias("home_team"), _only_team("v").alias("away_team"), last.alias("last"))
    return games.select(*GAME, "home_team", "away_team", F.col("last.score_home_ff").alias("home_score"), F.col("last.score_away_ff").alias("away_score"))


def least_squares_ratings(home: np.ndarray, away: np.ndarray, games: np.ndarray, margin: np.ndarray, teams: int) -> np.ndarray:
    """Ratings r that minimise the squares of (margin - r[home] + r[away]) over all games, with mean zero in every linked group.

    Pairs come with their number of games and summed margins. Conjugate
    gradients over the list of pairs: no team-by-team matrix is built. Started
    from zero, every step keeps each linked group's sum at zero.
    """

    def balance(pairs: np.ndarray) -> np.ndarray:
        return np.bincount(home, pairs, teams) - np.bincount(away, pairs, teams)

    ratings, rest = np.zeros(teams), balance(margin)
    step, size = rest.copy(), rest @ rest
    enough = 1e-20 * max(size, 1.0)
    for _ in range(20 * teams + 100):
        if size <= enough:
            break
        along = balance(games * (step[home] - step[away]))
        length = size / (step @ along)
        ratings, rest = ratings + length * step, rest - length * along
        size, before = rest @ rest, size
        step = rest + size / before * step
    return ratings


def team_strength_ratings(events: DataFrame) -> DataFrame:
    """(Season, team_id, games, rating): how many points a team is better than the average of its linked group, plus 100.

    Each season stands alone. Games without a final score or without two
    different teams are left out. Spark adds up games and margins per pair of
    teams first, so a season's task gets no more rows than it has pairings.
    """
    results = game_results(events).where("home_score is not null and away_score is not null and home_team != away_team")
    pairs = results.groupBy("Season", "home_team", "away_team").agg(F.count("*").alias("n"), F.sum(F.col("home_score") - F.col("away_score")).alias("margin"))

    def rate(season: pa.Table) -> pa.Table:
        ends = np.concatenate([season["home_team"].to_numpy(), season["away_team"].to_numpy()])
        teams, at = np.unique(ends, return_inverse=True)
        n, (home, away) = season["n"].to_numpy(), at.reshape(2, -1)
        ratings = AVERAGE + least_squares_ratings(home, away, n, season["margin"].to_numpy(), len(teams))
        games = np.bincount(home, n, len(teams)) + np.bincount(away, n, len(teams))
        columns = [pa.array([season["Season"][0].as_py()] * len(teams), pa.int64()), pa.array(teams), pa.array(games.astype(np.int64)), pa.array(ratings)]
        return pa.table(columns, ["Season", "team_id", "games", "rating"])

    return pairs.groupBy("Season").applyInArrow(rate, "Season long, team_id long, games long, rating double")
