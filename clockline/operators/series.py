"""Playoff series: which games two teams played in a year, and how the series stood before each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clockline.functions import padded_game_id
from clockline.operators.catalog import game_catalog
from clockline.operators.strength import game_results
from clockline.params import DEFAULT_SEASONS, SeasonRange

GAME = ["playoff_year", "game_id"]


def listed_matches(listing: DataFrame, seasons: SeasonRange = DEFAULT_SEASONS) -> DataFrame:
    """(playoff_year, game_id, game_date, home_team, away_team) of catalog games whose listing rows agree.

    'AAA vs. BBB' puts AAA at home and 'AAA @ BBB' BBB. Rows without such a
    text, with one team twice or without a valid date say nothing.
    """
    parts = lambda i: F.regexp_extract("MATCHUP", r"^(\S+) (vs\.|@) (\S+)$", i)
    at_home = parts(2) == "vs."
    date = F.when(F.col("GAME_DATE").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("GAME_DATE").try_cast("date"))
    rows = listing.where(F.col("season_type") == "Playoffs").select(
        F.col("playoff_year").cast("long").alias("playoff_year"), padded_game_id("GAME_ID").alias("game_id"), date.alias("game_date"),
        F.when(at_home, parts(1)).otherwise(parts(3)).alias("home_team"), F.when(at_home, parts(3)).otherwise(parts(1)).alias("away_team"),
    )
    match = F.struct("game_date", "home_team", "away_team")
    rows = rows.where("game_date is not null and home_team != '' and home_team != away_team")
    agreed = rows.groupBy(*GAME).agg(F.min(match).alias("match"), F.max(match).alias("other")).where("match = other")
    return agreed.join(game_catalog(listing, seasons), GAME, "left_semi").select(*GAME, "match.*")


def finished_games(events: DataFrame) -> DataFrame:
    """(Season, game_id) of games stored to the end: the greatest period is the fourth or later and its clock ran out."""
    end = F.max(F.struct("period", F.coalesce(F.col("seconds_remaining") == 0, F.lit(False)).alias("over")))
    return events.groupBy("Season", "game_id").agg(end.alias("end")).where("end.period >= 4 and end.over").select("Season", "game_id")


def playoff_series(listing: DataFrame, events: DataFrame, seasons: SeasonRange = DEFAULT_SEASONS) -> DataFrame:
    """Every listed game in its series: teams, score, its number, and both sides' wins before it.

    A series is all games of a year between the same two teams, in order of
    date and id. Unknown, unfinished and level games count as nobody's win.
    """
    scores = game_results(events).join(finished_games(events), ["Season", "game_id"], "left_semi")
    scores = scores.where("home_score is not null and away_score is not null").select(F.col("Season").alias("playoff_year"), "game_id", "home_score", "away_score")
    games = listed_matches(listing, seasons).join(scores, GAME, "left")
    first, second = F.least("home_team", "away_team"), F.greatest("home_team", "away_team")
    winner = F.when(F.col("home_score") > F.col("away_score"), F.col("home_team")).when(F.col("home_score") < F.col("away_score"), F.col("away_team"))
    games = games.withColumns({"first": first, "second": second, "winner": winner})
    order = Window.partitionBy("playoff_year", "first", "second").orderBy("game_date", "game_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    wins = {t: F.count_if(F.col("winner") == F.col(t)).over(earlier) for t in ("first", "second")}
    games = games.withColumns({"game_no": F.row_number().over(order).cast("long"), "first_wins": wins["first"], "second_wins": wins["second"]})
    home_first = F.col("home_team") == F.col("first")
    return games.select(
        *GAME, "game_date", "home_team", "away_team", "game_no", "home_score", "away_score",
        F.when(home_first, F.col("first_wins")).otherwise(F.col("second_wins")).alias("home_wins_before"),
        F.when(home_first, F.col("second_wins")).otherwise(F.col("first_wins")).alias("away_wins_before"),
    )
