"""Turn the raw action feed into the event table.

normalize_feed renames and coerces fields, clock_seconds parses the period
clock, forward_fill_scores carries the last known score forward within each
game period, and clean_feed chains the three. All rows are kept: rows with
null keys, bad clocks or missing scores stay, with nulls where rules give them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clockline.functions import clock_to_seconds, lenient_double
from clockline.schemas import EVENT_COLUMNS, EVENT_SCHEMA

PERIOD_KEYS = ["game_id", "period"]
# The feed fields that the event table is made of; the others have no place in it.
FEED_FIELDS = (
    "game_id", "playoff_year", "actionNumber", "period", "clock", "teamId", "teamTricode", "personId", "isFieldGoal",
    "actionType", "shotResult", "scoreHome", "scoreAway", "location", "description", "shotDistance",
)


def _typed(name: str) -> str:
    return EVENT_SCHEMA[name].dataType.simpleString()


def normalize_feed(raw: DataFrame) -> DataFrame:
    """Map raw camelCase fields to event-table columns (without the derived ones).

    Numbers are cast to the event types; the field-goal flag defaults to 0;
    scores arrive as text and are read leniently (blank, 'NaN' or junk give null).
    Text columns are copied unchanged.
    """

    def num(src: str, dst: str) -> Column:
        return F.col(src).cast(_typed(dst)).alias(dst)

    return raw.select(
        F.col("game_id").cast("string").alias("game_id"),
        F.col("playoff_year").cast("long").alias("Season"),
        num("actionNumber", "action_number"),
        num("period", "period"),
        F.col("clock").alias("clock"),
        num("teamId", "team_id"),
        F.col("teamTricode").alias("team_tricode"),
        num("personId", "person_id"),
        F.coalesce(F.col("isFieldGoal").cast("long"), F.lit(0).cast("long")).alias("is_field_goal"),
        F.col("actionType").alias("action_type"),
        F.col("shotResult").alias("shot_result"),
        lenient_double("scoreHome").alias("score_home"),
        lenient_double("scoreAway").alias("score_away"),
        F.col("location").alias("location"),
        F.col("description").alias("description"),
        num("shotDistance", "shot_distance"),
    )


def with_clock_seconds(events: DataFrame, clock: str = "clock") -> DataFrame:
    """Add seconds_remaining, parsed from the clock text (null when unusable)."""
    return events.withColumn("seconds_remaining", clock_to_seconds(clock))


def play_order() -> list[Column]:
    """Play order inside a game period: action number, then both raw scores, nulls last.

    The scores break ties between repeated action numbers, so the order (and
    every value derived from it) does not depend on how rows are partitioned.
    """
    return [
        F.col("action_number").asc_nulls_last(),
        F.col("score_home").asc_nulls_last(),
        F.col("score_away").asc_nulls_last(),
    ]


def play_order_window(partition=PERIOD_KEYS) -> Window:
    return Window.partitionBy(*partition).orderBy(*play_order())


def forward_fill_scores(events: DataFrame) -> DataFrame:
    """Add score_home_ff and score_away_ff: the last known score so far in the game period.

    The fill restarts every period, never crosses games and leaves leading gaps
    null; rows with a null period get null filled values. One window over
    (game_id, period): the table is shuffled once, by game period. Data grows by
    games, so a period stays at a few hundred rows.
    """
    has_period = F.col("period").isNotNull()
    running = play_order_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumns(
        {
            "score_home_ff": F.when(has_period, F.last("score_home", ignorenulls=True).over(running)),
            "score_away_ff": F.when(has_period, F.last("score_away", ignorenulls=True).over(running)),
        }
    )


def clean_feed(raw: DataFrame) -> DataFrame:
    """Event table from the raw feed: normalized fields, clock seconds and filled scores."""
    # The clock is parsed after the fill's shuffle, where the work spreads over
    # every shuffle partition; the fill itself does not need it.
    filled = forward_fill_scores(normalize_feed(raw))
    return with_clock_seconds(filled).select(*EVENT_COLUMNS)


def clean_games(raw: DataFrame) -> DataFrame:
    """clean_feed with the rows of each game in one partition, ready to be stored by game.

    The scores are filled where the games lie, so the feed is shuffled once.
    """
    return clean_feed(raw.repartition("game_id"))


PLAY_SEQUENCE = ("period", "action_number", "score_home", "score_away", "clock", "action_type", "description")


def ordered_events(events: DataFrame) -> DataFrame:
    """Number each game's actions in play order (seq 1, 2, ...).

    Order: period, action number, both scores, clock, action type and
    description, each ascending with nulls last (text in byte order).
    """
    order = [F.col(c).asc_nulls_last() for c in PLAY_SEQUENCE]
    return events.withColumn("seq", F.row_number().over(Window.partitionBy("game_id").orderBy(*order)).cast("long"))
