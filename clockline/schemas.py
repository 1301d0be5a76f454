"""Declared schemas of the raw feed, the event table and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw action feed as fetched, one row per action (camelCase field names of the source).
RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("playoff_year", T.LongType()),
        T.StructField("actionNumber", T.LongType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("clock", T.StringType()),
        T.StructField("teamId", T.IntegerType()),
        T.StructField("teamTricode", T.StringType()),
        T.StructField("personId", T.IntegerType()),
        T.StructField("isFieldGoal", T.IntegerType()),
        T.StructField("actionType", T.StringType()),
        T.StructField("shotResult", T.StringType()),
        T.StructField("scoreHome", T.StringType()),
        T.StructField("scoreAway", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("shotDistance", T.IntegerType()),
    ]
)

# Event table: one cleaned row per action, in stored column order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("Season", T.LongType()),
        T.StructField("action_number", T.LongType()),
        T.StructField("period", T.LongType()),
        T.StructField("clock", T.StringType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_tricode", T.StringType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("is_field_goal", T.LongType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("shot_result", T.StringType()),
        T.StructField("score_home", T.DoubleType()),
        T.StructField("score_away", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("shot_distance", T.DoubleType()),
        T.StructField("seconds_remaining", T.DoubleType()),
        T.StructField("score_home_ff", T.DoubleType()),
        T.StructField("score_away_ff", T.DoubleType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Columns an event table must carry to be analysed ("game_id" may be spelled "Game_ID").
REQUIRED_EVENT_COLUMNS = [
    "game_id",
    "action_number",
    "period",
    "seconds_remaining",
    "score_home_ff",
    "score_away_ff",
    "is_field_goal",
    "action_type",
    "location",
]

# Per-bucket statistics of the margin swing.
SUMMARY_COLUMNS = [
    "shot_bucket",
    "fga_count",
    "mean_net_margin_delta",
    "std_net_margin_delta",
    "median_net_margin_delta",
]

WINDOW_BUCKET = "two_for_one_window"
LATE_BUCKET = "patient_late"
