"""Damaged table files, kept good rows, and the streaming jobs, on small made-up feeds."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clockline.params import DEFAULT_PARAMS
from clockline.operators import outcomes as oc
from clockline.operators.cleaning import clean_feed
from clockline.plans import analysis, feed
from clockline.plans.tables import read_table
from clockline.sources import workspace
from clockline.sources.store import read_event_store

START = datetime(2024, 5, 1, 20)


def action(number, clock, home, away, hours=0.0, kind="Rebound", period=1, game="0042300001", side=""):
    """One made-up raw action; scores are text as in the feed."""
    return {
        "game_id": game, "playoff_year": 2024, "actionNumber": number, "period": period, "clock": clock,
        "teamId": 1, "teamTricode": "AAA", "personId": 1, "isFieldGoal": int("Shot" in kind), "actionType": kind,
        "subType": "", "shotResult": "", "scoreHome": home, "scoreAway": away, "location": side, "description": "",
        "playerName": "", "shotDistance": 10, "xLegacy": 0, "yLegacy": 0, "received_at": START + timedelta(hours=hours),
    }


@pytest.fixture(scope="module")
def raw_schema(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "raw_actions").schema


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)


def test_comparison_leaves_out_damaged_files(spark, sf001, scratch):
    store = spark.read.parquet(f"{sf001}/stored_events.parquet")
    parts = store.repartition(3, "game_id")
    parts.write.parquet(f"{scratch}/stored_events.parquet")
    spark.read.parquet(f"{sf001}/legacy_events.parquet").write.parquet(f"{scratch}/legacy_events.parquet")
    folder = f"{scratch}/stored_events.parquet"
    cut = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))[0]
    rest = spark.read.parquet(folder).where(~F.endswith("_metadata.file_path", F.lit(cut)))
    rest.write.parquet(f"{scratch}/rest/stored_events.parquet")
    spark.read.parquet(f"{sf001}/legacy_events.parquet").write.parquet(f"{scratch}/rest/legacy_events.parquet")
    with open(f"{folder}/{cut}", "r+b") as f:
        f.truncate(os.path.getsize(f"{folder}/{cut}") // 2)
    spark.catalog.clearCache()
    got = analysis.late_clock_comparison(spark, scratch).select("shot_bucket", "fga_count").collect()
    assert got == analysis.late_clock_comparison(spark, f"{scratch}/rest").select("shot_bucket", "fga_count").collect()


def test_good_rows_are_kept_beside_the_quarantine(spark, raw_schema, scratch):
    rows = [action(1, "PT11M00.00S", "0", "0"), action(None, "PT10M00.00S", "2", "0"), action(3, "0:20", "2", "0")]
    frame(spark, raw_schema, rows).write.parquet(f"{scratch}/raw_actions.parquet")
    bad = feed.quarantine_bad_rows(spark, scratch, f"{scratch}/bad", f"{scratch}/good")
    assert bad.count() == 2
    good = spark.read.parquet(f"{scratch}/good")
    assert good.columns == raw_schema.names and [r.actionNumber for r in good.collect()] == [1]


def test_only_a_missing_path_counts_as_no_store_yet(spark, scratch):
    with pytest.raises(AnalysisException) as missing:
        spark.read.parquet(f"{scratch}/none")
    workspace.raise_unless_missing(missing.value)
    with pytest.raises(AnalysisException) as other:
        spark.range(1).select("nothing")
    with pytest.raises(AnalysisException):
        workspace.raise_unless_missing(other.value)


def test_late_bound_beyond_the_window_keeps_its_shots():
    wide = DEFAULT_PARAMS.with_(min_late=40)
    assert "40.0" in str(oc.late_clock_range(wide))
