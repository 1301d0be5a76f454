"""Store writes and reads, mixed-schema scans, damaged files, JSON feed lines and feed checks."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clockline.operators.cleaning import clean_feed, clean_games
from clockline.operators.quality import duplicate_action_keys, duplicate_feed_rows, listing_anomalies
from clockline.plans import analysis, ingest
from clockline.schemas import EVENT_COLUMNS
from clockline.sources import feed as fd
from clockline.sources import store as st
from tests.test_late_clock import GOLDEN, raw_rows


def test_write_replaces_only_written_games(spark, scratch):
    root = os.path.join(scratch, "store")
    events = clean_feed(raw_rows(spark, GOLDEN))
    st.write_event_store(events, root)
    back = st.read_event_store(spark, root)
    assert back.count() == len(GOLDEN)
    assert {r.game_id for r in back.select("game_id").distinct().collect()} == {"0042400101", "0040900101"}
    # Rewrite game B alone with one row: A is untouched, B is replaced.
    st.write_event_store(events.where(F.col("game_id") == "0040900101").limit(1), root)
    st.write_event_store(events.where(F.lit(False)), root)
    counts = {r.game_id: r["count"] for r in st.read_event_store(spark, root).groupBy("game_id").count().collect()}
    assert counts == {"0042400101": 18, "0040900101": 1}


def test_a_stored_game_is_one_file_and_reading_changes_no_setting(spark, scratch):
    root, setting = os.path.join(scratch, "store"), "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(setting)
    st.write_event_store(clean_feed(raw_rows(spark, GOLDEN)), root)
    files = [name for _, _, names in os.walk(root) for name in names if "part-" in name]
    assert len(files) == 2 and st.read_event_store(spark, root).count() == len(GOLDEN)
    assert spark.conf.get(setting) == before


def test_stacked_tables_can_be_written(spark, sf001, scratch):
    stacked = analysis.union_shards(spark, sf001)
    stacked.write.parquet(f"{scratch}/stacked")
    back = stacked.sparkSession.read.parquet(f"{scratch}/stacked")
    assert back.columns == [*EVENT_COLUMNS, "Game_ID"] and back.exceptAll(stacked).isEmpty()
    assert back.count() == stacked.count() == back.where("game_id is null").count() + back.where("Game_ID is null").count()
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_bulk_load_appends(spark, scratch):
    root = os.path.join(scratch, "bulk")
    events = clean_feed(raw_rows(spark, GOLDEN))
    st.append_by_season(events, root)
    st.append_by_season(events, root)
    assert st.read_season_store(spark, root).count() == 2 * len(GOLDEN)


def _write_file(path, table):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def test_scan_mixed_and_damaged_files(spark, scratch):
    # A store made up for the test: two generations of files plus an emptied
    # file, a deliberately truncated one and a leftover partial write.
    root = os.path.join(scratch, "files")
    events = clean_feed(raw_rows(spark, GOLDEN)).toPandas()
    a = events[events.game_id == "0042400101"]
    b = events[events.game_id == "0040900101"]
    _write_file(f"{root}/Season=2025/Game_ID=0042400101/part-0.parquet", pa.Table.from_pandas(a, preserve_index=False))
    older = b.drop(columns=["shot_distance"]).rename(columns={"game_id": "Game_ID"})
    for c in ("score_home", "score_away", "score_home_ff", "score_away_ff"):
        older[c] = older[c].astype("Int64")
    _write_file(f"{root}/Season=2010/Game_ID=0040900101/part-0.parquet", pa.Table.from_pandas(older, preserve_index=False))
    os.makedirs(f"{root}/Season=2010/Game_ID=0040900103")
    open(f"{root}/Season=2010/Game_ID=0040900103/part-0.parquet", "wb").close()
    data = open(f"{root}/Season=2025/Game_ID=0042400101/part-0.parquet", "rb").read()
    os.makedirs(f"{root}/Season=2010/Game_ID=0040900107")
    open(f"{root}/Season=2010/Game_ID=0040900107/part-0.parquet", "wb").write(data[: len(data) // 2])
    open(f"{root}/Season=2010/Game_ID=0040900101/part-0.parquet.partial", "wb").write(b"leftover")

    health = st.shard_health(spark, root)
    rows = {r.path: r for r in health.collect()}
    assert set(rows) == {
        "Season=2025/Game_ID=0042400101/part-0.parquet", "Season=2010/Game_ID=0040900101/part-0.parquet",
        "Season=2010/Game_ID=0040900103/part-0.parquet", "Season=2010/Game_ID=0040900107/part-0.parquet",
    }
    assert [p for p, r in sorted(rows.items()) if not r.readable] == [
        "Season=2010/Game_ID=0040900103/part-0.parquet", "Season=2010/Game_ID=0040900107/part-0.parquet"]
    scanned = st.scan_event_store(spark, root, health)
    assert scanned.columns == EVENT_COLUMNS and scanned.count() == len(GOLDEN)
    b_rows = scanned.where(F.col("game_id") == "0040900101").collect()
    assert all(r.shot_distance is None for r in b_rows) and {r.score_away for r in b_rows} == {92.0, 93.0}
    cov = st.dataset_coverage(scanned, health).collect()[0]
    assert (cov.n_games, cov.season_from, cov.season_to, cov.n_seasons, cov.skipped_corrupt_parquet) == (2, 2010, 2025, 2, 2)
    assert [r.path for r in st.skipped_sample(health).collect()] == [
        "Season=2010/Game_ID=0040900103/part-0.parquet", "Season=2010/Game_ID=0040900107/part-0.parquet"]


def test_scan_fails_without_readable_files(spark, scratch):
    # The only file is emptied on purpose.
    root = os.path.join(scratch, "bad")
    os.makedirs(f"{root}/Season=2010/Game_ID=0040900103")
    open(f"{root}/Season=2010/Game_ID=0040900103/part-0.parquet", "wb").close()
    with pytest.raises(st.NoReadableFilesError):
        st.scan_event_store(spark, root)


def test_scan_raw_feed_lines(spark):
    # Lines made up for the test, covering each way a line can be rejected.
    lines = [
        '{"gameId":"0041700001","playoffYear":2018,"actionNumber":"7","period":" 1 ","clock":"PT11M37.00S","scoreHome":"0","x":1}',
        '{"gameId":"0041700001","playoffYear":"2018","actionNumber":8.5,"period":1.0,"teamId":"abc","personId":1.5e1,"shotDistance":"7.0"}',
        '{"gameId":"0041700001","playoffYear":2018,"actionNumber":9,"per',
        "", "null", "{}", "<html>error</html>", '{"playoffYear":2018,"actionNumber":1}',
    ]
    df = spark.createDataFrame([("f.jsonl", i + 1, l) for i, l in enumerate(lines)], "source_file string, line_no long, line string")
    accepted, rejected = fd.scan_raw_feed(df)
    rows = {r.line_no: r for r in accepted.collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].actionNumber, rows[1].period, rows[1].scoreHome) == (7, 1, "0")
    assert rows[2].playoff_year == 2018 and rows[2].actionNumber is None and rows[2].teamId is None
    assert (rows[2].period, rows[2].personId, rows[2].shotDistance) == (1, 15, None)
    assert {r.line_no: r.reason for r in rejected.collect()} == {
        3: "malformed", 4: "malformed", 5: "malformed", 6: "missing_key", 7: "malformed", 8: "missing_key"}


def test_read_feed_files_numbers_lines(spark, scratch):
    path = os.path.join(scratch, "feed", "2018")
    os.makedirs(path)
    with open(os.path.join(path, "0041700001.jsonl"), "w") as f:
        f.write('{"gameId":"0041700001","playoffYear":2018}\n\n{"gameId":"0041700001","playoffYear":2018}\n')
    lines = fd.read_feed_lines(spark, scratch)
    assert {r.source_file for r in lines.collect()} == {"feed/2018/0041700001.jsonl"}
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [
        (1, '{"gameId":"0041700001","playoffYear":2018}'), (2, ""), (3, '{"gameId":"0041700001","playoffYear":2018}')]


def test_repeats_and_conflicts(spark):
    raw = spark.createDataFrame(
        [("g", 1, 1, "a"), ("g", 1, 1, "a"), ("g", 1, 1, "a"), ("g", 1, 2, "b"), ("g", 1, 2, "c"), (None, 1, 2, "c")],
        "game_id string, period int, actionNumber long, clock string",
    ).withColumn("received_at", F.lit(None).cast("timestamp"))
    assert [(r.actionNumber, r.copies) for r in duplicate_feed_rows(raw).collect()] == [(1, 3)]
    assert [(r.actionNumber, r.distinct_rows) for r in duplicate_action_keys(raw).collect()] == [(2, 2)]


def test_listing_anomalies_first_rule(spark):
    rows = [(2015, "Playoffs", "0041400001", 1), (2015, "Playoffs", "0041400001", 1), (2015, "Playoffs", "0041400001", 1),
            (2015, "Playoffs", None, 2), (2015, "Regular Season", "41400002", 3), (2015, "Playoffs", "41400003", 4),
            (2015, "Playoffs", "41400003", 4)]
    listing = spark.createDataFrame(rows, "playoff_year long, season_type string, GAME_ID string, TEAM_ID long")
    got = sorted((r.GAME_ID or "", r.anomaly) for r in listing_anomalies(listing).collect())
    assert got == [("", "null_id"), ("0041400001", "repeated"), ("0041400001", "repeated"),
                   ("41400002", "not_playoffs"), ("41400003", "unpadded"), ("41400003", "unpadded")]


def test_ingest_json_files(spark, scratch):
    from clockline.plans.ingest import ingest_json_files

    folder = os.path.join(scratch, "feed", "2018")
    os.makedirs(folder)
    # Feed lines made up for the test; the third is cut short.
    with open(os.path.join(folder, "0041700001.jsonl"), "w") as f:
        f.write('{"gameId":"0041700001","playoffYear":2018,"actionNumber":1,"period":1,"clock":"PT12M00.00S","scoreHome":"0","scoreAway":"0"}\n')
        f.write('{"gameId":"0041700001","playoffYear":2018,"actionNumber":"2","period":1,"clock":"PT11M40.00S","scoreHome":"2","scoreAway":""}\n')
        f.write('{"gameId":"0041700001","playoffYear":2018,"actionNum')
    store, quarantine = os.path.join(scratch, "store"), os.path.join(scratch, "quarantine")
    counts = ingest_json_files(spark, os.path.join(scratch, "feed"), store, quarantine).collect()
    assert [(r.gameId, r.rowCount) for r in counts] == [("0041700001", 2)]
    stored = st.read_event_store(spark, store).orderBy("action_number").collect()
    assert [(r.action_number, r.score_home_ff, r.score_away_ff) for r in stored] == [(1, 0.0, 0.0), (2, 2.0, 0.0)]
    assert [r.line_no for r in spark.read.parquet(quarantine).collect()] == [3]


def test_line_numbers_across_file_splits(spark, scratch):
    folder = os.path.join(scratch, "feed", "2019")
    os.makedirs(folder)
    # A made-up feed file large enough to be read in several splits.
    body = "".join(f'{{"gameId":"0041800001","playoffYear":2019,"actionNumber":{i},"pad":"{"x" * 40}"}}\n' for i in range(1, 3001))
    with open(os.path.join(folder, "0041800001.jsonl"), "w") as f:
        f.write(body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        lines = fd.read_feed_lines(spark, os.path.join(scratch, "feed"))
        assert lines.rdd.getNumPartitions() >= 1
        got = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [n for n, _ in got] == list(range(1, 3001))
    assert all(f'"actionNumber":{n},' in line for n, line in got)


def test_scan_mixes_written_and_older_files(spark, scratch):
    root = os.path.join(scratch, "mixed")
    events = clean_feed(raw_rows(spark, GOLDEN))
    st.write_event_store(events.where(F.col("game_id") == "0042400101"), root)
    older = events.where(F.col("game_id") == "0040900101").toPandas().rename(columns={"game_id": "Game_ID"})
    _write_file(f"{root}/Season=2010/Game_ID=0040900101/part-0.parquet", pa.Table.from_pandas(older, preserve_index=False))
    health = st.shard_health(spark, root)
    assert health.where("readable").count() >= 2
    scanned = st.scan_event_store(spark, root, health)
    got = sorted((r.game_id, r.Season, r.action_number) for r in scanned.collect())
    want = sorted((r.game_id, r.Season, r.action_number) for r in events.collect())
    assert got == want


def test_quarantine_reasons_and_late_arrivals(spark):
    from datetime import datetime

    from clockline.operators.quality import late_arrivals, quarantine_bad_rows

    # Made-up feed rows: one good, one per broken rule, and rows arriving late.
    t0 = datetime(2024, 5, 1, 20, 0, 0)
    rows = [
        ("g1", 1, 1, "PT11M00.00S", t0), ("g1", None, 1, "PT11M00.00S", t0), ("g1", 2, None, "PT11M00.00S", t0),
        ("g1", 3, 1, "0:20", t0), ("g1", 4, 1, None, datetime(2024, 5, 1, 2, 0, 1)),
        ("g1", 5, 1, "PT1.2.3S", datetime(2024, 5, 2, 2, 0, 1)), ("g2", 1, 1, "PT00M01.00S", datetime(2024, 5, 9)),
    ]
    raw = spark.createDataFrame(rows, "game_id string, actionNumber long, period int, clock string, received_at timestamp")
    good, bad = quarantine_bad_rows(raw)
    assert good.count() == 2
    assert sorted(((r.actionNumber or 0), r.reason) for r in bad.collect()) == [
        (0, "null_action_number"), (2, "null_period"), (3, "bad_clock"), (4, "bad_clock"), (5, "bad_clock")]
    late = {(r.game_id, r.actionNumber): r.delay_seconds for r in late_arrivals(raw).collect()}
    # g1 first arrived at 02:00:01; rows at 20:00 are 18 h later, the row next day 24 h later.
    assert late[("g1", 5)] == 24 * 3600.0 and late[("g1", 1)] == 64799.0 and ("g2", 1) not in late


def test_manifest_keeps_latest_count(spark, scratch):
    root = os.path.join(scratch, "manifest")
    first = spark.createDataFrame([(2019, "0041800001", 10), (2019, "0041800002", 4)], "playoff_year long, gameId string, rowCount long")
    fd.write_manifest(first, root)
    fd.write_manifest(spark.createDataFrame([(2019, "0041800001", 12)], "playoff_year long, gameId string, rowCount long"), root)
    got = sorted(tuple(r) for r in fd.read_manifest(spark, root).collect())
    assert got == [(2019, "0041800001", 12), (2019, "0041800002", 4)]


def test_games_are_cleaned_and_stored_with_one_shuffle(spark, scratch, capsys):
    root, raw = os.path.join(scratch, "store"), raw_rows(spark, GOLDEN).repartition(3, F.rand(1))
    raw.write.parquet(f"{scratch}/raw")
    raw = spark.read.parquet(f"{scratch}/raw")
    clean_games(raw).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    ingest.replace_stored_games(raw, root)
    files = [name for _, _, names in os.walk(root) for name in names if "part-" in name]
    back, cleaned = st.read_event_store(spark, root), clean_feed(raw)
    assert len(files) == 2 and back.count() == len(GOLDEN)
    assert back.exceptAll(cleaned).isEmpty() and cleaned.exceptAll(back).isEmpty()
