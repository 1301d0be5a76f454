"""Ingest runs over the sf0.001 tables: selection, idempotence, replacement and the manifest."""

import os

import pytest
from pyspark.sql import functions as F

from clockline.operators.outcomes import labelled_shots
from clockline.operators.summaries import bucket_summary
from clockline.plans import catalog, ingest
from clockline.sources import feed as fd
from clockline.sources import store as st


def test_second_incremental_run_writes_nothing(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    store, manifest = os.path.join(scratch, "store"), os.path.join(scratch, "manifest")
    expected = catalog.fetchable_games(spark, tables).count()
    first = ingest.incremental_ingest(spark, tables, store, manifest).collect()[0].games_written
    second = ingest.incremental_ingest(spark, tables, store, manifest).collect()[0].games_written
    assert (first, second) == (expected, 0)
    written = st.read_event_store(spark, store)
    assert written.select("game_id").distinct().count() == expected
    assert written.where(F.length("game_id") != 10).count() == 0
    counts = fd.read_manifest(spark, manifest)
    assert counts.count() == expected and counts.where(F.length("gameId") != 10).count() == 0


def test_full_refresh_is_repeatable_and_replaces(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    store = os.path.join(scratch, "store")
    st.write_event_store(ingest.event_store(spark, tables), store)
    assert st.read_event_store(spark, store).count() > 0
    n1 = ingest.full_refresh_ingest(spark, tables, store).collect()[0].games_written
    after1 = st.read_event_store(spark, store).collect()
    n2 = ingest.full_refresh_ingest(spark, tables, store).collect()[0].games_written
    after2 = st.read_event_store(spark, store).collect()
    assert n1 == n2 and sorted(map(tuple, after1), key=repr) == sorted(map(tuple, after2), key=repr)
    # A rewritten game holds exactly its cleaned feed rows.
    raw = spark.read.parquet(os.path.join(tables, "raw_actions.parquet"))
    game = raw.select("playoff_year", "game_id").first()
    fed = raw.where((F.col("game_id") == game.game_id) & (F.col("playoff_year") == game.playoff_year)).count()
    stored = st.read_event_store(spark, store).where(
        (F.col("game_id") == game.game_id) & (F.col("Season") == game.playoff_year)).count()
    listed = catalog.game_catalog(spark, tables).where(
        (F.col("game_id") == game.game_id) & (F.col("playoff_year") == game.playoff_year)).count()
    if listed:
        assert stored == fed


def test_resumed_ingest_equals_uninterrupted_run(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    whole, resumed = os.path.join(scratch, "whole"), os.path.join(scratch, "resumed")
    total = ingest.incremental_ingest(spark, tables, whole, os.path.join(scratch, "m1")).collect()[0].games_written
    first = ingest.incremental_ingest(spark, tables, resumed, os.path.join(scratch, "m2"), max_games=2).collect()[0]
    rest = ingest.incremental_ingest(spark, tables, resumed, os.path.join(scratch, "m2")).collect()[0]
    assert first.games_written == min(2, total) and rest.games_written == total - first.games_written
    rows = lambda root: sorted(map(repr, st.read_event_store(spark, root).collect()))
    assert rows(whole) == rows(resumed)


def test_run_stopped_between_manifest_and_store_is_repeated(spark, data_dir, scratch, monkeypatch):
    tables = os.path.join(data_dir, "sf0.001")
    store, manifest = os.path.join(scratch, "store"), os.path.join(scratch, "manifest")

    def stop(*_):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(st, "write_event_store", stop)
        with pytest.raises(InterruptedError):
            ingest.incremental_ingest(spark, tables, store, manifest)
    recorded = sorted(map(tuple, fd.read_manifest(spark, manifest).collect()))
    again = ingest.incremental_ingest(spark, tables, store, manifest).collect()[0].games_written
    assert again == len(recorded) == catalog.fetchable_games(spark, tables).count() > 0
    assert sorted(map(tuple, fd.read_manifest(spark, manifest).collect())) == recorded
    counts = st.read_event_store(spark, store).groupBy("Season", "game_id").count().collect()
    assert sorted(map(tuple, counts)) == recorded


def test_leftovers_of_an_interrupted_write_are_ignored(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    store, manifest = os.path.join(scratch, "store"), os.path.join(scratch, "manifest")
    first = ingest.incremental_ingest(spark, tables, store, manifest, max_games=2).collect()[0].games_written
    # Leftovers made up for the test: a dead staging folder and a partial file of a game never finished.
    staging = os.path.join(store, ".spark-staging-dead", "Season=2099", "Game_ID=0049900001")
    os.makedirs(staging)
    open(os.path.join(staging, "part-0.parquet"), "wb").write(b"unfinished")
    partial = os.path.join(store, "Season=2099", "Game_ID=0049900002")
    os.makedirs(partial)
    open(os.path.join(partial, "part-0.parquet.partial"), "wb").write(b"unfinished")
    keys = {(r.Season, r.game_id) for r in st.list_store_files(spark, store).collect()}
    assert all(season != 2099 for season, _ in keys)
    assert st.read_event_store(spark, store).select("game_id").distinct().count() == first
    rest = ingest.incremental_ingest(spark, tables, store, manifest).collect()[0].games_written
    assert first + rest == catalog.fetchable_games(spark, tables).count()


def test_lines_that_are_not_one_json_object_are_set_aside(spark):
    from clockline.sources.feed import scan_raw_feed

    # Made-up lines; only the first is one complete JSON object.
    good = '{"gameId":"0041800001","playoffYear":2019}'
    lines = [good, good + " trailing", good + '{"x":1}', good + "]", good.replace('"', "'"), '{"gameId":"1","playoffYear":NaN}']
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string")
    accepted, rejected = scan_raw_feed(rows)
    assert [r.line_no for r in accepted.collect()] == [0]
    assert sorted(r.line_no for r in rejected.collect()) == [1, 2, 3, 4, 5]


def test_long_game_ids_keep_their_digits(spark):
    from pyspark.sql import functions as F

    from clockline.functions.parsing import padded_game_id

    rows = spark.createDataFrame([("41800123",), ("12345678901234567890",), ("0",), ("x1",), (None,)], "i string")
    assert [r[0] for r in rows.select(padded_game_id(F.col("i"))).collect()] == ["0041800123", "12345678901234567890", "0000000000", None, None]


def test_missing_store_files_are_an_error_and_damaged_ones_are_reported(scratch):
    import pandas as pd

    from clockline.sources.store import _probe_by_footer

    with open(f"{scratch}/cut.parquet", "wb") as f:
        f.write(b"PAR1 cut short")
    found = next(_probe_by_footer(scratch)([pd.DataFrame({"path": ["cut.parquet"], "size": [14]})]))
    assert found["readable"].tolist() == [False]
    with pytest.raises(FileNotFoundError):
        next(_probe_by_footer(scratch)([pd.DataFrame({"path": ["none.parquet"], "size": [14]})]))


def test_report_reads_stored_games_once_and_counts_them(spark, data_dir, scratch):
    tables, store = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "store")
    report = ingest.ingest_and_report(spark, tables, store_root=store)
    # The files of single games were read for a copy, not again by both sides of the comparison.
    assert not [f for f in report.inputFiles() if "Game_ID=" in f]
    events = ingest.event_store(spark, tables).union(st.read_event_store(spark, store))
    assert sorted(report.collect()) == sorted(bucket_summary(labelled_shots(events)).collect())
