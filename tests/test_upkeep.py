"""Compacting a store, changing its season range, and the listing stream."""

import os

from pyspark.sql import functions as F

from clockline.operators import catalog as ct
from clockline.operators.cleaning import clean_feed
from clockline.params import SeasonRange
from clockline.plans import catalog, upkeep
from clockline.plans.tables import event_store, read_table
from clockline.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from clockline.sources import store as st
from clockline.streaming import listing_stream as ls
from tests.helpers import same_rows


def contents(df):
    return sorted(map(str, df.select(*EVENT_COLUMNS).collect()))


def test_compacted_store_has_the_same_rows_in_fewer_files(spark, sf001, scratch):
    every = event_store(spark, sf001)
    busy = every.groupBy("Season").agg(F.count_distinct("game_id").alias("n")).orderBy(F.desc("n"), "Season").limit(3).collect()
    seasons = sorted(r.Season for r in busy)
    rows = every.where(F.col("Season").isin(seasons)).persist()
    old = f"{scratch}/old"
    rows.withColumns({"year": F.col("Season"), "part": F.col("game_id")}).repartition(8, "part").write.partitionBy("year", "part").parquet(old)
    # A damaged file, made up for the test, in a season of its own and one beside good files.
    for folder in ("year=2030/part=1", f"year={seasons[0]}/part=x"):
        os.makedirs(f"{old}/{folder}")
        with open(f"{old}/{folder}/cut.parquet", "wb") as f:
            f.write(b"PAR1 cut short")
    os.makedirs(f"{scratch}/store")
    for year in (*seasons, 2030):
        os.rename(f"{old}/year={year}", f"{scratch}/store/Season={year}")
    store, first, second = (f"{scratch}/{n}" for n in ("store", "first", "second"))
    files = sorted(p for p, _, names in os.walk(store) for _ in names)
    summary = {r.Season: r for r in upkeep.compact_event_store(spark, store, first).collect()}
    assert sorted(p for p, _, names in os.walk(store) for _ in names) == files
    assert set(summary) == set(seasons)
    for season, r in summary.items():
        own = rows.where(F.col("Season") == season)
        assert (r.n_rows, r.n_games) == (own.count(), own.select("game_id").distinct().count())
        assert 1 <= r.files_after < r.files_before
    assert contents(upkeep.read_compacted_store(spark, first)) == contents(rows) == contents(st.scan_event_store(spark, first))
    assert {r.path for r in spark.read.parquet(f"{first}/{upkeep.LEFT_OUT}").collect()} == {f"Season={seasons[0]}/part=x/cut.parquet", "Season=2030/part=1/cut.parquet"}
    one = next(os.path.join(p, n) for p, _, names in os.walk(first) for n in names if n.endswith(".parquet") and "playoff_year" in p)
    assert [(f.name, f.dataType) for f in spark.read.parquet(one).schema] == [(f.name, f.dataType) for f in EVENT_SCHEMA]
    again = {r.Season: (r.n_games, r.n_rows) for r in upkeep.compact_event_store(spark, first, second).collect()}
    assert again == {s: (r.n_games, r.n_rows) for s, r in summary.items()}


def test_season_range_removes_and_adds_games(spark, sf001, scratch):
    listing, raw = read_table(spark, sf001, "game_listing"), read_table(spark, sf001, "raw_actions")
    stored, narrow = event_store(spark, sf001), SeasonRange(2014, 2016)
    first = upkeep.store_for_range(spark, stored, listing, raw, f"{scratch}/first", narrow)
    kept = stored.where("Season between 2014 and 2016")
    wanted = ct.game_catalog(listing, narrow).join(kept.selectExpr("Season as playoff_year", "game_id"), ct.GAME_KEYS, "left_anti")
    added = clean_feed(raw.join(wanted, ct.GAME_KEYS, "left_semi"))
    assert added.count() > 0 and contents(first) == contents(kept.union(added.select(*EVENT_COLUMNS)))
    second = upkeep.store_for_range(spark, first, listing, raw, f"{scratch}/second", narrow)
    assert contents(second) == contents(first)
    wider = upkeep.store_for_range(spark, second, listing, raw, f"{scratch}/wider", SeasonRange(2013, 2016))
    back = ct.fetchable_games(ct.game_catalog(listing, SeasonRange(2013, 2013)), raw)
    assert {r.game_id for r in wider.where("Season = 2013").select("game_id").distinct().collect()} == {r.game_id for r in back.collect()}
    assert upkeep.store_for_range(spark, stored, listing, raw, f"{scratch}/none", SeasonRange(1990, 1991)).count() == 0


def test_listing_stream_in_any_order_and_batches(spark, sf001, scratch):
    listing, raw = read_table(spark, sf001, "game_listing"), read_table(spark, sf001, "raw_actions")
    want = [tuple(r) for r in catalog.ingest_status(spark, sf001).collect()]
    ct.feed_row_counts(raw).write.parquet(f"{scratch}/counts")
    counts, stored = spark.read.parquet(f"{scratch}/counts"), catalog.table_keys(spark, sf001)
    for order in ("a", "b"):
        source, games, status, checkpoint = (f"{scratch}/{order}-{n}" for n in ("source", "games", "status", "checkpoint"))
        for k in range(3):
            listing.where(F.pmod(F.xxhash64(F.lit(order), "*"), F.lit(3)) == k).repartition(2).write.mode("append").parquet(source)
            stream = spark.readStream.schema(listing.schema).option("maxFilesPerTrigger", 1 if order == "a" else 9).parquet(source)
            ls.start_listing_updates(stream, games, status, stored, counts, checkpoint).awaitTermination()
        assert same_rows([tuple(r) for r in ls.read_listing_status(spark, status).collect()], want)
        assert same_rows([tuple(r) for r in ls.read_listed_games(spark, games).collect()], [r[:2] for r in want])


def test_a_replayed_listing_batch_adds_nothing(spark, sf001, scratch):
    listing = read_table(spark, sf001, "game_listing")
    counts = ct.feed_row_counts(read_table(spark, sf001, "raw_actions"))
    handle = ls.listing_handler(spark, f"{scratch}/games", f"{scratch}/status", catalog.table_keys(spark, sf001), counts, SeasonRange())
    early, late = listing.where("playoff_year < 2016"), listing.where("playoff_year > 2012")
    for batch, number in ((early, 0), (late, 1), (late, 1), (early, 2)):
        handle(batch, number)
    assert same_rows([tuple(r) for r in ls.read_listing_status(spark, f"{scratch}/status").collect()], [tuple(r) for r in catalog.ingest_status(spark, sf001).collect()])
