"""Catalog selection on a made-up listing with odd rows."""

from clockline.operators import catalog as ct
from clockline.params import SeasonRange


def _listing(spark):
    rows = [
        (2019, "Playoffs", "41800123"), (2019, "Playoffs", "0041800123"), (2019, "Playoffs", "0041800123"),
        (2019, "Playoffs", "12345678901"), (2019, "Playoffs", "41A00001"), (2019, "Playoffs", None),
        (2019, "Regular Season", "0021800001"), (2009, "Playoffs", "0040800001"), (2025, "Playoffs", "42400001"),
        (2025, "playoffs", "42400002"),
    ]
    return spark.createDataFrame(rows, "playoff_year long, season_type string, GAME_ID string")


def test_catalog_pads_collapses_and_filters(spark):
    got = sorted(tuple(r) for r in ct.game_catalog(_listing(spark)).collect())
    assert got == [(2019, "0041800123"), (2019, "12345678901"), (2025, "0042400001")]


def test_empty_seasons_and_labels(spark):
    catalog = ct.game_catalog(_listing(spark), SeasonRange(2008, 2026))
    assert [r.playoff_year for r in ct.empty_seasons(spark, catalog, SeasonRange(2008, 2011)).collect()] == [2008, 2010, 2011]
    labels = {r.game_id: r.season for r in ct.season_labels(catalog).collect()}
    assert labels["0040800001"] == "2008-09" and labels["0042400001"] == "2024-25"


def test_pending_fetchable_and_cap(spark):
    catalog = ct.game_catalog(_listing(spark))
    stored = spark.createDataFrame([(2019, "0041800123"), (2019, "41800123")], "Season long, game_id string")
    pending = ct.pending_games(catalog, stored)
    assert sorted(r.game_id for r in pending.collect()) == ["0042400001", "12345678901"]
    raw = spark.createDataFrame(
        [("0042400001", 2025)] * 3 + [("12345678901", 2018), ("0041800123", 2019)], "game_id string, playoff_year long"
    )
    fetchable = ct.fetchable_games(pending, raw)
    assert [tuple(r) for r in fetchable.collect()] == [(2025, "0042400001")]
    assert [tuple(r) for r in ct.capped_batch(catalog, 2).collect()] == [(2025, "0042400001"), (2019, "0041800123")]
    assert ct.capped_batch(catalog, 0).count() == ct.capped_batch(catalog, None).count() == 3
    status = {r.game_id: (r.status, r.feed_rows) for r in ct.ingest_status(catalog, stored, raw).collect()}
    assert status == {"0041800123": ("stored", 1), "0042400001": ("fetchable", 3), "12345678901": ("no_feed", 0)}
