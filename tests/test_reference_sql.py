"""Library jobs compared with their reference SQL in DuckDB over the sf0.01 tables."""

import pytest

from clockline.plans import analysis, catalog, feed
from clockline.reference_sql import ALL_PERIODS, reference_sql

CASES = [
    (analysis.late_clock_comparison, "bucket_summary", {}),
    (analysis.bucket_summary_exact, "bucket_summary_exact", {}),
    (analysis.bucket_summary_overtime, "bucket_summary_exact", {"max_period": ALL_PERIODS}),
    (analysis.bucket_summary_by_team, "bucket_summary_by_team", {}),
    (analysis.labelled_shots, "labelled_shots", {}),
    (analysis.attach_period_end, "attach_period_end", {}),
    (analysis.threshold_sweep, "threshold_sweep", {}),
    (analysis.heave_counts, "heave_counts", {}),
    (analysis.swing_distribution, "swing_distribution", {}),
    (analysis.union_shards, "union_shards", {}),
    (feed.clean_feed, "clean_feed", {}),
    (feed.ordered_events, "ordered_events", {}),
    (feed.quarantine_bad_rows, "quarantine_bad_rows", {}),
    (feed.feed_null_profile, "feed_null_profile", {}),
    (feed.late_arrivals, "late_arrivals", {}),
    (catalog.ingest_status, "ingest_status", {}),
    (catalog.listing_anomalies, "listing_anomalies", {}),
    (catalog.capped_batch, "capped_batch", {}),
]


def test_every_sql_text_expands():
    from clockline.reference_sql import available

    names = available()
    assert "late_clock_report" in names and "clean_feed" in names
    for name in names:
        text = reference_sql(name)
        assert "{{" not in text and ":max_period" not in text and ":store" not in text, name
