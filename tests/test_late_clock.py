"""The late-clock chain on two hand-built games (made up for the test), plus rule checks.

Game A (2025) walks every clock and distance boundary; game B (2010) has a
free throw after the last shot that moves the final score.
"""

import pytest
from pyspark.sql import functions as F

from clockline.operators.cleaning import clean_feed
from clockline.operators.conform import MissingColumnsError, conform_schema
from clockline.operators.outcomes import attach_period_end, labelled_shots, period_end_scores
from clockline.operators.summaries import bucket_summary, bucket_summary_exact, report_table, attempt_total
from clockline.params import DEFAULT_PARAMS
from clockline.schemas import RAW_FEED_SCHEMA

A, B = ("0042400101", 2025), ("0040900101", 2010)
# game, period, actionNumber, clock, isFieldGoal, actionType, location, scoreHome, scoreAway, shotDistance
GOLDEN = [
    (A, 1, 1, "PT12M00.00S", 0, "period", "", "0", "0", None),
    (A, 1, 2, "PT00M38.10S", 1, "Missed Shot", "h", "", "", 20),
    (A, 1, 3, "PT00M38.00S", 1, "Made Shot", "h", "2", "0", 10),
    (A, 1, 4, "PT00M28.00S", 1, "Missed Shot", "v", "", "", 25),
    (A, 1, 5, "PT00M27.90S", 1, "Made Shot", "v", "2", "3", 24),
    (A, 1, 6, "PT00M10.00S", 0, "Free Throw", "h", "3", "3", None),
    (A, 1, 7, "PT00M03.00S", 1, "Missed Shot", "h", "", "", 60),
    (A, 1, 8, "PT00M02.90S", 1, "Missed Shot", "v", "", "", 35),
    (A, 1, 9, "PT00M02.00S", 1, "Missed Shot", "v", "", "", 36),
    (A, 1, 10, "PT00M00.00S", 1, "Made Shot", "h", "5", "3", None),
    (A, 2, 11, "PT00M35.00S", 1, "Missed Shot", "h", "", "", 12),
    (A, 2, 12, "PT30.5S", 1, "Made Shot", "v", "5", "5", 5),
    (A, 2, 13, "0:20", 1, "Made Shot", "h", "7", "5", 3),
    (A, 2, 14, "PT00M15.00S", 1, "Missed Shot", "", "", "", 8),
    (A, 2, 15, "PT00M12.00S", None, "Missed Shot", "h", "", "", 8),
    (A, 2, 16, "PT00M00.00S", 0, "period", "", "", "", None),
    (A, 5, 17, "PT00M30.00S", 1, "Made Shot", "h", "9", "5", 2),
    (A, 5, 18, "PT00M05.00S", 1, "Made Shot", "v", "9", "8", 26),
    (B, 4, 1, "PT00M33.00S", 1, "Made Shot", "v", "90", "92", 1),
    (B, 4, 2, "PT00M04.00S", 0, "Free Throw", "v", "90", "93", None),
]


def raw_rows(spark, rows):
    data = [
        (g[0], g[1], an, p, clock, 0, "", 0, fg, at, "", sh, sa, loc, at, dist)
        for (g, p, an, clock, fg, at, loc, sh, sa, dist) in rows
    ]
    return spark.createDataFrame(data, RAW_FEED_SCHEMA)


@pytest.fixture()
def golden(spark):
    return clean_feed(raw_rows(spark, GOLDEN))


def _stats(df):
    return {r["shot_bucket"]: r for r in df.collect()}


def test_golden_regulation(golden):
    exact = _stats(bucket_summary_exact(labelled_shots(golden)))
    approx = _stats(bucket_summary(labelled_shots(golden)))
    late, window = exact["patient_late"], exact["two_for_one_window"]
    assert (late.fga_count, window.fga_count) == (4, 4)
    assert late.mean_net_margin_delta == pytest.approx(-0.75)
    assert late.std_net_margin_delta == pytest.approx(1.920286, abs=1e-6)
    assert window.mean_net_margin_delta == pytest.approx(-0.25)
    assert window.std_net_margin_delta == pytest.approx(1.089725, abs=1e-6)
    assert late.median_net_margin_delta == -1.0 and approx["patient_late"].median_net_margin_delta == -2.0
    assert window.median_net_margin_delta == 0.0 and approx["two_for_one_window"].median_net_margin_delta == 0.0


def test_golden_with_overtime(golden):
    params = DEFAULT_PARAMS.with_(regulation_only=False)
    exact = _stats(bucket_summary_exact(labelled_shots(golden, params)))
    assert exact["patient_late"].fga_count == 5
    assert exact["patient_late"].mean_net_margin_delta == pytest.approx(-0.6)
    assert exact["patient_late"].std_net_margin_delta == pytest.approx(1.743560, abs=1e-6)
    assert exact["two_for_one_window"].mean_net_margin_delta == pytest.approx(-0.8)
    assert exact["two_for_one_window"].std_net_margin_delta == pytest.approx(1.469694, abs=1e-6)


def test_swings_per_shot(golden):
    got = {(r.game_id, r.action_number): (r.shot_bucket, r.net_pts_rest_of_quarter)
           for r in labelled_shots(golden).collect()}
    assert got == {
        (A[0], 3): ("two_for_one_window", 0.0), (A[0], 4): ("two_for_one_window", 0.0),
        (A[0], 5): ("patient_late", -3.0), (A[0], 7): ("patient_late", 2.0),
        (A[0], 8): ("patient_late", -2.0), (A[0], 10): ("patient_late", 0.0),
        (A[0], 12): ("two_for_one_window", -2.0), (B[0], 1): ("two_for_one_window", 1.0),
    }


def test_overlapping_thresholds_favour_window(golden):
    params = DEFAULT_PARAMS.with_(min_late=30)
    buckets = {r.action_number: r.shot_bucket for r in labelled_shots(golden, params).collect() if r.game_id == A[0]}
    assert buckets[3] == "two_for_one_window" and buckets[12] == "two_for_one_window"


def test_period_end_ties_and_null_keys(spark):
    rows = spark.createDataFrame(
        [
            ("g", 1, 5, 10.0, 8.0), ("g", 1, 5, 12.0, 7.0), ("g", 1, None, 99.0, 99.0),
            ("h", 1, 3, None, 4.0), ("h", 1, 3, 1.0, None),
            (None, 1, 9, 1.0, 1.0), ("g", None, 9, 1.0, 1.0),
        ],
        "game_id string, period long, action_number long, score_home_ff double, score_away_ff double",
    )
    got = {(r.game_id, r.period): (r.end_home, r.end_away) for r in period_end_scores(rows).collect()}
    assert got == {("g", 1): (12.0, 7.0), ("h", 1): (1.0, None)}
    attached = attach_period_end(rows).collect()
    assert len(attached) == 5 and all(r.game_id is not None and r.period is not None for r in attached)


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("g", 1)], "Game_ID string, period long")
    with pytest.raises(MissingColumnsError) as err:
        conform_schema(df)
    assert "score_home_ff" in str(err.value) and "location" in str(err.value) and "game_id" not in err.value.missing


def test_no_shots_gives_no_rows(spark, golden):
    empty = labelled_shots(golden.where(F.lit(False)))
    assert bucket_summary(empty).count() == 0
    assert attempt_total(bucket_summary(empty)).collect()[0].total_fga == 0


def test_report_labels_and_rounding(spark):
    summary = spark.createDataFrame(
        [("patient_late", 3, 0.03125, 0.5, None), ("other", 1, -0.03125, 1.0, 2.0)],
        "shot_bucket string, fga_count long, mean_net_margin_delta double, median_net_margin_delta double, std_net_margin_delta double",
    )
    rows = {r.bucket_label: r for r in report_table(summary).collect()}
    assert rows["patient_late (0-3 ≤ 35 ft, 3-27)"].mean_net_margin_delta == 0.0313
    assert rows["other"].mean_net_margin_delta == -0.0313
    assert rows["patient_late (0-3 ≤ 35 ft, 3-27)"].std_net_margin_delta is None


def test_swapping_sides_changes_nothing(spark, golden):
    swapped = golden.select(
        *[c for c in golden.columns if c not in ("score_home", "score_away", "score_home_ff", "score_away_ff", "location")],
        F.col("score_away").alias("score_home"), F.col("score_home").alias("score_away"),
        F.col("score_away_ff").alias("score_home_ff"), F.col("score_home_ff").alias("score_away_ff"),
        F.when(F.col("location") == "h", "v").when(F.col("location") == "v", "h").otherwise(F.col("location")).alias("location"),
    )
    assert bucket_summary_exact(labelled_shots(golden)).collect() == bucket_summary_exact(labelled_shots(swapped)).collect()
    assert bucket_summary_exact(labelled_shots(golden.repartition(7))).collect() == bucket_summary_exact(labelled_shots(golden)).collect()


def test_conform_prefers_game_id_and_union_keeps_keys_apart(spark, golden):
    both = golden.withColumn("Game_ID_copy", F.lit("other")).withColumnRenamed("Game_ID_copy", "Game_ID")
    conformed = conform_schema(both)
    assert {r.game_id for r in conformed.select("game_id").distinct().collect()} == {A[0], B[0]}
    from clockline.operators.conform import union_shards

    older = golden.withColumnRenamed("game_id", "Game_ID").drop("shot_distance")
    stacked = union_shards(golden, older).toDF(*[f"c{i}" for i in range(20)])
    rows = stacked.select("c0", "c19").distinct().collect()
    assert all((r.c0 is None) != (r.c19 is None) for r in rows)


def test_second_shot_rate_on_golden_games(golden):
    from clockline.operators.analysis import second_shot_rate

    rows = {r.Season: r for r in second_shot_rate(golden).collect()}
    # 2025: window shots 3 (h, later h shots follow), 4 (v, later v shots follow), 12 (v, none follow).
    assert (rows[2025].window_shots, rows[2025].with_second_shot) == (3, 2)
    assert rows[2025].mean_swing_with_second == pytest.approx(0.0)
    assert rows[2025].mean_swing_without_second == pytest.approx(-2.0)
    # 2010: the only later action of the shooting side is a free throw.
    assert (rows[2010].window_shots, rows[2010].with_second_shot) == (1, 0)


def test_late_range_covers_a_high_least_late_clock(spark):
    from clockline.operators.outcomes import late_clock_range
    from clockline.params import LateClockParams

    shots = spark.createDataFrame([(39.0,), (41.0,)], "seconds_remaining double")
    assert [r[0] for r in shots.where(late_clock_range(LateClockParams(min_late=40))).collect()] == [39.0]
