"""Statistics checked against brute-force computations on small made-up shot tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clockline.operators import analysis as an


def _shots(spark, rows):
    return spark.createDataFrame(
        rows, "game_id string, Season long, shot_bucket string, margin_at_fga double, seconds_remaining double, net_pts_rest_of_quarter double"
    )


def _random_shots(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        window = bool(rng.integers(0, 2))
        s = float(rng.uniform(28, 38) if window else rng.uniform(0, 28))
        m = float(rng.integers(-15, 16))
        y = float(0.5 * window - 0.1 * m + 0.02 * s + rng.normal())
        rows.append((f"g{i % 37}", 2010 + i % 3, "two_for_one_window" if window else "patient_late", m, s, y))
    return rows


def test_adjusted_effect_matches_lstsq(spark):
    rows = _random_shots(spark)
    got = {r.term: r.coefficient for r in an.adjusted_bucket_effect(_shots(spark, rows)).collect()}
    x = np.array([[1.0, 1.0 if r[2] == "two_for_one_window" else 0.0, r[3], r[4]] for r in rows])
    beta = np.linalg.lstsq(x, np.array([r[5] for r in rows]), rcond=None)[0]
    assert [got[t] for t in an.REGRESSION_TERMS] == pytest.approx(list(beta), rel=1e-8, abs=1e-9)


def test_adjusted_effect_undetermined_gives_no_rows(spark):
    rows = [(f"g{i}", 2010, "patient_late", float(i % 3), float(i), 1.0) for i in range(10)]
    assert an.adjusted_bucket_effect(_shots(spark, rows)).count() == 0
    assert an.adjusted_bucket_effect(_shots(spark, [])).count() == 0


def test_welch_matches_numpy(spark):
    rows = _random_shots(spark)
    r = an.bucket_mean_difference(_shots(spark, rows)).collect()[0]
    w = np.array([x[5] for x in rows if x[2] == "two_for_one_window"])
    l = np.array([x[5] for x in rows if x[2] == "patient_late"])
    a, b = w.var(ddof=1) / len(w), l.var(ddof=1) / len(l)
    assert r.mean_diff == pytest.approx(w.mean() - l.mean())
    assert r.t_stat == pytest.approx((w.mean() - l.mean()) / np.sqrt(a + b))
    assert r.welch_df == pytest.approx((a + b) ** 2 / (a * a / (len(w) - 1) + b * b / (len(l) - 1)))


def test_quantiles_within_rank_tolerance(spark):
    rows = _random_shots(spark, n=2000)
    got = {r.shot_bucket: r for r in an.approx_swing_quantiles(_shots(spark, rows)).collect()}
    for bucket, r in got.items():
        values = np.sort([x[5] for x in rows if x[2] == bucket])
        n = len(values)
        for name, p in an.QUANTILES.items():
            rank = np.searchsorted(values, r[name], side="left") + 1
            assert abs(rank - np.ceil(p * n)) <= 0.01 * n + 1


def test_bootstrap_is_stable_under_repartitioning(spark):
    shots = _shots(spark, _random_shots(spark))
    one = an.bootstrap_mean_difference(shots, replicates=200).collect()[0]
    two = an.bootstrap_mean_difference(shots.repartition(5), replicates=200).collect()[0]
    assert one.n_games == 111 and one.n_replicates == 200
    assert one.ci_low == pytest.approx(two.ci_low) and one.ci_high == pytest.approx(two.ci_high)
    assert one.ci_low < one.mean_diff < one.ci_high


def test_approx_distinct_games_close(spark):
    events = spark.range(20000).select(
        (F.col("id") % 3 + 2010).alias("Season"), F.format_string("%010d", F.col("id") % 5000).alias("game_id"))
    for r in an.approx_distinct_games(events).collect():
        exact = events.where(F.col("Season") == r.Season).select("game_id").distinct().count()
        assert abs(r.approx_games - exact) <= 0.05 * exact


def test_bootstrap_error_matches_analytic_error(spark):
    # Shots drawn independently, so resampling games should reproduce the
    # textbook standard error of a difference of two means.
    rows = _random_shots(spark, n=3000, seed=11)
    rows = [(f"g{i}", r[1], r[2], r[3], r[4], r[5]) for i, r in enumerate(rows)]
    r = an.bootstrap_mean_difference(_shots(spark, rows), replicates=400).collect()[0]
    w = np.array([x[5] for x in rows if x[2] == "two_for_one_window"])
    l = np.array([x[5] for x in rows if x[2] == "patient_late"])
    analytic = np.sqrt(w.var(ddof=1) / len(w) + l.var(ddof=1) / len(l))
    assert r.mean_diff == pytest.approx(w.mean() - l.mean())
    assert abs(r.std_error / analytic - 1) < 0.2
