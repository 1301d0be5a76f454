"""Physical plans: filters and columns reach the Parquet scan, and no Python runs in the flagship."""

from clockline.plans import analysis


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_flagship_plan_is_native_and_pushed_down(spark, sf001):
    plan = _plan(analysis.late_clock_comparison(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "EqualTo(is_field_goal,1)" in plan
    assert "In(action_type, [Made Shot,Missed Shot])" in plan
    assert "LessThanOrEqual(seconds_remaining,38.0)" in plan
    # The description text is never read for the analysis.
    assert "description" not in plan


def test_threshold_sweep_reads_the_store_once_per_side(spark, sf001):
    plan = _plan(analysis.threshold_sweep(spark, sf001))
    assert plan.count("FileScan parquet") == 4
    assert "LessThanOrEqual(seconds_remaining,40.0)" in plan
