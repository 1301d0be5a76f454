"""Clock, number, id and season parsing on hand-picked edge values."""

import pytest
from pyspark.sql import functions as F

from clockline.functions import clock_to_seconds, lenient_double, padded_game_id, season_label


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clock_examples(spark):
    values = ["PT11M43.00S", "PT00M39.20S", "PT39.20S", "\tPT00M03.00Sx", " PT00M03.00S ", None, "", "0:20",
              "xPT1S", "PT12M", "PT1H2M3S", "PT1.2.3S", "pt01M00.00S", "PT.S"]
    got = _apply(spark, values, clock_to_seconds)
    assert got[:5] == [703.0, 39.2, 39.2, 3.0, 3.0]
    assert got[5:] == [None] * 9


def test_lenient_scores(spark):
    values = [" 7 ", "1e2", "12.0", "", "x", "NaN", "1d", None, "-3", ".5", "\t8\t", "Infinity"]
    assert _apply(spark, values, lenient_double) == [7.0, 100.0, 12.0, None, None, None, None, None, -3.0, 0.5, 8.0, None]


def test_padded_game_id(spark):
    values = ["42400101", "0042400101", "12345678901", "abc", "4.2", None, "-5"]
    assert _apply(spark, values, padded_game_id) == ["0042400101", "0042400101", "12345678901", None, None, None, None]


@pytest.mark.parametrize("year,label", [(2000, "1999-00"), (2010, "2009-10"), (2025, "2024-25")])
def test_season_label(spark, year, label):
    assert _apply(spark, [year], season_label, "long") == [label]
