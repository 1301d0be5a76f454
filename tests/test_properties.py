"""Properties checked on generated inputs against plain-Python statements of the same rules."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clockline.functions import clock_to_seconds, lenient_double
from clockline.operators.cleaning import forward_fill_scores

_CLOCK = re.compile(r"PT(?:([0-9]+)M)?([0-9.]+)S")
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def clock_rule(text):
    if text is None:
        return None
    m = _CLOCK.match(text.strip(" \t"))
    if not m:
        return None
    try:
        seconds = float(m.group(2))
    except ValueError:
        return None
    return int(m.group(1) or 0) * 60.0 + seconds


def number_rule(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\x0b")
    return float(t) if _NUMBER.fullmatch(t) else None


clock_parts = st.sampled_from(["PT", "pt", "P", "", "12", "0", "M", "3", ".", "5", "S", "s", "x", " ", "\t", ":", "H"])
clocks = st.lists(clock_parts, max_size=8).map("".join)
number_parts = st.sampled_from(["1", "0", "7", ".", "e", "E", "+", "-", " ", "\t", "x", "NaN", "d", "2"])
numbers = st.lists(number_parts, max_size=6).map("".join)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(clocks, st.none()), min_size=50, max_size=200))
def test_clock_parser_follows_the_grammar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clock_to_seconds("v")).collect()]
    assert all(_same(g, clock_rule(v)) for g, v in zip(got, values))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(numbers, st.none()), min_size=50, max_size=200))
def test_lenient_numbers_follow_the_grammar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_double("v")).collect()]
    assert all(_same(g, number_rule(v)) for g, v in zip(got, values))


def test_fill_is_idempotent(spark):
    from tests.test_late_clock import GOLDEN, raw_rows
    from clockline.operators.cleaning import normalize_feed

    once = forward_fill_scores(normalize_feed(raw_rows(spark, GOLDEN)))
    again = forward_fill_scores(
        once.drop("score_home", "score_away").withColumnRenamed("score_home_ff", "score_home")
        .withColumnRenamed("score_away_ff", "score_away")
    )
    a = sorted((r.game_id, r.action_number, r.score_home_ff, r.score_away_ff) for r in once.collect())
    b = sorted((r.game_id, r.action_number, r.score_home_ff, r.score_away_ff) for r in again.collect())
    assert a == b
