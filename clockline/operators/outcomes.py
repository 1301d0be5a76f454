"""From stored events to labelled late-period shots.

The chain is: regulation_filter -> period_end_scores (last action of every
game period, whatever its type) -> shot_attempts -> shot_buckets ->
margin_swing. Period ends are found over all actions, after the scores were
filled and before any shot filter, because free throws and other actions can
move the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clockline.params import DEFAULT_PARAMS, LateClockParams
from clockline.schemas import LATE_BUCKET, WINDOW_BUCKET

PERIOD_KEYS = ["game_id", "period"]
SHOT_TYPES = ["Made Shot", "Missed Shot"]
SIDES = ["h", "v"]


def regulation_filter(events: DataFrame, regulation_only: bool = True) -> DataFrame:
    """Keep periods 1-4 (no lower bound; null periods drop) unless overtime is enabled."""
    if regulation_only:
        return events.where(F.col("period") <= 4)
    return events


def keyed_periods(events: DataFrame, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows of the analysed periods that belong to a known game and period."""
    return regulation_filter(events, params.regulation_only).where("game_id IS NOT NULL AND period IS NOT NULL")


def _last_action() -> Column:
    # Greatest row by action number, then filled home and away score; struct
    # ordering ranks a null field below any value, so ties and nulls resolve
    # the same way wherever the rows sit.
    return F.max(F.struct("action_number", "score_home_ff", "score_away_ff"))


def period_end_scores(events: DataFrame, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Final filled score of every (game_id, period): (game_id, period, end_home, end_away).

    An aggregate with map-side partial aggregation, so only one small row per
    period and map task is shuffled.
    """
    return (
        keyed_periods(events, params)
        .groupBy(*PERIOD_KEYS)
        .agg(_last_action().alias("last"))
        .select(
            *PERIOD_KEYS,
            F.col("last.score_home_ff").alias("end_home"),
            F.col("last.score_away_ff").alias("end_away"),
        )
    )


def attach_period_end(events: DataFrame, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Every analysed row with its period's end_home and end_away.

    The period ends are a partial aggregate (one small row per period); the
    join back is an equi-join on (game_id, period) whose right side has one row
    per key, so adaptive execution can split the rows of a very large period
    over several tasks.
    """
    return keyed_periods(events, params).join(period_end_scores(events, params), PERIOD_KEYS, "inner")


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def shot_predicate() -> Column:
    """A field-goal attempt with a side, a clock and a known score."""
    return F.expr(
        f"is_field_goal = 1 AND action_type IN ({_sql_list(SHOT_TYPES)}) AND location IN ({_sql_list(SIDES)})"
        " AND seconds_remaining IS NOT NULL AND score_home_ff IS NOT NULL AND score_away_ff IS NOT NULL"
    )


def shot_attempts(attached: DataFrame) -> DataFrame:
    """Field-goal attempts with a side, a clock, a known score and a known period end."""
    return attached.where(shot_predicate()).where("end_home IS NOT NULL AND end_away IS NOT NULL")


def _sql_value(v) -> str:
    # A threshold is a number or the SQL text of a column expression.
    return v if isinstance(v, str) else repr(float(v))


def bucket_expr(low, high, min_late, heave_ft, seconds="seconds_remaining", distance="shot_distance") -> Column:
    """Bucket label of a shot, or null when it is dropped (too early, negative or a heave).

    Thresholds may be numbers or SQL column expressions (such as 'g.window_low').
    Tested in order, so the window wins where thresholds overlap.
    """
    lo, hi, late, heave = (_sql_value(v) for v in (low, high, min_late, heave_ft))
    s, d = seconds, distance
    return F.expr(
        f"CASE WHEN {s} >= {lo} AND {s} <= {hi} THEN '{WINDOW_BUCKET}'"
        f" WHEN {s} >= {late} AND {s} < {lo} THEN '{LATE_BUCKET}'"
        f" WHEN {s} >= 0 AND {s} < {late} AND ({d} IS NULL OR {d} <= {heave}) THEN '{LATE_BUCKET}' END"
    )


def bucket_of(params: LateClockParams = DEFAULT_PARAMS) -> Column:
    """Bucket label of a shot under the given thresholds."""
    return bucket_expr(params.window_low, params.window_high, params.min_late, params.heave_ft)


def late_clock_range(params: LateClockParams = DEFAULT_PARAMS) -> Column:
    """A superset test of every bucket, simple enough to reach the Parquet scan."""
    upper = max(params.window_high, params.window_low, params.min_late)
    return F.expr(f"seconds_remaining >= 0 AND seconds_remaining <= {float(upper)!r}")


def shot_buckets(shots: DataFrame, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Label shots 'two_for_one_window' or 'patient_late' and drop the rest."""
    return shots.withColumn("shot_bucket", bucket_of(params)).where("shot_bucket IS NOT NULL")


def margin_swing(shots: DataFrame) -> DataFrame:
    """Shooting side's margin at the shot, at the period end, and the change.

    The at-shot margin uses the shot row's own filled score.
    """
    at_shot = "CASE WHEN location = 'h' THEN score_home_ff - score_away_ff ELSE score_away_ff - score_home_ff END"
    at_end = "CASE WHEN location = 'h' THEN end_home - end_away ELSE end_away - end_home END"
    return shots.selectExpr(
        "*",
        f"{at_shot} AS margin_at_fga",
        f"{at_end} AS margin_end_of_period",
        f"({at_end}) - ({at_shot}) AS net_pts_rest_of_quarter",
    )


def store_shot_attempts(
    events: DataFrame, params: LateClockParams = DEFAULT_PARAMS, narrowing: Column | None = None
) -> DataFrame:
    """shot_attempts straight from store rows, with an optional extra row test.

    The shot tests (and `narrowing`) are applied before the join, so they reach
    the Parquet scan and only shots meet the period ends.
    """
    test = shot_predicate() if narrowing is None else shot_predicate() & narrowing
    shots = keyed_periods(events, params).where(test)
    ends = period_end_scores(events, params).where("end_home IS NOT NULL AND end_away IS NOT NULL")
    return shots.join(ends, PERIOD_KEYS, "inner")


def labelled_shots(events: DataFrame, params: LateClockParams = DEFAULT_PARAMS) -> DataFrame:
    """Every qualifying late-period shot with its bucket and margin swing.

    Plan: the period ends are a partial aggregate over all analysed rows; the
    shots are filtered (filters reach the Parquet scan) and bucketed first, so
    only the few late shots meet the period ends in the join.
    """
    periods = keyed_periods(events, params)
    ends = period_end_scores(events, params)
    shots = shot_buckets(periods.where(shot_predicate() & late_clock_range(params)), params)
    ends = ends.where("end_home IS NOT NULL AND end_away IS NOT NULL")
    return margin_swing(shots.join(ends, PERIOD_KEYS, "inner"))


LABELLED_COLUMNS = [
    "game_id",
    "Season",
    "period",
    "action_number",
    "location",
    "seconds_remaining",
    "shot_distance",
    "margin_at_fga",
    "margin_end_of_period",
    "net_pts_rest_of_quarter",
    "shot_bucket",
]
