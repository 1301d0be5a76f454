"""The home side's chance of winning at every moment of a game, learned from other games only.

From any stage of a game on, the home side's lead changes by some number of
points until the end. Their mean and spread over all other games, added to the
present lead, say how likely the final lead is to be above zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAME = ["Season", "game_id"]
#: Seconds per stage, and the last period that has stages of its own (later ones count as that).
STAGE_SECONDS, LAST_PERIOD = 120, 5
#: Larger leads count as this one, so that sums of squares stay whole numbers.
LARGEST_LEAD = 200
#: Rows of all stages that count as much as one row of the stage, for stages that few games have.
WEIGHT = 1.0
UNKNOWN = -1


def _within(value: Column, low: float, high: float) -> Column:
    """The value, moved to the nearer bound if it lies outside; null and NaN become null."""
    value = value.cast("double")
    return F.when(value.isNotNull() & ~F.isnan(value), F.greatest(F.lit(float(low)), F.least(value, F.lit(float(high)))))


def _stage() -> Column:
    """Number of the period and of the two minutes in it; unknown clocks and periods are stages of their own."""
    period = F.coalesce(_within(F.col("period"), 0, LAST_PERIOD), F.lit(UNKNOWN))
    part = F.floor(_within(F.col("seconds_remaining"), 0, 719) / STAGE_SECONDS)
    return (period * 10 + F.coalesce(part, F.lit(9))).cast("int")


def _lead(home: str, away: str) -> Column:
    """The home side's lead in whole points; null if a score is unknown."""
    return F.round(_within(F.col(home) - F.col(away), -LARGEST_LEAD, LARGEST_LEAD)).cast("long")


def _chance(lead: Column, mean: Column, variance: Column) -> Column:
    """Chance that lead + change > 0 for a change of this mean and variance (logistic curve close to the normal one)."""
    # One point more of variance: no lead is ever quite safe.
    z = (lead + mean) / F.sqrt(F.greatest(variance, F.lit(0.0)) + 1)
    return 1 / (1 + F.exp(-1.702 * _within(z, -4, 4)))


def win_probability(events: DataFrame) -> DataFrame:
    """Per event: game_id, Season, period, action_number, home_won, home_win_probability.

    home_won is null for games that are level, unfinished or without a final
    score. home_win_probability lies strictly between 0 and 1, and is null if
    no other game has a known winner. It depends on the row's own score and
    clock and on other games, never on what its own game brings later. Rows
    without a score get the other games' share of home wins.

    The store is read once for sums per game and stage, combined before the
    shuffle, and once for the rows. Sums over all games have one row per stage.
    A game's own sums are taken out of them; whole numbers make that exact.
    """
    rows = events.withColumns({"stage": _stage(), "lead": _lead("score_home_ff", "score_away_ff")})
    ended = F.coalesce(F.col("seconds_remaining") == 0, F.lit(False))
    own = rows.groupBy(*GAME, "stage").agg(
        F.count("lead").alias("n"), F.sum("lead").alias("leads"), F.sum(F.col("lead") * F.col("lead")).alias("squares"),
        F.max(F.struct("period", "action_number", "score_home_ff", "score_away_ff")).alias("last"),
        F.max(F.struct("period", ended.alias("ended"))).alias("end"),
    )
    games = own.groupBy(*GAME).agg(F.max("last").alias("last"), F.max("end").alias("end"))
    final = F.when(F.col("end.ended") & (F.col("end.period") >= 4), _lead("last.score_home_ff", "last.score_away_ff"))
    games = games.select(*GAME, F.when(final != 0, final).alias("final"))

    # Change of the lead from each row to the end, from the sums of leads.
    n, leads, final = F.col("n"), F.col("leads"), F.col("final")
    own = own.join(games, GAME).select(
        *GAME, "stage", "final",
        F.when(final.isNotNull(), n).otherwise(0).alias("n"),
        F.coalesce(n * final - leads, F.lit(0)).alias("change"),
        F.coalesce(n * final * final - 2 * final * leads + F.col("squares"), F.lit(0)).alias("square"),
    )
    sums = ["n", "change", "square"]
    in_game = own.groupBy(*GAME, "final").agg(*(F.sum(c).alias(f"game_{c}") for c in sums))
    per_stage = own.groupBy("stage").agg(*(F.sum(c).alias(f"stage_{c}") for c in sums))
    overall = in_game.agg(
        *(F.sum(f"game_{c}").alias(f"all_{c}") for c in sums), F.count("final").alias("winners"), F.count_if(F.col("final") > 0).alias("home_wins")
    )
    known = own.join(in_game.drop("final"), GAME).join(F.broadcast(per_stage), "stage").crossJoin(F.broadcast(overall))
    others = F.col("winners") - F.when(final.isNotNull(), 1).otherwise(0)
    wins = F.col("home_wins") - F.when(final > 0, 1).otherwise(0)

    def moment(c: str) -> Column:
        """Mean over the other games' rows of the stage, leaning on all their stages."""
        at_all = (F.col(f"all_{c}") - F.col(f"game_{c}")) / F.greatest(F.col("all_n") - F.col("game_n"), F.lit(1))
        return (F.col(f"stage_{c}") - F.col(c) + WEIGHT * at_all) / (F.col("stage_n") - F.col("n") + WEIGHT)

    known = known.select(
        *GAME, "stage", (final > 0).alias("home_won"), (others > 0).alias("learned"), ((wins + 1) / (others + 2)).alias("share"),
        moment("change").alias("mean"), moment("square").alias("square"),
    )
    chance = _chance(F.col("lead"), F.col("mean"), F.col("square") - F.col("mean") * F.col("mean"))
    return rows.join(known, [*GAME, "stage"]).select(
        "game_id", "Season", "period", "action_number", "home_won",
        F.when(F.col("learned"), F.coalesce(chance, F.col("share"))).alias("home_win_probability"),
    )
