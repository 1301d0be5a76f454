"""Jobs about games rather than buckets: possessions, series, strength of teams, quality of shots, and what a refresh would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clockline.operators import matching, possessions, refresh, series, shot_quality, strength, win_chances
from clockline.operators.cleaning import normalize_feed
from clockline.operators.outcomes import labelled_shots, regulation_filter
from clockline.plans.tables import event_store, read_table


def possession_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every period divided into possessions."""
    return possessions.possession_log(event_store(spark, tables))


def team_strength_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Each team's strength per playoff season, allowing for its opponents."""
    return strength.team_strength_ratings(event_store(spark, tables))


def shot_quality_model(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each field-goal attempt was to go in, judged by other games."""
    return shot_quality.shot_quality(event_store(spark, tables))


def refresh_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Actions that the feed would add to stored games, remove or change."""
    return refresh.refresh_preview(normalize_feed(read_table(spark, tables, "raw_actions")), event_store(spark, tables))


def hold_or_shoot(spark: SparkSession, tables: str) -> DataFrame:
    """Did sides gain more by using the ball early or by holding it as a regulation period ran out?"""
    return possessions.hold_or_shoot(regulation_filter(event_store(spark, tables)))


def playoff_series(spark: SparkSession, tables: str) -> DataFrame:
    """Every listed playoff game in its series."""
    return series.playoff_series(read_table(spark, tables, "game_listing"), event_store(spark, tables))


def matched_shot_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Do window shots still gain more when compared with late shots in like situations of the same game?"""
    return matching.matched_shot_comparison(labelled_shots(event_store(spark, tables)))


def win_probability_model(spark: SparkSession, tables: str) -> DataFrame:
    """The home side's chance of winning at every stored action, judged by other games."""
    return win_chances.win_probability(event_store(spark, tables))
