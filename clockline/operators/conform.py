"""Bring event tables of every writer generation to one schema.

Older store files name the game key Game_ID, hold whole-number scores as
BIGINT and lack shot_distance. conform_schema casts and renames such a table
to the event table; unified_event_store stacks current and conformed rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockline.schemas import EVENT_COLUMNS, EVENT_SCHEMA, REQUIRED_EVENT_COLUMNS


class MissingColumnsError(ValueError):
    """An event table lacks columns the analysis needs."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("event table is missing required columns: " + ", ".join(missing))


def _exact(columns: list[str], name: str) -> str | None:
    return name if name in columns else None


def check_required_columns(columns: list[str]) -> None:
    """Raise MissingColumnsError naming every required column that is absent."""
    present = set(columns)
    missing = []
    for c in REQUIRED_EVENT_COLUMNS:
        if c == "game_id":
            if "game_id" not in present and "Game_ID" not in present:
                missing.append(c)
        elif c not in present:
            missing.append(c)
    if missing:
        raise MissingColumnsError(missing)


def conform_schema(df: DataFrame) -> DataFrame:
    """Cast and rename one store table to the event-table schema.

    game_id comes from game_id if present, else from Game_ID; numeric columns
    are cast to their event types (BIGINT scores become doubles of the same
    value); absent optional columns such as shot_distance become null. A table
    lacking a required column is rejected with an error naming it.
    """
    columns = df.columns
    check_required_columns(columns)
    if "game_id" in columns and "Game_ID" in columns:
        # Column names resolve case-insensitively; set the older key aside by position.
        columns = ["_older_game_key" if c == "Game_ID" else c for c in columns]
        df = df.toDF(*columns)
    id_source = _exact(columns, "game_id") or "Game_ID"
    exprs = []
    for field in EVENT_SCHEMA.fields:
        source = id_source if field.name == "game_id" else _exact(columns, field.name)
        kind = field.dataType.simpleString()
        value = "NULL" if source is None else f"`{source}`"
        exprs.append(f"CAST({value} AS {kind}) AS `{field.name}`")
    # One projection built from SQL text: a single call, whatever the number of columns.
    return df.selectExpr(*exprs)


def union_shards(current: DataFrame, older: DataFrame) -> DataFrame:
    """Stack two store tables by column name, keeping repeats.

    The result has the event-table columns plus Game_ID; a column a table lacks
    is null on its rows. Names are matched exactly (game_id and Game_ID stay
    apart), and whole-number scores of older files appear as doubles.
    """
    names = EVENT_COLUMNS + ["Game_ID"]
    types = {f.name: f.dataType for f in EVENT_SCHEMA.fields}
    types["Game_ID"] = EVENT_SCHEMA["game_id"].dataType

    def aligned(df: DataFrame) -> DataFrame:
        cols = df.columns
        return df.select(
            *[
                (df[n].cast(types[n]) if n in cols else F.lit(None).cast(types[n])).alias(n)
                for n in names
            ]
        )

    return aligned(current).union(aligned(older))


def unified_event_store(*tables: DataFrame) -> DataFrame:
    """One event table over several store tables, each conformed, repeats kept."""
    return reduce(DataFrame.union, [conform_schema(t) for t in tables])
