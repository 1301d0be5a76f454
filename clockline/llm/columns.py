"""Carry a table's other columns through a job without any clash of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHERS = "others"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def packed(table: DataFrame, own: list[str]) -> DataFrame:
    """The columns `own` as they are, and all others, whatever their names, as fields of one column."""
    rest = [F.col(quoted(c)) for c in table.columns if c not in own]
    return table.select(*own, *([F.struct(*rest).alias(OTHERS)] if rest else []))


def unpacked(table: DataFrame, columns: list[str]) -> DataFrame:
    """Undo packed(): the given columns in their order; columns added since then go."""
    rest = table.schema[OTHERS].dataType.names if OTHERS in table.columns else []
    return table.select(*(F.col(f"{OTHERS}.{quoted(c)}" if c in rest else c).alias(c) for c in columns))
