"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from clockline.functions.parsing import (
    clock_to_seconds,
    lenient_double,
    lenient_integer,
    padded_game_id,
    season_label,
    strip_blanks,
)

__all__ = [
    "clock_to_seconds",
    "lenient_double",
    "lenient_integer",
    "padded_game_id",
    "season_label",
    "strip_blanks",
]
