"""Lenient parsers for feed text, written as native Spark expressions.

Spark runs in ANSI mode, where a plain cast of malformed text raises. Every
parser here first checks the text against the grammar it accepts and only then
casts, so bad values become null instead of failing the job, and text that a
cast would accept but the grammar rejects (such as '1d' or 'NaN') stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed and with an exponent: '7', '12.0', '.5', '1e2'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Period clock such as PT11M43.00S or PT39.20S: optional minutes, then seconds.
# Anchored at the start only; text after the closing 'S' is ignored.
CLOCK_PATTERN = r"^PT(?:([0-9]+)M)?([0-9.]+)S"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space as Java's regex \s defines it: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_blanks(c, chars: str = WHITE_SPACE) -> Column:
    """Remove leading and trailing characters of `chars` (by default white space)."""
    return F.btrim(_col(c), F.lit(chars))


def lenient_double(c) -> Column:
    """Read text as a double, ignoring surrounding white space; anything else is null."""
    text = strip_blanks(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def lenient_integer(c) -> Column:
    """Read text as a 64-bit integer, ignoring surrounding white space; anything else is null."""
    text = strip_blanks(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def clock_to_seconds(c) -> Column:
    """Seconds left in the period from clock text such as 'PT11M43.00S' (703.0).

    Leading and trailing spaces and tabs are removed first. Minutes are
    optional. A clock that does not match, or whose seconds part is not one
    number ('PT1.2.3S'), gives null.
    """
    text = strip_blanks(c, chars=" \t")
    minutes = F.regexp_extract(text, CLOCK_PATTERN, 1)
    seconds = F.regexp_extract(text, CLOCK_PATTERN, 2).try_cast("double")
    whole_minutes = F.coalesce(F.nullif(minutes, F.lit("")).try_cast("double"), F.lit(0.0))
    return F.when(text.rlike(CLOCK_PATTERN), whole_minutes * 60.0 + seconds)


def padded_game_id(c) -> Column:
    """Game id as a whole number written with at least ten digits ('41800123' -> '0041800123').

    Ids that are not whole numbers give null; longer ids keep all their digits.
    """
    raw = _col(c)
    digits = F.ltrim(raw, F.lit("0"))
    return F.when(raw.rlike(r"^[0-9]+$"), F.when(F.length(digits) < 10, F.lpad(digits, 10, "0")).otherwise(digits))


def season_label(year) -> Column:
    """Season label of a playoff year: 2010 -> '2009-10', 2000 -> '1999-00'."""
    y = _col(year)
    return F.format_string("%d-%02d", y - 1, F.pmod(y, F.lit(100)))
