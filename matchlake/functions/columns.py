"""Column expressions shared by the cleaning, linking and reporting jobs.

All of them are Spark built-ins, so they stay inside whole-stage code generation;
none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.schemas import METRIC

# A count text is a finite decimal number with optional sign, fraction and
# exponent, optionally surrounded by white space.  Anything else (blank, 'n/a',
# 'nan', 'inf', '1d', '1_000') is not a number.
_NUMBER = r"^\s*([+-]?\d+\.?\d*(?:[eE][+-]?\d+)?)\s*$"



def lenient_int(c: Column | str) -> Column:
    """Count text to int: truncate toward zero, 0 for null, junk or out of 32-bit range.

    '89.9' gives 89, '-3.9' gives -3, '1e2' gives 100, ' 4 ' gives 4.  The text is
    first matched against a plain decimal-number pattern (so 'nan', 'inf', '1d'
    and '1_000' are junk), then read as a double and truncated to int; a value
    beyond 32 bits makes the second ``try_cast`` null.  A direct
    ``try_cast(... as int)`` would turn '3.9' into null.
    """
    c = F.col(c) if isinstance(c, str) else c
    number = F.regexp_extract(c, _NUMBER, 1)
    return F.coalesce(number.try_cast("double").try_cast("int"), F.lit(0))


def nan_to_null(c: Column | str) -> Column:
    """A floating value with NaN replaced by null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def exact_decimal(c: Column | str) -> Column:
    """Double to DECIMAL(28,18) through its shortest round-trip digits; NaN gives null.

    Spark's double-to-decimal cast goes through the shortest decimal text of the
    double, so 0.1 is stored as 0.100000000000000000 and not its binary expansion.
    """
    return nan_to_null(c).try_cast(METRIC)


def date_token(label: Column | str) -> Column:
    """The text of a game label before its first space, never parsed as a date."""
    label = F.col(label) if isinstance(label, str) else label
    return F.substring_index(label, " ", 1)


def starter_flag(position: Column | str, substitute: str) -> Column:
    """False only when the position is exactly the substitute text; null counts as a starter."""
    position = F.col(position) if isinstance(position, str) else position
    return ~position.eqNullSafe(F.lit(substitute))


def day_text(c: Column | str) -> Column:
    """A date or timestamp written as YYYY-MM-DD."""
    return F.date_format(c, "yyyy-MM-dd")


def match_id(season: Column | str, date: Column | str, home: Column | str, away: Column | str) -> Column:
    """64-bit match id computed from the natural key alone.

    The key columns are never null for a stored match (checked before the load),
    so the hash sees every key part.  Collisions are checked by the loader.
    """
    return F.xxhash64(F.lit("match"), season, date, home, away)


def child_id(kind: str, src_row: Column | str, match: Column | str) -> Column:
    """64-bit id of a child row: one feed row linked to one match."""
    return F.xxhash64(F.lit(kind), src_row, match)


def round_half_up(c: Column, places: int, precision: int = 38) -> Column:
    """Round a decimal with halves away from zero and fix the result type."""
    return F.round(c, places).cast(f"decimal({precision},{places})")
