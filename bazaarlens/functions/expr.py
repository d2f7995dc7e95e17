"""Column expressions shared by the operators.

Every ratio is computed in double precision, is null when its denominator is
zero (``try_divide``), and is rounded half to even like NumPy: the value is
scaled, rounded with ``rint`` and scaled back, so 0.125 gives 0.12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace understands it: ASCII controls 9-13 and
# 28-31, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITESPACE_RUN = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# A token is a run of Unicode letters or decimal digits.
NON_WORD_RUN = r"[^\p{L}\p{Nd}]+"

MICROS_PER_DAY = 8.64e10
MICROS_PER_HOUR = 3.6e9


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round a double half to even at ``places`` decimals, keeping nulls."""
    scale = float(10 ** places)
    return F.rint(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(num: str | Column, den: str | Column, places: int | None = 2,
          scale: float = 1.0) -> Column:
    """``scale * num / den`` as double, null when ``den`` is 0 or null."""
    value = F.try_divide(col(num).cast("double") * F.lit(scale), col(den).cast("double"))
    return value if places is None else round_half_even(value, places)


def pct(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """Percentage ``100 * num / den`` rounded half to even."""
    return ratio(num, den, places, 100.0)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; null counts as false."""
    return F.count(F.when(cond, F.lit(1)))


def sum_or_zero(c: str | Column, dtype: str = "decimal(20,2)") -> Column:
    """Sum of non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(dtype)


def money_total(c: str | Column) -> Column:
    return sum_or_zero(c, "decimal(20,2)")


def normalize_text(c: str | Column) -> Column:
    """Lower-case, collapse every run of white space to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(col(c)), WHITESPACE_RUN, " "))


def token_set(c: str | Column) -> Column:
    """Distinct lower-case tokens split at every non letter, non digit character."""
    pieces = F.split(F.lower(col(c)), NON_WORD_RUN)
    return F.array_distinct(F.filter(pieces, lambda t: t != F.lit("")))


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed time in days (microseconds / 8.64e10), not date boundaries."""
    return elapsed_micros(start, end).cast("double") / F.lit(MICROS_PER_DAY)


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    return elapsed_micros(start, end).cast("double") / F.lit(MICROS_PER_HOUR)


def as_flag(cond: Column) -> Column:
    """Boolean condition as 0/1 int, null counting as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
