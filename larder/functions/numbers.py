"""Lenient number parsing and the two rounding rules used by the KPI tables.

Landed numbers are free text. A valid number is a finite decimal with an optional sign and
exponent and optional surrounding white space; everything else ('n/a', 'NaN', 'inf', '1d',
'1,000.50') is invalid. Money is carried as exact integer cents so that sums and means do not
depend on how rows are partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import strip_space

#: Type of whole numbers that may pass 64 bits.
WHOLE = "decimal(38,0)"
#: From here on a total in cents can't be divided exactly.
MOST_CENTS = Decimal(10**31)
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_number_text(c: Column) -> Column:
    """True when the text is a valid number (null stays null); one too large for a double is not."""
    return F.when(c.isNotNull(), parse_number(c).isNotNull())


def parse_number(c: Column) -> Column:
    """Double value of a valid number, else null. Overflow to infinity is invalid too."""
    stripped = strip_space(c)
    value = stripped.try_cast("double")
    ok = stripped.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def parse_whole(c: Column) -> Column:
    """Valid number truncated toward zero as a long, otherwise 0."""
    return F.coalesce(parse_number(c).try_cast("long"), F.lit(0).cast("long"))


def round_half_even(x: Column, places: int) -> Column:
    """Round as pandas does: nearest integer of x * 10^places (ties to even), scaled back."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def parse_money(c: Column) -> Column:
    """Valid number rounded half-even to 2 places, otherwise null."""
    return round_half_even(parse_number(c), 2)


def to_cents(x: Column) -> Column:
    """Exact whole cents of an amount already rounded to 2 places; null from 10**38 cents on."""
    return F.rint(x * F.lit(100.0)).try_cast(WHOLE)


def sum_cents(x: Column, none: int | None = None) -> Column:
    """Exact total of amounts in cents, `none` if there are no amounts.

    Null if the total or a single amount is too large for exact sums, so that one absurd amount costs its own
    group the total and nothing else.
    """
    cents = to_cents(x)
    total = F.try_sum(cents)
    exact = (F.count(x) == F.count(cents)) & (F.abs(total) < MOST_CENTS)
    return F.when(F.count(x) == 0, F.lit(none).cast(WHOLE)).when(exact, total)


def cents_to_amount(cents: Column) -> Column:
    return cents.cast("double") / F.lit(100.0)


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL `div`)."""
    return F.call_function("div", a, b)


def floor_div(p: Column, q: Column) -> Column:
    """Greatest whole number not above p / q, exact for numbers beyond 64 bits too (q > 0)."""
    return ((p - F.pmod(p, q)).cast(WHOLE) / q.cast("decimal(20,0)")).cast(WHOLE)


def div_half_even(p: Column, q: Column) -> Column:
    """p / q rounded to a whole number, ties to even, in exact integer arithmetic (q > 0)."""
    r = F.pmod(p, q)
    n = floor_div(p, q)
    twice = r * 2
    up = (twice > q) | ((twice == q) & (F.pmod(n, F.lit(2)) == 1))
    return F.when(q > 0, n + F.when(up, 1).otherwise(0))


def div_half_away(p: Column, q: Column) -> Column:
    """p / q rounded to a whole number, ties away from zero, in exact integer arithmetic (q > 0)."""
    n = floor_div(F.abs(p) * 2 + q, q * 2)
    return F.when(q > 0, F.when(p < 0, -n).otherwise(n))


def ratio_pct_half_away(part: Column, whole: Column, places: int = 1) -> Column:
    """Exact part / whole * 100 rounded half away from zero to `places`, as a double."""
    scale = 10**places
    return div_half_away(part * F.lit(100 * scale), whole).cast("double") / F.lit(float(scale))


def mean_half_away(total: Column, n: Column, places: int) -> Column:
    """Exact total / n rounded half away from zero to `places` (total is an integer sum)."""
    scale = 10**places
    return div_half_away(total * F.lit(scale), n).cast("double") / F.lit(float(scale))


def mean_cents_half_even(cents_sum: Column, n: Column) -> Column:
    """Exact mean of integer cents rounded half-even to a whole cent, as an amount."""
    return cents_to_amount(div_half_even(cents_sum, n))


def mean_cents_half_away(cents_sum: Column, n: Column) -> Column:
    """Exact mean of integer cents rounded half away from zero to a whole cent, as an amount."""
    return cents_to_amount(div_half_away(cents_sum, n))


def pct_half_even(part: Column, whole: Column, places: int = 1) -> Column:
    """part / whole * 100 in doubles (in that order), rounded half-even; null when whole is 0."""
    return round_half_even(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), places)
