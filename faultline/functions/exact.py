"""Exact arithmetic for rates, sums and money.

Rates are rounded half-up on integers, so no binary fraction decides a tie.
Money is summed as decimals and only turned into a double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.json import col_of

# Decimal used to sum doubles exactly (23 integer digits, 15 fractional).
SUM_DECIMAL = "decimal(38,15)"


def rate_half_up(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """numerator / denominator rounded half-up to ``places``; 0 when the denominator is 0 or null."""
    n = col_of(numerator).cast("long")
    d = col_of(denominator).cast("long")
    scale = 10 ** places
    # k = floor(scale * n / d + 1/2) = (a - a mod b) / b with a = 2*scale*n + d, b = 2*d, all exact.
    a = (n.cast("decimal(38,0)") * F.lit(2 * scale) + d)
    b = (d * 2).cast("decimal(38,0)")
    k = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(
        (k / F.lit(scale).cast("decimal(38,0)")).cast("double"))


def as_sum_decimal(value: Column | str) -> Column:
    """A double as the decimal of its shortest text, ready for an exact sum."""
    return col_of(value).try_cast(SUM_DECIMAL)


def money(total: Column | str, places: int = 6) -> Column:
    """A decimal sum rounded half-up to ``places`` and returned as a double."""
    return F.round(col_of(total), places).cast("double")


def round_half_up(value: Column | str, places: int) -> Column:
    """Round a double half-up at ``places`` decimals, reading the double as its shortest text."""
    return F.round(col_of(value).try_cast("decimal(38,18)"), places).cast("double")
