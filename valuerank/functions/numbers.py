"""Numeric expressions: lenient parsing, guarded division, display rounding.

All of them are JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text with optional sign and exponent (``.385``, ``+2``, ``1e3``),
# or a signed infinity. Anything else (blank, ``NaN``, ``1,000``, ``1d``,
# ``0x1p3``, ``1_000``) is not a number.
NUMBER_PATTERN = (
    r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$"
)

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(text: Column | str) -> Column:
    """Parse trimmed text as a double; text that is not a number is null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_currency(text: Column | str) -> Column:
    """``$1,234,567`` -> 1234567.0: drop every ``$`` and ``,``, then parse."""
    return to_number(F.translate(_col(text), "$,", ""))


def nan_to_null(x: Column) -> Column:
    return F.nanvl(x, F.lit(None).cast("double"))


def guarded_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with a zero denominator giving infinity by sign.

    ``x / 0`` is +infinity or -infinity by the sign of ``x``; ``0 / 0``,
    a null operand or a NaN result is null.
    """
    n, d = _col(num).cast("double"), _col(den).cast("double")
    by_zero = F.when(n > 0, F.lit(POS_INF)).when(n < 0, F.lit(NEG_INF))
    return nan_to_null(F.when(d == 0, by_zero).otherwise(F.try_divide(n, d)))


def per_cost_ratio(measure: Column | str, cost: Column | str) -> Column:
    """A measure per unit of cost, e.g. VORP per salary dollar."""
    return guarded_divide(measure, cost)


def two_point_pct(fg: Column | str, fg3: Column | str, fga: Column | str,
                  fga3: Column | str) -> Column:
    """Two-point percentage ``(FG - 3P) / (FGA - 3PA)``."""
    return guarded_divide(_col(fg) - _col(fg3), _col(fga) - _col(fga3))


def round_half_even(x: Column | str, places: int) -> Column:
    """Scale, round half to even, unscale: ``rint(x * 10^d) / 10^d``.

    This is NumPy's rounding; infinity stays infinity and null stays null.
    """
    scale = float(10 ** places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)
