"""Exact arithmetic on Spark columns.

Shares, means and percentages are rounded half away from zero from their
exact value.  Spark's decimal division rounds its quotient at a limited
scale first, which can turn a value just below a tie into a tie, so the
rounding here is done on integers: ``round(n / d, k)`` is
``sign * floor((2 * |n| * 10^k + |d|) / (2 * |d|)) / 10^k``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def as_int(c: Column) -> Column:
    """An exact integer-valued decimal of an integral column."""
    return c.cast(_INT)


def int_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for non-negative integral ``a`` and positive ``b``, exactly.

    The decimal quotient is rounded at its result scale, so its floor can be
    one too large or small; the remainder check corrects it.
    """
    a, b = as_int(a), as_int(b)
    q0 = F.floor(a / b).cast(_INT)
    r = a - q0 * b
    return (
        F.when(r < 0, q0 - 1).when(r >= b, q0 + 1).otherwise(q0)
    ).cast(_INT)


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are integral expressions; the result is NULL when
    either is NULL or ``den`` is 0.
    """
    n, d = as_int(num), as_int(den)
    scale = 10**places
    q = int_div(F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("double") / F.lit(float(scale))
    return F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(value)


def pct(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return round_ratio(as_int(part) * F.lit(100), whole, places)


def unscaled(dec: Column, scale: int = 6) -> Column:
    """The unscaled integer of a decimal with ``scale`` fractional digits."""
    return (dec * F.lit(10**scale)).cast(_INT)
