"""Cleaners from raw source text to typed values, as Spark expressions.

Each cleaner returns ``(value, violation, infinite)`` columns:

* ``value`` is the typed value or NULL;
* ``violation`` is true when the target table would refuse the value, which
  rolls back the value's whole load batch;
* ``infinite`` is true when the value is an infinite number in an integer
  column, which fails its record alone.

A value that merely cannot be read (junk text, NaN) becomes NULL and is
neither.

A cleaner looks at a value many times over.  Where many records are cleaned,
:func:`text_to_read` and :func:`value_read` can be columns of projections of
their own, handed to :func:`clean` as ``read``, so that each is worked out once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number: optional sign, digits with single underscores
# between them, optional fraction and exponent.
_DIGITS = r"[0-9](?:_?[0-9])*"
NUMBER_PATTERN = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
# Spellings of infinity.
INFINITY_PATTERN = r"(?i)^[+-]?(?:inf|infinity)$"
# A 10-character ISO calendar date.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# White space of any script, and the ASCII separators.
WHITE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

INT_RANGE = (-2147483648.0, 2147483647.0)
# Bounds for bigint as doubles: every double below 2^63 and at least -2^63.
BIGINT_LOW, BIGINT_HIGH = -9.223372036854775808e18, 9.223372036854775808e18
DECIMAL_LIMIT = 10**12

def _false() -> Column:
    return F.lit(False)


def number_text(raw: Column) -> Column:
    """Commas removed and surrounding white space trimmed."""
    return F.regexp_replace(F.replace(raw, F.lit(","), F.lit("")), rf"\A{WHITE}+|{WHITE}+\z", "")


def _as_double(text: Column) -> Column:
    numeric = text.rlike(NUMBER_PATTERN)
    return F.when(numeric, F.regexp_replace(text, "_", "").try_cast("double"))


def text_to_read(raw: Column, kind: str) -> Column:
    """The part of a source text that spells its number or date; any other text as it is."""
    if kind in ("int", "bigint", "decimal"):
        return number_text(raw)
    return F.substring(raw, 1, 10) if kind == "date" else raw


def value_read(text: Column, kind: str) -> Column:
    """The double or date that :func:`text_to_read` spells, NULL if none; any other text as it is."""
    if kind in ("int", "bigint", "decimal"):
        return _as_double(text)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd")) if kind == "date" else text


def _read(raw: Column, kind: str) -> tuple[Column, Column]:
    text = text_to_read(raw, kind)
    return text, value_read(text, kind)


def clean_count(raw: Column, kind: str = "int", read: tuple[Column, Column] | None = None) -> tuple[Column, Column, Column]:
    """Integer count: nearest double of the number, truncated toward zero.

    Out of range for ``kind`` (``int`` or ``bigint``) is a violation;
    infinity (spelled out or by overflow) marks the record infinite.
    """
    text, d = read or _read(raw, kind)
    # No text is a number and a spelling of infinity.
    is_inf = F.when(d.isNotNull(), (d == float("inf")) | (d == float("-inf"))).otherwise(text.rlike(INFINITY_PATTERN))
    finite = d.isNotNull() & ~F.isnan(d) & ~is_inf
    # The truncation of d lies in the target range exactly when d does, widened
    # by just under one at each end.
    if kind == "int":
        in_range = (d > INT_RANGE[0] - 1) & (d < INT_RANGE[1] + 1)
        target = "int"
    else:
        in_range = (d >= BIGINT_LOW) & (d < BIGINT_HIGH)
        target = "bigint"
    ok = finite & in_range
    value = F.when(ok, _trunc_cast(d, target))
    violation = F.coalesce(finite & ~in_range, _false())
    return value, violation, F.coalesce(is_inf, _false())


def _trunc_cast(d: Column, target: str) -> Column:
    # Casting a finite in-range double truncates toward zero.
    return d.try_cast(target)


def clean_decimal(raw: Column, precision: int = 18, scale: int = 6, read: tuple[Column, Column] | None = None) -> tuple[Column, Column, Column]:
    """Decimal value rounded half away from zero to ``scale`` decimals.

    An absolute value of 10^12 or more is a violation; NaN, infinities and
    non-numbers give NULL and never fail the record.
    """
    text, d = read or _read(raw, "decimal")
    finite = d.isNotNull() & ~F.isnan(d) & (d != float("inf")) & (d != float("-inf"))
    wide = F.when(finite, F.regexp_replace(text, "_", "").try_cast(f"decimal(38,{scale})"))
    fits = wide.isNotNull() & (F.abs(wide) < F.lit(DECIMAL_LIMIT))
    value = F.when(fits, wide.cast(f"decimal({precision},{scale})"))
    violation = F.coalesce(finite & ~fits, _false())
    return value, violation, _false()


def clean_date(raw: Column, read: tuple[Column, Column] | None = None) -> tuple[Column, Column, Column]:
    """Date from the first 10 characters, which must be a real yyyy-MM-dd date.

    NULL or empty text is NULL without violation.
    """
    _, parsed = read or _read(raw, "date")
    blank = raw.isNull() | (raw == "")
    value = F.when(~blank, parsed)
    violation = F.coalesce(~blank & parsed.isNull(), _false())
    return value, violation, _false()


def clean_text(raw: Column, limit: int | None) -> tuple[Column, Column, Column]:
    """Text kept as received; longer than ``limit`` characters is a violation
    unless the excess is only spaces, which are cut."""
    if limit is None:
        return raw, _false(), _false()
    too_long = F.char_length(raw) > limit
    excess_spaces = F.substring(raw, limit + 1, 2147483647).rlike(r"\A +\z")
    value = F.when(too_long & excess_spaces, F.substring(raw, 1, limit)).otherwise(raw)
    violation = F.coalesce(too_long & ~excess_spaces, _false())
    return value, violation, _false()


def clean(raw: Column, kind: str, limit: int | None = None, read: tuple[Column, Column] | None = None) -> tuple[Column, Column, Column]:
    """Dispatch on a field kind: ``date``, ``int``, ``bigint``, ``decimal`` or ``text``.

    ``read`` holds :func:`text_to_read` and :func:`value_read` of ``raw`` where they are columns already.
    """
    if kind == "date":
        return clean_date(raw, read)
    if kind in ("int", "bigint"):
        return clean_count(raw, kind, read)
    if kind == "decimal":
        return clean_decimal(raw, read=read)
    return clean_text(raw, limit)
