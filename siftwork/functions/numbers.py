"""Column expressions that turn loosely typed JSON text into numbers and ids.

JSON fields are read as strings: Spark hands a JSON number to a string field
as its numeric text, and a JSON string as itself.  The patterns below accept a
number written either way and reject everything else (``n/a``, ``free``,
``1,234``, ``--``, empty), where a plain ``cast`` would also take ``1.5d``,
``Infinity`` or hexadecimal forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same with surrounding white space allowed.
PADDED_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Epoch milliseconds written as digits only.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(text: str | Column, padded: bool = False) -> Column:
    return _col(text).rlike(PADDED_DECIMAL_PATTERN if padded else DECIMAL_PATTERN)


def to_number(text: str | Column, padded: bool = False) -> Column:
    """The decimal value of ``text`` as double, NULL when it is not a decimal number."""
    t = _col(text)
    if padded:
        t_clean = F.regexp_replace(t, r"^\s+|\s+$", "")
        return F.when(is_decimal(t, padded), t_clean.try_cast("double"))
    return F.when(is_decimal(t), t.try_cast("double"))


def to_millis(text: str | Column) -> Column:
    """Digits-only text as a bigint, NULL otherwise (also on overflow)."""
    t = _col(text)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is zero or NULL."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator) / d)
