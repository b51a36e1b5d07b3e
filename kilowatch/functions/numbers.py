"""The number rule for reading values, and number formats.

A value is a reading when its text, after trimming white space, is a decimal
in plain or exponent notation with an optional sign and an optional trailing
``f``, ``F``, ``d`` or ``D`` (the float and double suffixes of Java literals).
It must be finite with magnitude below 1e12; it is kept as an exact decimal
rounded half-up to 6 places.  ``NaN``, infinities, ``1,52``, ``on``, empty
text, booleans, objects and arrays are not numbers.

All of it is built from Spark expressions (``regexp_extract``, ``try_cast``),
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch import settings

# Optional sign, digits with an optional point (or a leading point), optional
# exponent, optional Java float/double suffix; white space around is allowed.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?\s*$"


def number_text(text: Column) -> Column:
    """The numeric part of ``text`` when it is a number literal, else ''."""
    return F.regexp_extract(text, NUMBER_PATTERN, 1)


def to_decimal(text: Column, type_name: str = settings.VALUE_TYPE) -> Column:
    """Exact decimal value of ``text`` by the number rule, or null.

    Casting text to ``decimal(18,6)`` rounds half-up and overflows (giving
    null under ``try_cast``) from 1e12 on, which is the magnitude limit.
    """
    return number_text(text).try_cast(type_name)


def to_double(text: Column) -> Column:
    """Double value of ``text`` by the number rule, without magnitude limit
    or rounding; NaN and infinities (including overflow) give null."""
    d = number_text(text).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def plain_decimal_text(col: Column) -> Column:
    """Plain decimal text without trailing zeros but with at least one digit
    after the point: 7 gives ``7.0``, 1.520000 gives ``1.52``."""
    s = col.cast("string")
    trimmed = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", ".0")
