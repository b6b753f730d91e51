"""Numbers from free text, and the rounding the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canopy.functions.text import col_, strip

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction; an optional exponent. NaN and infinity do not match.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same without an exponent.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer, optionally written with a zero fraction such as '2024.0'.
_WHOLE = r"^[+-]?[0-9]+(\.0*)?$"


def parse_measure(c: str | Column) -> Column:
    """Field measure as a double: trimmed, ',' read as the decimal mark, else null."""
    number = F.regexp_extract(F.replace(strip(c), F.lit(","), F.lit(".")), _DECIMAL, 0)     # empty if it is none
    return number.try_cast("double")


def is_plain_number(c: str | Column) -> Column:
    """True when the trimmed text is a decimal number with '.' as the mark."""
    s = strip(c)
    return F.coalesce(s.rlike(_PLAIN_DECIMAL), F.lit(False))


def int_part(c: str | Column) -> Column:
    """Integer part of a decimal written as text ('3.7' -> 3, '50%' -> null)."""
    s = strip(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(s.rlike(_PLAIN_DECIMAL), whole.try_cast("bigint"))


def whole_number(c: str | Column) -> Column:
    """Integer text, allowing a zero fraction ('2024.0'); anything else is null."""
    s = strip(c)
    return F.when(s.rlike(_WHOLE), F.regexp_extract(s, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Round on the scaled double, ties to even, as the reports do."""
    scale = float(10 ** digits)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den when den > 0, else null."""
    d = col_(den)
    return F.when(d > 0, col_(num).cast("double") / d)
