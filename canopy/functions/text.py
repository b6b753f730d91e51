"""Text cleaning as column expressions.

Field sheets pad values with spaces, tabs and non-breaking spaces (NBSP), mix
upper and lower case and leave cells empty. These helpers give every job the
same notion of "blank", "same code" and "same label".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a value: space, tab and NBSP.
EDGE_CHARS = " \t\u00A0"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Trim spaces, tabs and NBSP from both ends (a character-set trim, no regex)."""
    return F.trim(col_(c), F.lit(EDGE_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for null or for text that is empty after ``strip``."""
    return col_(c).isNull() | (strip(c) == F.lit(""))


def non_blank(c: str | Column) -> Column:
    return ~is_blank(c)


def blank_to_null(c: str | Column) -> Column:
    """The value as stored, or null when it is blank."""
    return F.when(non_blank(c), col_(c))


def clean_text(c: str | Column) -> Column:
    """The stripped value, or null when it is blank."""
    s = strip(c)
    return F.when(s != F.lit(""), s)


def norm_code(c: str | Column) -> Column:
    """Contract code key: stripped of spaces and NBSP, upper-cased; blank is null."""
    s = F.upper(strip(c))
    return F.when(s != F.lit(""), s)


def norm_label(c: str | Column) -> Column:
    """Catalog label key: stripped and lower-cased; blank is null."""
    s = F.lower(strip(c))
    return F.when(s != F.lit(""), s)


def file_name(path: str | Column) -> Column:
    """The part of a path after the last '/'."""
    return F.substring_index(col_(path), "/", -1)


def file_year(path: str | Column) -> Column:
    """Survey year: the four digits after the contract code in a survey file name."""
    return F.regexp_extract(file_name(path), r"^[^_]*_([0-9]{4})", 1).try_cast("int")


def folder_year(path: str | Column) -> Column:
    """Year of a survey file: the folder of four digits above the country's."""
    return F.regexp_extract(col_(path), r"(^|/)([0-9]{4})/[^/]+/", 2).try_cast("int")


def file_code(path: str | Column) -> Column:
    """Contract code of a survey file: its name before the first '_', upper-cased."""
    return F.upper(F.regexp_extract(file_name(path), r"^([^_]*)", 1))


def file_country(path: str | Column) -> Column:
    """Country of a survey file: the first two letters of the folder after the year."""
    folder = F.regexp_extract(col_(path), r"(^|/)[0-9]{4}/([^/]+)/", 2)
    cc = F.upper(F.substring(folder, 1, 2))
    return F.when(cc != F.lit(""), cc)
