"""Domain value rules: regions, survival values, percent labels, pool labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canopy.config import COP_YEARS, COUNTRIES, FIRST_ETP_ONLY_YEAR, MIXED_YEARS, REGION_ALIASES
from canopy.functions.numbers import round_half_even
from canopy.functions.text import col_, strip


def region_from_code(code: str | Column) -> Column:
    """Country prefix from a contract code's leading two or three letters ('USA' reads 'US')."""
    letters = F.regexp_extract(F.upper(strip(code)), r"^([A-Z]{2,3})", 1)
    letters = F.when(letters == "USA", F.lit("US")).otherwise(letters)
    return F.when(letters.isin(*COUNTRIES), letters)


def region_from_prefix(code: str | Column) -> Column:
    """Country from the first two letters of an already normalised code."""
    cc = F.substring(col_(code), 1, 2)
    return F.when(cc.isin(*COUNTRIES), cc)


def canonical_code(code: str | Column) -> Column:
    """Upper-cased trimmed code when it has the form two-or-three letters + four or more digits."""
    s = F.upper(strip(code))
    return F.when(s.rlike(r"^[A-Z]{2,3}[0-9]{4,}$"), s)


def region_from_name(name: str | Column) -> Column:
    """Country prefix from a region written as a code or a country name."""
    key = F.lower(strip(name))
    expr = None
    for alias, cc in REGION_ALIASES.items():
        expr = F.when(key == alias, F.lit(cc)) if expr is None else expr.when(key == alias, F.lit(cc))
    return expr


def survival_fraction(value: str | Column) -> Column:
    """Survival written as '85.4%', '0,854', '85.4' or '0.854' as a fraction in [0, 1]."""
    s = strip(value)
    pct = s.endswith("%")
    body = F.regexp_replace(F.regexp_replace(s, r"%$", ""), r"[ \t]+$", "")
    body = F.regexp_replace(body, ",", ".")
    num = F.when(body.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), body.try_cast("double"))
    frac = F.when(pct, num / 100).when(num > 1, num / 100).otherwise(num)
    # greatest/least skip nulls, so guard them to keep unreadable values null.
    return F.when(frac.isNotNull(), F.least(F.greatest(frac, F.lit(0.0)), F.lit(1.0)))


def survival_as_fraction(x: str | Column) -> Column:
    """Numeric survival stored as a fraction or a percent: values above 1 are percents."""
    v = col_(x)
    return F.when(v > 1, v / 100).otherwise(v)


def percent_label(num: str | Column, den: str | Column) -> Column:
    """'85.4%' for num / den x 100 at one decimal (ties to even); '' without a positive divisor."""
    n, d = col_(num), col_(den)
    pct = round_half_even(n.cast("double") / d * 100, 1)
    return F.when(n.isNotNull() & d.isNotNull() & (d > 0),
                  F.concat(F.format_string("%.1f", pct), F.lit("%"))).otherwise(F.lit(""))


def default_pool_type(etp_year: str | Column) -> Column:
    """Pool type implied by the cohort year when an allocation gives none."""
    y = col_(etp_year)
    return (F.when(y.isin(*COP_YEARS), F.lit("COP"))
            .when(y.isin(*MIXED_YEARS), F.lit("ETP/COP"))
            .when(y >= FIRST_ETP_ONLY_YEAR, F.lit("ETP")))


def cohort_pools(etp_year: str | Column) -> Column:
    """Pools that fund a cohort year: COP years, mixed years, other years, none for null."""
    y = col_(etp_year)
    return (F.when(y.isNull(), F.array().cast("array<string>"))
            .when(y.isin(*COP_YEARS), F.array(F.lit("COP")))
            .when(y.isin(*MIXED_YEARS), F.array(F.lit("COP"), F.lit("ETP")))
            .otherwise(F.array(F.lit("ETP"))))
