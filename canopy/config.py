"""Business constants shared by the jobs.

Values that the portfolio reports, allocation rules and cleaning steps depend
on live here so they can be changed in one place.
"""

# Countries of the programme, as two-letter contract prefixes.
COUNTRIES = ("CR", "GT", "MX", "US")

# Report column order for countries, and the display name of each prefix.
COUNTRY_NAMES = {"CR": "Costa Rica", "GT": "Guatemala", "MX": "Mexico", "US": "USA"}

# Region names accepted in master data, mapped to prefixes (compared trimmed,
# lower-cased).
REGION_ALIASES = {
    "cr": "CR", "costa rica": "CR",
    "gt": "GT", "guatemala": "GT",
    "mx": "MX", "mexico": "MX", "méxico": "MX",
    "us": "US", "usa": "US",
}

# Farmer-number band digit per country.
FARMER_BANDS = {"US": 1, "CR": 2, "GT": 3, "MX": 4}

# Funding cohorts: years funded only by the Canadian pool, and mixed years.
COP_YEARS = (2015, 2017)
MIXED_YEARS = (2016, 2018)
FIRST_ETP_ONLY_YEAR = 2019
MODERN_COHORT_YEAR = 2024
OBLIGATION_FULFILLED_UNTIL = 2023

# Contract status and report-filter values with special meaning.
STATUS_OUT_OF_PROGRAM = "Out of Program"
FILTER_OMIT = "Omit"
FILTER_PENDING_PLANTING = "Pending Planting"

# Unit conversions.
CM_PER_IN = 2.54
FT_PER_M = 3.28084
IN_PER_CM = 0.393701

# Doyle log rule applies from this diameter (inches).
DOYLE_MIN_DBH_IN = 8.0

# Survey label columns and their catalogs (same names).
LABEL_COLUMNS = ("status", "species", "defect", "pest", "disease", "coppiced", "permanent_plot")

# Measure columns of a survey row, stored as text.
MEASURE_COLUMNS = ("defect_ht", "dbh", "tht", "merch_ht")

# Rows per bucket of the skew-safe fill-down scan.
FILL_BUCKET_ROWS = 4096

# Days per month used by the tree-age formula.
DAYS_PER_MONTH = 30.44
