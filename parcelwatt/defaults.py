"""Default study parameters for jobs."""

ROLL_YEAR = 2023
ENCODING = "UTF-8"
SINGLE_FAMILY = "1 FAM DWELLING"

COUNTY = "Larkmoor County"
STUDY_ZIPS = ("78741", "78733")

STATE = "TX"
CITY = "TX, Austin"
DETACHED = "Single-Family Detached"
ATTACHED = "Single-Family Attached"
SEED = 2024

METER_YEARS = (2017, 2018, 2019, 2020, 2021)
# The last year of meter data is incomplete, so it is excluded from the typical-year baseline.
BASELINE_YEARS = (2017, 2018, 2019, 2020)
HOLDOUT_YEAR = 2021
