"""Study configuration: the dates, thresholds and names shared by all jobs."""

from datetime import date

SEED = 17

# Date range covering complete weeks, Sunday to Saturday. Earlier reports mostly lack a ward.
FIRST_DATE = date(2002, 5, 5)
LAST_DATE = date(2023, 7, 15)

# Weeks before EARLY_EDGE_END and after LATE_EDGE_START are checked for completeness.
EARLY_EDGE_END = date(2002, 10, 1)
LATE_EDGE_START = date(2022, 11, 1)

# Start date (Sunday) of the last week that the feed covers in full.
LAST_FEED_WEEK = date(2024, 1, 7)

UNKNOWN_WARD = 0
N_TOP_TYPES = 12

# The high-volume series used for spot checks.
SPOT_CHECK_WARD = 28
SPOT_CHECK_TYPE = "THEFT"

# Weekly rows from this date on are held out for validation; earlier rows are randomly split into train and test.
VALID_FROM = date(2023, 1, 20)
TRAIN_FRACTION = 0.667
LABEL_NOISE = 0.25
BACKTEST_YEARS = range(2019, 2024)

# Offence types used for maps and daily forecasts, keyed by the name of their count column.
DAILY_SERIES = {
    "theft": "THEFT",
    "narcotics": "NARCOTICS",
    "weapons_violation": "WEAPONS VIOLATION",
}
MAP_YEARS = (2014, 2019)
FORECAST_TRAIN_END = date(2018, 10, 15)
FORECAST_HOLDOUT_DAYS = 365

# Exclusive (min latitude, max longitude) bounds: loose for mapping, tight for quality checks.
LOCATED_CORNER = (20, -45)
PLAUSIBLE_CORNER = (30, -80)

MAP_SAMPLE_SIZE = 20_000
SPOT_CHECK_SAMPLE_SIZE = 20
