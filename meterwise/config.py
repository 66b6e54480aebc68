"""Domain constants used as defaults throughout the library.

Every operator takes these as keyword arguments, so a caller with other
meters, buildings or calendars passes their own values instead.
"""

from __future__ import annotations

# Meter codes as stored in the raw readings, in code order 0, 1, 2, 3.
METER_LABELS = ("electricity", "chilledwater", "steam", "hotwater")

# The seven hourly weather measures, in their stored column order.
WEATHER_MEASURES = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)

# Measures lagged by default when combining readings with weather.
DEFAULT_LAG_VARS = ("air_temperature", "dew_temperature", "sea_level_pressure")

# Measures lagged for the correlation study of lagged weather.
CORRELATION_LAG_VARS = (
    "air_temperature",
    "dew_temperature",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)

DEFAULT_MAX_LAG = 3

# Local hour at which the daily air-temperature peak is assumed to fall.
PEAK_LOCAL_HOUR = 14

# Meters known to read wrongly: (meter label, building ids) pairs.
PROBLEM_METERS = (
    ("steam", (1, 3)),
    ("chilledwater", (2,)),
    ("hotwater", (4,)),
)

# The building that the profiling queries compare against its peers.
SUSPECT_BUILDING = 1

# Floor area above which a building counts as large.
LARGE_BUILDING_SQFT = 332884

# Year that building age is measured from.
AGE_REFERENCE_YEAR = 2019

# Precipitation bins: (label, lower bound inclusive, upper bound exclusive).
# A bound of None is open; equal bounds mean an exact value.
PRECIP_BINS = (
    ("-1 error", -1.0, -1.0),
    ("0 mm", 0.0, 0.0),
    ("1-19 mm", 1.0, 20.0),
    ("20-99 mm", 20.0, 100.0),
    ("100+ mm", 100.0, None),
)
PRECIP_NULL_LABEL = "unknown"
# The same bins with labels that sort by depth; anything else is 'none'.
PRECIP_SORTED_BINS = (
    ("-1 error", -1.0, -1.0),
    ("00 mm", 0.0, 0.0),
    ("01-19 mm", 1.0, 20.0),
    ("20-99 mm", 20.0, 100.0),
    ("100+ mm", 100.0, None),
)

# Floor-count bins, same layout as PRECIP_BINS; anything else is FLOOR_OTHER_LABEL.
FLOOR_BINS = (
    ("01 flr", 1.0, 1.0),
    ("02-4 flr", 2.0, 5.0),
    ("05-9 flr", 5.0, 10.0),
    ("10-20 flr", 10.0, 20.0),
    ("20+ flr", 20.0, None),
)
FLOOR_OTHER_LABEL = "none"

# Cyclic periods of the local calendar parts and of wind direction.
CYCLIC_PERIODS = {"month": 12, "dayofweek": 7, "hour": 24, "wind_direction": 360}

# Fixed-date public holidays (month, day); a Saturday one is also observed on
# the Friday before, a Sunday one on the Monday after.
FIXED_HOLIDAYS = ((1, 1), (7, 4), (11, 11), (12, 25))

# Floating public holidays: (month, weekday with Monday = 0, first day, last day)
# meaning "that weekday falling between those days of the month".
# Third Monday of January and February, last Monday of May, first Monday of
# September, second Monday of October, fourth Thursday of November.
FLOATING_HOLIDAYS = (
    (1, 0, 15, 21),
    (2, 0, 15, 21),
    (5, 0, 25, 31),
    (9, 0, 1, 7),
    (10, 0, 8, 14),
    (11, 3, 22, 28),
)

# Feature roles for model input (FeatureSelector rules).
CATEGORICAL_ID_COLUMNS = ("building_id", "site_id", "month", "dayofweek", "hour")
NUMERIC_FEATURE_COLUMNS = (
    "air_temperature",
    "dew_temperature",
    "cloud_coverage",
    "sea_level_pressure",
    "wind_speed",
    "wind_direction",
    "wind_speed_sqrt",
    "square_feet",
    "square_feet_log1p",
    "year_built",
    "building_age",
    "floor_count",
    "is_weekend",
    "is_holiday",
)
NEVER_FEATURE_COLUMNS = ("index", "meter_reading", "meter_reading_log1p")

# Columns always dropped from the model feature table.
FEATURE_DROP_COLUMNS = (
    "meter",
    "meter_reading",
    "meter_reading_log1p",
    "row_id",
    "timestamp",
    "timestamp_local",
    "hour_offset",
)

# Quantile-bin counts of the profiled features.
QUANTILE_BIN_COUNTS = (
    ("square_feet", 8),
    ("building_age", 6),
    ("air_temperature", 10),
    ("cloud_coverage", 4),
    ("dew_temperature", 10),
    ("sea_level_pressure", 8),
    ("wind_direction", 8),
    ("wind_speed", 8),
)

# Equal-width histogram bin counts of the profiled features.
HISTOGRAM_BIN_COUNTS = (
    ("square_feet", 50),
    ("square_feet_ln", 50),
    ("floor_count", 25),
    ("floor_count_log1p", 25),
    ("building_age", 20),
    ("air_temperature", 12),
    ("cloud_coverage", 10),
    ("dew_temperature", 12),
    ("precip_depth_1_hr", 20),
    ("sea_level_pressure", 20),
    ("wind_direction", 20),
    ("wind_speed", 20),
    ("wind_speed_sqrt", 25),
)

# Columns of the base correlation study.
CORRELATION_BASE_COLUMNS = (
    "meter_reading",
    "square_feet",
    "year_built",
    "floor_count",
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)

# Readings later than this after the hour they cover are left out of streamed daily means.
STREAM_LATENESS_SECONDS = 7 * 24 * 3600
