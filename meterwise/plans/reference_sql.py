"""Reference SQL (DuckDB dialect) stating what each job returns.

These statements are an independent, single-machine restatement of the
jobs' semantics over the raw tables registered as views under their own
names; the test suite runs them on small data and compares the Spark jobs
against them. They are written for clarity, not speed, and are never used
by the jobs themselves.
"""

from __future__ import annotations

# Text that parses as a time: exactly YYYY-MM-DD HH:MM:SS and a valid calendar time.
_PARSE = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)
_METER = (
    "CASE {c} WHEN 0 THEN 'electricity' WHEN 1 THEN 'chilledwater' "
    "WHEN 2 THEN 'steam' WHEN 3 THEN 'hotwater' END"
)
_MEASURES = [
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
]
_NAN_NULL = ",\n         ".join(f"CASE WHEN NOT isnan({m}) THEN {m} END AS {m}" for m in _MEASURES)

# Faulty meters: steam of buildings 1 and 3, chilled water of 2, hot water of 4.
PROBLEM_TAG_SQL = (
    "CASE WHEN (meter = 'steam' AND building_id IN (1, 3)) OR (meter = 'chilledwater' AND building_id = 2) "
    "OR (meter = 'hotwater' AND building_id = 4) THEN 1 ELSE 0 END"
)

# Public holidays of a date d: fixed dates, their observed Friday/Monday, and nth weekdays.
_FIXED = (
    "((month({d}) = 1 AND day({d}) = 1) OR (month({d}) = 7 AND day({d}) = 4) "
    "OR (month({d}) = 11 AND day({d}) = 11) OR (month({d}) = 12 AND day({d}) = 25))"
)


def _holiday(d: str) -> str:
    wd = f"(isodow({d}) - 1)"
    return (
        f"CASE WHEN {_FIXED.format(d=d)} "
        f"OR ({wd} = 4 AND {_FIXED.format(d=f'({d} + 1)')}) "
        f"OR ({wd} = 0 AND {_FIXED.format(d=f'({d} - 1)')}) "
        f"OR (month({d}) = 1 AND {wd} = 0 AND day({d}) BETWEEN 15 AND 21) "
        f"OR (month({d}) = 2 AND {wd} = 0 AND day({d}) BETWEEN 15 AND 21) "
        f"OR (month({d}) = 5 AND {wd} = 0 AND day({d}) >= 25) "
        f"OR (month({d}) = 9 AND {wd} = 0 AND day({d}) <= 7) "
        f"OR (month({d}) = 10 AND {wd} = 0 AND day({d}) BETWEEN 8 AND 14) "
        f"OR (month({d}) = 11 AND {wd} = 3 AND day({d}) BETWEEN 22 AND 28) "
        f"THEN 1 ELSE 0 END"
    )


LOADED_READINGS_CTE = f"""
loaded_readings AS (
  SELECT building_id,
         {_METER.format(c='meter')} AS meter,
         {_PARSE.format(c='"timestamp"')} AS "timestamp",
         CASE WHEN NOT isnan(meter_reading) THEN meter_reading END AS meter_reading,
         received_at
  FROM meter_readings
)"""

LOADED_REQUESTS_CTE = f"""
loaded_requests AS (
  SELECT row_id, building_id,
         {_METER.format(c='meter')} AS meter,
         {_PARSE.format(c='"timestamp"')} AS "timestamp"
  FROM meter_requests
)"""

LOADED_WEATHER_CTE = f"""
loaded_weather AS (
  SELECT 'train' AS dataset, site_id, {_PARSE.format(c='"timestamp"')} AS "timestamp",
         {_NAN_NULL}
  FROM weather_train
  UNION ALL
  SELECT 'test' AS dataset, site_id, {_PARSE.format(c='"timestamp"')} AS "timestamp",
         {_NAN_NULL}
  FROM weather_test
),
train_weather AS (SELECT * EXCLUDE (dataset) FROM loaded_weather WHERE dataset = 'train'),
test_weather AS (SELECT * EXCLUDE (dataset) FROM loaded_weather WHERE dataset = 'test')"""

_AVG = ", ".join(f"avg({m}) AS {m}" for m in _MEASURES)
_M = ", ".join(f"m.{m}" for m in _MEASURES)
_FFILL = ", ".join(f"last_value({m} IGNORE NULLS) OVER w AS {m}" for m in _MEASURES)
_SEEDED = ", ".join(
    f"coalesce(f.{m}, s.{m}{', 0.0' if m == 'precip_depth_1_hr' else ''}) AS {m}" for m in _MEASURES
)


def _grid_ctes(p: str, src: str) -> str:
    return f"""
{p}_bounds AS (SELECT min(CAST("timestamp" AS DATE)) AS lo, max(CAST("timestamp" AS DATE)) AS hi FROM {src}),
{p}_sites AS (SELECT DISTINCT site_id FROM {src} WHERE site_id IS NOT NULL),
{p}_hours AS (
  SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS "timestamp"
  FROM {p}_bounds WHERE lo IS NOT NULL
),
{p}_grid AS (SELECT s.site_id, h."timestamp" FROM {p}_sites s CROSS JOIN {p}_hours h),
{p}_onhour AS (SELECT * FROM {src} WHERE "timestamp" IS NOT NULL AND minute("timestamp") = 0 AND second("timestamp") = 0),
{p}_merged AS (SELECT site_id, "timestamp", {_AVG}, 1 AS filled_in FROM {p}_onhour GROUP BY site_id, "timestamp"),
{p}_unfilled AS (
  SELECT g.site_id, g."timestamp", {_M}, m.filled_in
  FROM {p}_grid g LEFT JOIN {p}_merged m ON m.site_id = g.site_id AND m."timestamp" = g."timestamp"
),
{p}_seed AS (SELECT {_AVG} FROM {p}_merged WHERE "timestamp" = (SELECT CAST(lo AS TIMESTAMP) FROM {p}_bounds)),
{p}_ffill AS (
  SELECT site_id, "timestamp", {_FFILL} FROM {p}_unfilled
  WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
{p}_filled AS (SELECT f.site_id, f."timestamp", {_SEEDED} FROM {p}_ffill f CROSS JOIN {p}_seed s)"""


def _lag_cols(vars_: list[str], k_max: int = 3) -> str:
    return ", ".join(f"lag({v}, {k}) OVER w AS {v}_lag_{k}" for k in range(1, k_max + 1) for v in vars_)


def _lag_names(vars_: list[str], k_max: int = 3) -> list[str]:
    return [f"{v}_lag_{k}" for k in range(1, k_max + 1) for v in vars_]


_LAG3 = ["air_temperature", "dew_temperature", "sea_level_pressure"]
_LAG5 = ["air_temperature", "dew_temperature", "sea_level_pressure", "wind_direction", "wind_speed"]

OFFSETS_CTE = """
hourly_temp AS (
  SELECT site_id, hour("timestamp") AS h, avg(air_temperature) AS m
  FROM train_weather WHERE "timestamp" IS NOT NULL GROUP BY site_id, hour("timestamp")
),
offsets AS (
  SELECT site_id, CAST(h AS INTEGER) AS hour_max_temp, CAST(h - 14 AS INTEGER) AS hour_offset
  FROM (SELECT site_id, h, row_number() OVER (PARTITION BY site_id ORDER BY m DESC, h) AS rn
        FROM hourly_temp WHERE m IS NOT NULL)
  WHERE rn = 1
)"""

OFFSETS_ALL_TIES_CTE = """
offsets_all AS (
  SELECT site_id, CAST(h AS INTEGER) AS hour_max_temp, CAST(h - 14 AS INTEGER) AS hour_offset
  FROM (SELECT site_id, h, m, max(m) OVER (PARTITION BY site_id) AS top FROM hourly_temp WHERE m IS NOT NULL)
  WHERE m = top
)"""

_WEATHER_OUT = ", ".join(f"g.{m}" for m in _MEASURES)
_LAG3_OUT = ", ".join(f"g.{c}" for c in _lag_names(_LAG3))
_LAG5_OUT = ", ".join(f"g.{c}" for c in _lag_names(_LAG5))


def _combined_ctes(target: str, lagged: str, lag_out: str, extra: str = "") -> str:
    return f"""
combined_base AS (
  SELECT r.* {extra}, b.site_id, b.primary_use, b.square_feet, b.year_built, b.floor_count,
         {_WEATHER_OUT}, {lag_out}, o.hour_offset,
         r."timestamp" - to_hours(o.hour_offset) AS timestamp_local
  FROM {target} r
  LEFT JOIN buildings b ON b.building_id = r.building_id
  LEFT JOIN {lagged} g ON g.site_id = b.site_id AND g."timestamp" = r."timestamp"
  LEFT JOIN offsets o ON o.site_id = b.site_id
),
combined AS (
  SELECT *, CAST(month(timestamp_local) AS INTEGER) AS month,
         CAST(isodow(timestamp_local) - 1 AS INTEGER) AS dayofweek,
         CAST(hour(timestamp_local) AS INTEGER) AS hour
  FROM combined_base
),
tagged AS (SELECT *, {PROBLEM_TAG_SQL} AS problem_tag FROM combined),
clean AS (SELECT * EXCLUDE (problem_tag) FROM tagged WHERE problem_tag = 0)"""


TRAIN_CTES = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + ",\n"
    + LOADED_WEATHER_CTE.strip()
    + ","
    + _grid_ctes("tr", "train_weather")
    + ",\ntr_lagged AS (SELECT *, "
    + _lag_cols(_LAG3)
    + ' FROM tr_filled WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp")),'
    + OFFSETS_CTE
    + ","
    + _combined_ctes("(SELECT * EXCLUDE (received_at) FROM loaded_readings)", "tr_lagged", _LAG3_OUT)
)

TRAIN_LAG5_CTES = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + ",\n"
    + LOADED_WEATHER_CTE.strip()
    + ","
    + _grid_ctes("tr", "train_weather")
    + ",\ntr_lagged AS (SELECT *, "
    + _lag_cols(_LAG5)
    + ' FROM tr_filled WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp")),'
    + OFFSETS_CTE
    + ","
    + _combined_ctes("(SELECT * EXCLUDE (received_at) FROM loaded_readings)", "tr_lagged", _LAG5_OUT)
)

_COMBINED_COLS = (
    'building_id, meter, "timestamp", meter_reading, site_id, primary_use, square_feet, year_built, floor_count, '
    + ", ".join(_MEASURES)
    + ", "
    + ", ".join(_lag_names(_LAG3))
    + ", hour_offset, timestamp_local, month, dayofweek, hour"
)

SITE_LOCAL_HOUR_PROFILE_SQL = (
    TRAIN_CTES
    + """
SELECT site_id, hour, count(*) AS readings, avg(meter_reading) AS mean_reading,
       avg(air_temperature) AS mean_air_temperature, avg(air_temperature_lag_1) AS mean_air_temperature_lag_1
FROM combined WHERE site_id IS NOT NULL AND hour IS NOT NULL GROUP BY site_id, hour"""
)

COMBINE_TRAINING_DATA_SQL = TRAIN_CTES + f"\nSELECT {_COMBINED_COLS} FROM combined"

COMBINE_TEST_DATA_SQL = (
    "WITH "
    + LOADED_REQUESTS_CTE.strip()
    + ",\n"
    + LOADED_WEATHER_CTE.strip()
    + ","
    + _grid_ctes("te", "test_weather")
    + ",\nte_lagged AS (SELECT *, "
    + _lag_cols(_LAG3)
    + ' FROM te_filled WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp")),'
    + OFFSETS_CTE
    + ","
    + _combined_ctes("loaded_requests", "te_lagged", _LAG3_OUT)
    + "\nSELECT row_id, "
    + _COMBINED_COLS.replace(", meter_reading", "")
    + " FROM combined"
)

LOAD_READINGS_SQL = "WITH " + LOADED_READINGS_CTE.strip() + "\nSELECT * FROM loaded_readings"
LOAD_REQUESTS_SQL = "WITH " + LOADED_REQUESTS_CTE.strip() + "\nSELECT * FROM loaded_requests"
LOAD_BUILDINGS_SQL = "SELECT building_id, site_id, primary_use, square_feet, year_built, floor_count FROM buildings"
LOAD_WEATHER_SQL = "WITH " + LOADED_WEATHER_CTE.strip() + "\nSELECT * FROM loaded_weather"

VALIDATE_READINGS_SQL = f"""
WITH parsed AS (
  SELECT r.*, {_PARSE.format(c='r."timestamp"')} AS ts,
         EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = r.building_id) AS known
  FROM meter_readings r
), checked AS (
  SELECT building_id, meter, "timestamp", meter_reading, received_at,
         CASE WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN meter IS NULL OR meter NOT BETWEEN 0 AND 3 THEN 'bad_meter'
              WHEN NOT known THEN 'unknown_building'
              WHEN minute(ts) <> 0 OR second(ts) <> 0 THEN 'off_hour'
              WHEN meter_reading IS NULL OR isnan(meter_reading) THEN 'missing_reading'
         END AS reason
  FROM parsed
)
SELECT * FROM checked WHERE reason IS NOT NULL"""

DEDUPE_READINGS_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """
SELECT building_id, meter, "timestamp", meter_reading, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY building_id, meter, "timestamp"
                               ORDER BY received_at DESC, meter_reading DESC NULLS LAST) AS rn
  FROM loaded_readings WHERE "timestamp" IS NOT NULL AND meter IS NOT NULL
) WHERE rn = 1"""
)

# The latest delivery per building, meter and time, then its finite readings summed by day.
_DAILY_TOTALS = (
    "WITH latest AS (" + DEDUPE_READINGS_SQL + """),
totals AS (
  SELECT building_id, meter, CAST("timestamp" AS DATE) AS dt, count(*) AS readings, sum(meter_reading) AS total_reading,
         max(received_at) AS last_received_at
  FROM latest WHERE isfinite(meter_reading) GROUP BY ALL
)"""
)
REFRESH_DAILY_TOTALS_SQL = _DAILY_TOTALS + "\nSELECT * FROM totals"
STORED_DAILY_MEANS_SQL = (
    _DAILY_TOTALS
    + """,
joined AS (SELECT * FROM totals LEFT JOIN (SELECT building_id, site_id, primary_use FROM buildings) USING (building_id)),
parts AS (
  SELECT 'all' AS segment, dt, NULL AS meter, NULL AS site_id, NULL AS primary_use, readings, total_reading FROM joined
  UNION ALL SELECT 'meter', dt, meter, NULL, NULL, readings, total_reading FROM joined
  UNION ALL SELECT 'site', dt, NULL, site_id, NULL, readings, total_reading FROM joined WHERE site_id IS NOT NULL
  UNION ALL SELECT 'meter and use', dt, meter, NULL, primary_use, readings, total_reading FROM joined WHERE primary_use IS NOT NULL
)
SELECT segment, dt, meter, site_id, primary_use, CAST(sum(readings) AS BIGINT) AS readings, sum(total_reading) / sum(readings) AS mean_reading
FROM parts GROUP BY ALL"""
)

SITE_OUTAGES_SQL = (
    "WITH latest AS (" + DEDUPE_READINGS_SQL + """),
days AS (
  SELECT site_id, building_id, CAST("timestamp" AS DATE) AS dt, bool_and(meter_reading = 0) AS silent
  FROM latest JOIN buildings USING (building_id) WHERE isfinite(meter_reading) GROUP BY ALL
),
sites AS (
  SELECT site_id, dt, count(*) AS metered_buildings, count(*) FILTER (silent) AS silent_buildings,
         CASE WHEN 2 * count(*) FILTER (silent) > count(*) THEN 1 ELSE 0 END AS is_outage
  FROM days GROUP BY ALL
),
runs AS (SELECT *, dt - CAST(row_number() OVER (PARTITION BY site_id, is_outage ORDER BY dt) AS INTEGER) AS start FROM sites)
SELECT site_id, dt, metered_buildings, silent_buildings, is_outage,
       CASE WHEN is_outage = 1 THEN count(*) OVER (PARTITION BY site_id, is_outage, start) ELSE 0 END AS outage_days
FROM runs"""
)
ENERGY_BENCHMARK_SQL = (
    "WITH latest AS (" + DEDUPE_READINGS_SQL + """),
hours AS (
  SELECT building_id, meter, date_trunc('hour', "timestamp") AS hour, sum(meter_reading) AS use
  FROM latest WHERE isfinite(meter_reading) GROUP BY ALL
),
meters AS (
  SELECT building_id, meter, trim(lower(primary_use), ' ') AS use_group, round(avg(use) / any_value(square_feet), 12) AS intensity
  FROM hours JOIN buildings USING (building_id) WHERE square_feet > 0 AND primary_use IS NOT NULL
  GROUP BY building_id, meter, primary_use
)
SELECT building_id, meter, use_group, intensity, count(*) OVER peers AS peers, median(intensity) OVER peers AS peer_median,
       rank() OVER (PARTITION BY use_group, meter ORDER BY intensity DESC) AS use_rank
FROM meters WINDOW peers AS (PARTITION BY use_group, meter)"""
)

_NUMERIC_COLUMNS = [
    ("buildings", "building_id", "BIGINT"),
    ("buildings", "site_id", "BIGINT"),
    ("buildings", "square_feet", "BIGINT"),
    ("buildings", "year_built", "INT"),
    ("buildings", "floor_count", "INT"),
    ("meter_readings", "building_id", "BIGINT"),
    ("meter_readings", "meter", "INT"),
    ("meter_readings", "meter_reading", "DOUBLE"),
    ("meter_requests", "row_id", "BIGINT"),
    ("meter_requests", "building_id", "BIGINT"),
    ("meter_requests", "meter", "INT"),
] + [(t, c, "DOUBLE" if c != "site_id" else "BIGINT") for t in ("weather_train", "weather_test") for c in ["site_id", *_MEASURES]]


def _narrow_row(table: str, col: str, stored: str) -> str:
    if stored == "DOUBLE":
        v = f"CASE WHEN NOT isnan({col}) THEN {col} END"
        narrow = (
            "CASE WHEN lo IS NULL THEN 'DOUBLE' WHEN lo > -3.4028235e38 AND hi < 3.4028235e38 "
            "THEN 'FLOAT' ELSE 'DOUBLE' END"
        )
    else:
        v = f"CAST({col} AS DOUBLE)"
        narrow = (
            f"CASE WHEN lo IS NULL THEN '{stored}' "
            "WHEN lo > -128 AND hi < 127 THEN 'TINYINT' "
            "WHEN lo > -32768 AND hi < 32767 THEN 'SMALLINT' "
            "WHEN lo > -2147483648 AND hi < 2147483647 THEN 'INT' ELSE 'BIGINT' END"
        )
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{stored}' AS stored_type, lo AS min_value, "
        f"hi AS max_value, {narrow} AS narrow_type FROM (SELECT min({v}) AS lo, max({v}) AS hi FROM {table})"
    )


NARROW_TYPES_REPORT_SQL = "\nUNION ALL\n".join(_narrow_row(t, c, s) for t, c, s in _NUMERIC_COLUMNS)

CATEGORY_LEVELS_SQL = """
SELECT primary_use, CAST(row_number() OVER (ORDER BY primary_use) - 1 AS INTEGER) AS level, buildings
FROM (SELECT primary_use, count(*) AS buildings FROM buildings WHERE primary_use IS NOT NULL GROUP BY primary_use)"""

PREVIEW_ROWS_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """
SELECT * FROM loaded_readings
ORDER BY building_id NULLS FIRST, meter NULLS FIRST, "timestamp" NULLS FIRST, received_at NULLS FIRST,
         meter_reading NULLS FIRST
LIMIT 5"""
)

HOLIDAY_CALENDAR_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + ",\n"
    + LOADED_REQUESTS_CTE.strip()
    + f""",
years AS (
  SELECT min(y) AS lo, max(y) AS hi FROM (
    SELECT year("timestamp") AS y FROM loaded_readings UNION ALL SELECT year("timestamp") FROM loaded_requests)
),
days AS (
  SELECT CAST(unnest(generate_series(make_date(CAST(lo AS BIGINT), 1, 1), make_date(CAST(hi AS BIGINT), 12, 31), INTERVAL 1 DAY)) AS DATE) AS dt
  FROM years WHERE lo IS NOT NULL
)
SELECT dt, {_holiday('dt')} AS is_holiday, CAST(isodow(dt) - 1 AS INTEGER) AS dayofweek FROM days"""
)

_WEATHER_ONLY = "WITH " + LOADED_WEATHER_CTE.strip() + ","

HOURLY_WEATHER_GRID_SQL = (
    _WEATHER_ONLY
    + _grid_ctes("tr", "train_weather")
    + f"""
SELECT g.site_id, g."timestamp", {", ".join("o." + m for m in _MEASURES)}, o.filled_in
FROM tr_grid g LEFT JOIN (SELECT *, 1 AS filled_in FROM tr_onhour) o
  ON o.site_id = g.site_id AND o."timestamp" = g."timestamp\""""
)

FILL_WEATHER_SQL = _WEATHER_ONLY + _grid_ctes("tr", "train_weather") + "\nSELECT * FROM tr_filled"
FILL_TEST_WEATHER_SQL = _WEATHER_ONLY + _grid_ctes("te", "test_weather") + "\nSELECT * FROM te_filled"

WEATHER_LAGS_SQL = (
    _WEATHER_ONLY
    + _grid_ctes("tr", "train_weather")
    + f"""
SELECT site_id, "timestamp", {", ".join(_LAG3)}, {_lag_cols(_LAG3)}, filled_in
FROM tr_unfilled WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp")"""
)

FILLED_WEATHER_LAGS_SQL = (
    _WEATHER_ONLY
    + _grid_ctes("tr", "train_weather")
    + f"""
SELECT site_id, "timestamp", {", ".join(_LAG5)}, {_lag_cols(_LAG5)}
FROM tr_filled WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp")"""
)

LEARN_SITE_OFFSETS_SQL = _WEATHER_ONLY + OFFSETS_CTE + "\nSELECT * FROM offsets"
LEARN_SITE_OFFSETS_ALL_TIES_SQL = _WEATHER_ONLY + OFFSETS_CTE + "," + OFFSETS_ALL_TIES_CTE + "\nSELECT * FROM offsets_all"

HOURLY_TEMPERATURE_PROFILE_SQL = (
    _WEATHER_ONLY
    + OFFSETS_CTE
    + """,
rows_ AS (
  SELECT w.site_id, w."timestamp", w.air_temperature, o.hour_offset FROM train_weather w JOIN offsets o USING (site_id)
  WHERE w."timestamp" IS NOT NULL AND w.air_temperature IS NOT NULL
)
SELECT site_id, 'utc' AS clock, CAST(hour("timestamp") AS INTEGER) AS hour, avg(air_temperature) AS mean_air_temperature
FROM rows_ GROUP BY 1, 2, 3
UNION ALL
SELECT site_id, 'local', CAST(hour("timestamp" - to_hours(hour_offset)) AS INTEGER), avg(air_temperature)
FROM rows_ GROUP BY 1, 2, 3"""
)

COMPARE_WEATHER_DATASETS_SQL = (
    "WITH "
    + LOADED_WEATHER_CTE.strip()
    + f""",
daily AS (
  SELECT dataset, CAST("timestamp" AS DATE) AS dt, {_AVG}
  FROM loaded_weather WHERE "timestamp" IS NOT NULL GROUP BY dataset, CAST("timestamp" AS DATE)
)
SELECT dataset, dt, measure, mean_value FROM daily
UNPIVOT INCLUDE NULLS (mean_value FOR measure IN ({", ".join(_MEASURES)}))"""
)

NULL_PROFILE_SQL = (
    "WITH "
    + LOADED_WEATHER_CTE.strip()
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT dataset, '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct "
        f"FROM loaded_weather GROUP BY dataset"
        for c in ["site_id", '"timestamp"', *_MEASURES]
    ).replace("'\"timestamp\"'", "'timestamp'")
)

WEATHER_TIME_COVERAGE_SQL = (
    "WITH "
    + LOADED_WEATHER_CTE.strip()
    + """
SELECT dataset, site_id, count(*) AS rows, count("timestamp") AS timestamp_count,
       count(air_temperature) AS air_temperature_count, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM loaded_weather GROUP BY dataset, site_id"""
)

MAHALANOBIS_WEATHER_SQL = (
    "WITH "
    + LOADED_WEATHER_CTE.strip()
    + """,
fit AS (
  SELECT avg(air_temperature) AS mx, avg(wind_speed) AS my, var_samp(air_temperature) AS a,
         covar_samp(air_temperature, wind_speed) AS b, var_samp(wind_speed) AS c
  FROM train_weather WHERE air_temperature IS NOT NULL AND wind_speed IS NOT NULL
)
SELECT dataset, site_id, "timestamp", air_temperature, wind_speed,
       (c * (air_temperature - mx) * (air_temperature - mx) - 2 * b * (air_temperature - mx) * (wind_speed - my)
        + a * (wind_speed - my) * (wind_speed - my)) / (a * c - b * b) AS mahalanobis_sq
FROM loaded_weather CROSS JOIN fit"""
)

_PRECIP_BIN = """CASE WHEN {c} IS NULL THEN 'unknown' WHEN {c} = -1 THEN '-1 error' WHEN {c} = 0 THEN '0 mm'
     WHEN {c} >= 1 AND {c} < 20 THEN '1-19 mm' WHEN {c} >= 20 AND {c} < 100 THEN '20-99 mm'
     WHEN {c} >= 100 THEN '100+ mm' END"""
_FLOOR_BIN = """CASE WHEN {c} = 1 THEN '01 flr' WHEN {c} >= 2 AND {c} < 5 THEN '02-4 flr'
     WHEN {c} >= 5 AND {c} < 10 THEN '05-9 flr' WHEN {c} >= 10 AND {c} < 20 THEN '10-20 flr'
     WHEN {c} >= 20 THEN '20+ flr' ELSE 'none' END"""

WEATHER_FEATURES_SQL = (
    "WITH "
    + LOADED_WEATHER_CTE.strip()
    + f"""
SELECT dataset, site_id, "timestamp", {_PRECIP_BIN.format(c='precip_depth_1_hr')} AS precip_depth_1_hr_bin,
       sin(2 * pi() * wind_direction / 360) AS wind_direction_sin, cos(2 * pi() * wind_direction / 360) AS wind_direction_cos,
       CASE WHEN wind_speed >= 0 THEN sqrt(wind_speed) END AS wind_speed_sqrt
FROM loaded_weather"""
)

DAILY_MEAN_SQL = (
    TRAIN_CTES
    + """
SELECT CAST("timestamp" AS DATE) AS dt, count(*) AS rows, avg(meter_reading) AS mean_reading,
       avg(CASE WHEN meter_reading > -1 THEN ln(1 + meter_reading) END) AS mean_log1p_reading
FROM combined WHERE "timestamp" IS NOT NULL GROUP BY 1"""
)

DAILY_MEAN_BY_METER_SQL = (
    TRAIN_CTES
    + """
SELECT meter, CAST("timestamp" AS DATE) AS dt, avg(meter_reading) AS mean_reading,
       avg(meter_reading) FILTER (WHERE problem_tag = 0) AS clean_mean_reading
FROM tagged WHERE meter IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2"""
)

DAILY_MEAN_BY_SITE_SQL = (
    TRAIN_CTES
    + """
SELECT site_id, CAST("timestamp" AS DATE) AS dt, avg(meter_reading) AS mean_reading
FROM clean WHERE site_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2"""
)

DAILY_MEAN_BY_METER_USE_SQL = (
    TRAIN_CTES
    + """
SELECT meter, primary_use, CAST("timestamp" AS DATE) AS dt, avg(meter_reading) AS mean_reading
FROM clean WHERE meter IS NOT NULL AND primary_use IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2, 3"""
)

_TIME_SEGMENT_BODY = """
segments AS (
  SELECT 'hour' AS segment, hour AS segment_value, CAST("timestamp" AS DATE) AS dt, meter_reading FROM clean
  WHERE "timestamp" IS NOT NULL AND hour IS NOT NULL
  UNION ALL
  SELECT 'dayofweek', dayofweek, CAST("timestamp" AS DATE), meter_reading FROM clean
  WHERE "timestamp" IS NOT NULL AND dayofweek IS NOT NULL
  UNION ALL
  SELECT 'month', month, CAST("timestamp" AS DATE), meter_reading FROM clean
  WHERE "timestamp" IS NOT NULL AND month IS NOT NULL
),
segment_means AS (
  SELECT segment, segment_value, dt, avg(meter_reading) AS mean_reading FROM segments GROUP BY 1, 2, 3
)"""

DAILY_MEAN_BY_TIME_SEGMENT_SQL = TRAIN_CTES + "," + _TIME_SEGMENT_BODY + "\nSELECT * FROM segment_means"

DAILY_MEAN_BY_DAY_FLAG_SQL = (
    TRAIN_CTES
    + f""",
flags AS (
  SELECT 'is_holiday' AS flag, {_holiday('CAST(timestamp_local AS DATE)')} AS flag_value,
         CAST(timestamp_local AS DATE) AS local_dt, meter_reading FROM clean WHERE timestamp_local IS NOT NULL
  UNION ALL
  SELECT 'is_weekend', CASE WHEN isodow(timestamp_local) >= 6 THEN 1 ELSE 0 END,
         CAST(timestamp_local AS DATE), meter_reading FROM clean WHERE timestamp_local IS NOT NULL
)
SELECT flag, CAST(flag_value AS INTEGER) AS flag_value, local_dt, avg(meter_reading) AS mean_reading
FROM flags GROUP BY 1, 2, 3"""
)

DAILY_MEAN_BY_PRECIP_BIN_SQL = (
    TRAIN_CTES
    + f"""
SELECT dt, precip_bin, avg(meter_reading) AS mean_reading FROM (
  SELECT CAST("timestamp" AS DATE) AS dt, {_PRECIP_BIN.format(c='precip_depth_1_hr')} AS precip_bin, meter_reading
  FROM clean WHERE "timestamp" IS NOT NULL
) WHERE precip_bin IS NOT NULL GROUP BY 1, 2"""
)

RAIN_EFFECT_SQL = (
    TRAIN_CTES
    + """,
binned AS (
  SELECT building_id, meter, month, meter_reading,
         CASE WHEN precip_depth_1_hr = -1 THEN '-1 error' WHEN precip_depth_1_hr = 0 THEN '00 mm'
              WHEN precip_depth_1_hr >= 1 AND precip_depth_1_hr < 20 THEN '01-19 mm'
              WHEN precip_depth_1_hr >= 20 AND precip_depth_1_hr < 100 THEN '20-99 mm'
              WHEN precip_depth_1_hr >= 100 THEN '100+ mm' ELSE 'none' END AS precip_bin
  FROM clean WHERE meter IS NOT NULL AND month IS NOT NULL AND isfinite(meter_reading)
),
levels AS (
  SELECT *, avg(meter_reading) FILTER (precip_bin = '00 mm') OVER (PARTITION BY building_id, meter, month) AS dry FROM binned
)
SELECT meter, precip_bin, count(*) AS readings, avg(meter_reading) AS mean_reading, avg(dry) AS dry_mean_reading,
       CASE WHEN avg(dry) <> 0 THEN avg(meter_reading) / avg(dry) END AS relative_use
FROM levels WHERE dry IS NOT NULL GROUP BY meter, precip_bin"""
)

# Least squares on two regressors, from their covariances, for every whole degree that may be the balance temperature.
TEMPERATURE_RESPONSE_SQL = (
    "WITH latest AS (" + DEDUPE_READINGS_SQL + "), filled AS (" + FILL_WEATHER_SQL + """),
uses AS (
  SELECT building_id, meter, CAST("timestamp" AS DATE) AS dt, round(avg(meter_reading), 9) AS y
  FROM latest WHERE isfinite(meter_reading) GROUP BY ALL
),
temperatures AS (
  SELECT site_id, CAST("timestamp" AS DATE) AS dt, round(avg(air_temperature), 9) AS t FROM filled GROUP BY ALL
),
days AS (
  SELECT u.building_id, meter, y, t FROM uses u JOIN buildings b ON u.building_id = b.building_id
  JOIN temperatures w ON w.site_id = b.site_id AND w.dt = u.dt WHERE t IS NOT NULL
),
meters AS (
  SELECT building_id, meter, count(*) AS days, count(DISTINCT t) >= 3 AND min(y) < max(y) AS fits FROM days GROUP BY ALL
),
sums AS (
  SELECT building_id, meter, b, avg(y) AS my, avg(greatest(0, b - t)) AS mh, avg(greatest(0, t - b)) AS mc, var_pop(y) AS yy,
         var_pop(greatest(0, b - t)) AS hh, var_pop(greatest(0, t - b)) AS cc, covar_pop(greatest(0, b - t), greatest(0, t - b)) AS hc,
         covar_pop(greatest(0, b - t), y) AS hy, covar_pop(greatest(0, t - b), y) AS cy
  FROM days JOIN meters USING (building_id, meter), (SELECT unnest(range(-80, 81)) AS b) WHERE fits GROUP BY ALL
  HAVING 10 * count(*) FILTER (t < b) >= count(*) AND 10 * count(*) FILTER (t > b) >= count(*)
),
slopes AS (
  SELECT *, (cc * hy - hc * cy) / (hh * cc - hc * hc) AS h, (hh * cy - hc * hy) / (hh * cc - hc * hc) AS c FROM sums
),
scored AS (
  SELECT *, (h * hy + c * cy) / yy AS r2, max((h * hy + c * cy) / yy) OVER (PARTITION BY building_id, meter) AS best FROM slopes
),
chosen AS (
  SELECT * FROM scored WHERE r2 >= best - 0.000001 QUALIFY row_number() OVER (PARTITION BY building_id, meter ORDER BY b) = 1
)
SELECT m.building_id, m.meter, days, CAST(b AS INTEGER) AS balance_temperature, my - h * mh - c * mc AS base_load,
       h AS heating_slope, c AS cooling_slope, r2 AS r_squared
FROM meters m LEFT JOIN chosen s ON m.building_id = s.building_id AND m.meter = s.meter"""
)

DAILY_MEAN_BY_FLOOR_BIN_SQL = (
    TRAIN_CTES
    + f"""
SELECT CAST("timestamp" AS DATE) AS dt, {_FLOOR_BIN.format(c='floor_count')} AS floor_bin, avg(meter_reading) AS mean_reading
FROM clean WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""
)

DAILY_ENTITY_VS_REST_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """
SELECT CAST("timestamp" AS DATE) AS dt,
       avg(meter_reading) FILTER (WHERE building_id = 1) AS suspect_mean,
       avg(meter_reading) FILTER (WHERE building_id <> 1) AS rest_mean
FROM loaded_readings WHERE meter = 'steam' AND "timestamp" IS NOT NULL AND meter_reading IS NOT NULL GROUP BY 1"""
)

TOP_STEAM_BUILDINGS_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """
SELECT CAST(row_number() OVER (ORDER BY mean_reading DESC, building_id) AS INTEGER) AS rank, building_id, mean_reading, readings
FROM (SELECT building_id, avg(meter_reading) AS mean_reading, count(*) AS readings FROM loaded_readings
      WHERE meter = 'steam' AND meter_reading IS NOT NULL GROUP BY building_id)
ORDER BY mean_reading DESC, building_id LIMIT 10"""
)

TOP_PRECIP_VALUES_SQL = (
    TRAIN_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, precip_depth_1_hr) AS INTEGER) AS rank, precip_depth_1_hr, count
FROM (SELECT precip_depth_1_hr, count(*) AS count FROM clean WHERE precip_depth_1_hr IS NOT NULL GROUP BY 1)
ORDER BY count DESC, precip_depth_1_hr LIMIT 10"""
)

ENTITY_PROFILE_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """,
meters AS (
  SELECT building_id, coalesce(list_sort(list_distinct(list(meter) FILTER (WHERE meter IS NOT NULL))), []) AS meters
  FROM loaded_readings GROUP BY building_id
),
top AS (SELECT max(square_feet) AS max_square_feet FROM buildings)
SELECT m.building_id,
       CASE WHEN b.primary_use IS NULL THEN CAST([] AS VARCHAR[]) ELSE [b.primary_use] END AS primary_uses,
       m.meters, b.square_feet, t.max_square_feet,
       CASE WHEN t.max_square_feet <> 0 THEN CAST(b.square_feet AS DOUBLE) / t.max_square_feet END AS area_ratio
FROM meters m LEFT JOIN buildings b USING (building_id) CROSS JOIN top t"""
)

MEDIAN_COMPARISON_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """,
rows_ AS (SELECT * FROM loaded_readings WHERE meter IS NOT NULL AND meter_reading IS NOT NULL)
SELECT meter, quantile_cont(meter_reading, 0.5) AS meter_median,
       quantile_cont(meter_reading, 0.5) FILTER (WHERE building_id = 1) AS suspect_median,
       avg(meter_reading) FILTER (WHERE building_id = 1) AS suspect_mean
FROM rows_ GROUP BY meter"""
)

SEMI_JOIN_COHORT_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """
SELECT * FROM loaded_readings r
WHERE EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = r.building_id AND b.square_feet > 332884)"""
)

SITE_STEAM_PEERS_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + f"""
SELECT building_id, "timestamp", meter_reading FROM loaded_readings r
WHERE meter = 'steam' AND meter_reading IS NOT NULL AND {PROBLEM_TAG_SQL} = 0 AND building_id <> 1
  AND EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = r.building_id AND b.site_id = 0)"""
)


def _box(source: str, value: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    join = f"USING ({group})" if group else "ON TRUE"
    return f"""
q AS (
  SELECT {g}count(*) AS n, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
         quantile_cont({value}, 0.75) AS q3
  FROM {source} {by}
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT {g}f.n, f.q1, f.median, f.q3,
       CAST(min(s.{value}) FILTER (WHERE s.{value} BETWEEN f.lo AND f.hi) AS DOUBLE) AS whisker_low,
       CAST(max(s.{value}) FILTER (WHERE s.{value} BETWEEN f.lo AND f.hi) AS DOUBLE) AS whisker_high,
       count(*) FILTER (WHERE s.{value} < f.lo OR s.{value} > f.hi) AS outliers
FROM {source} s JOIN f {join}
GROUP BY {g}f.n, f.q1, f.median, f.q3"""


COHORT_COMPARISON_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """,
steam AS (
  SELECT r.building_id, r.meter_reading, b.site_id, b.square_feet FROM loaded_readings r
  LEFT JOIN buildings b USING (building_id) WHERE r.meter = 'steam' AND r.meter_reading IS NOT NULL
),
cohorts AS (
  SELECT 'suspect' AS cohort, meter_reading FROM steam WHERE building_id = 1
  UNION ALL SELECT 'site_peers', meter_reading FROM steam WHERE building_id <> 1 AND site_id = 0
  UNION ALL SELECT 'large', meter_reading FROM steam WHERE building_id <> 1 AND square_feet > 332884
),"""
    + _box("cohorts", "meter_reading", "cohort")
)

TAG_PROBLEMS_SQL = "WITH " + LOADED_READINGS_CTE.strip() + f"\nSELECT *, {PROBLEM_TAG_SQL} AS problem_tag FROM loaded_readings"

PROBLEM_SHARE_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + f"""
SELECT count(*) AS total_rows, CAST(sum({PROBLEM_TAG_SQL}) AS BIGINT) AS tagged_rows,
       round_even(100.0 * sum({PROBLEM_TAG_SQL}) / count(*), 2) AS problem_pct
FROM loaded_readings"""
)

READING_COVERAGE_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """,
r AS (
  SELECT *, minute("timestamp") = 0 AND second("timestamp") = 0 AS on_hour FROM loaded_readings
  WHERE "timestamp" IS NOT NULL AND meter IS NOT NULL
),
agg AS (
  SELECT building_id, meter, count(*) AS rows, count(*) FILTER (WHERE NOT on_hour) AS off_hour_rows,
         count(DISTINCT "timestamp") FILTER (WHERE on_hour) AS hours,
         min("timestamp") FILTER (WHERE on_hour) AS first_hour, max("timestamp") FILTER (WHERE on_hour) AS last_hour
  FROM r GROUP BY building_id, meter
)
SELECT *, CASE WHEN hours > 0 THEN date_diff('hour', first_hour, last_hour) + 1 - hours END AS missing_hours FROM agg"""
)

BOX_SUMMARY_DAILY_BY_METER_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """,
daily AS (
  SELECT meter, CAST("timestamp" AS DATE) AS dt, avg(meter_reading) AS daily_mean FROM loaded_readings
  WHERE meter IS NOT NULL AND "timestamp" IS NOT NULL AND meter_reading IS NOT NULL GROUP BY 1, 2
),"""
    + _box("daily", "daily_mean", "meter")
)

BOX_SUMMARY_FLOOR_AREA_SQL = (
    "WITH areas AS (SELECT square_feet FROM buildings WHERE square_feet IS NOT NULL),"
    + _box("areas", "square_feet", None)
)

BUILDING_FEATURES_SQL = f"""
SELECT building_id, CAST(2019 - year_built AS INTEGER) AS building_age, ln(1 + square_feet) AS square_feet_log1p,
       CASE WHEN square_feet > 0 THEN ln(square_feet) END AS square_feet_ln,
       CASE WHEN floor_count > -1 THEN ln(1 + floor_count) END AS floor_count_log1p,
       {_FLOOR_BIN.format(c='floor_count')} AS floor_count_bin
FROM buildings"""

LOCAL_TIME_FEATURES_SQL = (
    TRAIN_CTES
    + f"""
SELECT building_id, meter, "timestamp", timestamp_local,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(2 * pi() * dayofweek / 7) AS dayofweek_sin, cos(2 * pi() * dayofweek / 7) AS dayofweek_cos,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       coalesce({_holiday('CAST(timestamp_local AS DATE)')}, 0) AS is_holiday,
       CASE WHEN dayofweek IS NULL THEN NULL WHEN dayofweek >= 5 THEN 1 ELSE 0 END AS is_weekend
FROM combined"""
)


def _edges_cte(name: str, source: str, value: str, bins: int) -> str:
    fr = ", ".join(f"{j}::DOUBLE / {bins}" for j in range(bins + 1))
    return f"""
{name} AS (
  SELECT list_sort(list_distinct(quantile_cont({value}, [{fr}]))) AS e FROM {source} WHERE {value} IS NOT NULL
)"""


def _bin_of(value: str, edges: str) -> str:
    return (
        f"CASE WHEN {value} IS NULL OR {value} < {edges}[1] OR {value} > {edges}[-1] THEN 'none' "
        f"ELSE CAST(greatest(len(list_filter({edges}, lambda x: x < {value})) - 1, 0) AS VARCHAR) END"
    )


QUANTILE_BINS_SQL = (
    TRAIN_CTES
    + ","
    + _edges_cte("edges", "combined", "CAST(square_feet AS DOUBLE)", 8).replace(
        "WHERE CAST(square_feet AS DOUBLE) IS NOT NULL", "WHERE square_feet IS NOT NULL"
    )
    + f"""
SELECT b.building_id, b.square_feet, {_bin_of('CAST(b.square_feet AS DOUBLE)', 'edges.e')} AS bin_square_feet
FROM buildings b CROSS JOIN edges"""
)

DAILY_MEAN_BY_AREA_BIN_SQL = (
    TRAIN_CTES
    + ","
    + _edges_cte("edges", "combined", "CAST(square_feet AS DOUBLE)", 8)
    + f"""
SELECT CAST("timestamp" AS DATE) AS dt, {_bin_of('CAST(c.square_feet AS DOUBLE)', 'edges.e')} AS bin_square_feet,
       avg(meter_reading) AS mean_reading
FROM clean c CROSS JOIN edges WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""
)

DAILY_AREA_BY_AGE_BIN_SQL = (
    TRAIN_CTES
    + ",\naged AS (SELECT *, CAST(2019 - year_built AS DOUBLE) AS building_age FROM tagged),"
    + _edges_cte("edges", "aged", "building_age", 6)
    + f"""
SELECT CAST("timestamp" AS DATE) AS dt, {_bin_of('a.building_age', 'edges.e')} AS bin_building_age,
       avg(square_feet) AS mean_square_feet
FROM aged a CROSS JOIN edges WHERE problem_tag = 0 AND "timestamp" IS NOT NULL GROUP BY 1, 2"""
)

CATEGORICAL_LABELS_SQL = (
    TRAIN_CTES
    + """
SELECT CAST(building_id AS VARCHAR) AS building_id, CAST(site_id AS VARCHAR) AS site_id, meter, "timestamp",
       CAST(month AS VARCHAR) AS month, CAST(dayofweek AS VARCHAR) AS dayofweek, CAST(hour AS VARCHAR) AS hour
FROM combined"""
)

_QBINS = [
    ("square_feet", 8),
    ("building_age", 6),
    ("air_temperature", 10),
    ("cloud_coverage", 4),
    ("dew_temperature", 10),
    ("sea_level_pressure", 8),
    ("wind_direction", 8),
    ("wind_speed", 8),
]
_PROFILED = """
profiled AS (
  SELECT *, CAST(2019 - year_built AS INTEGER) AS building_age,
         CASE WHEN square_feet > 0 THEN ln(square_feet) END AS square_feet_ln,
         CASE WHEN floor_count > -1 THEN ln(1 + floor_count) END AS floor_count_log1p,
         CASE WHEN wind_speed >= 0 THEN sqrt(wind_speed) END AS wind_speed_sqrt
  FROM {src}
)"""

QUANTILE_BIN_EDGES_SQL = (
    TRAIN_CTES
    + ","
    + _PROFILED.format(src="combined")
    + ",\nedge_lists AS (\n"
    + "\nUNION ALL\n".join(
        f"  SELECT '{f}' AS feature, list_sort(list_distinct(quantile_cont(CAST({f} AS DOUBLE), "
        f"[{', '.join(f'{j}::DOUBLE / {b}' for j in range(b + 1))}]))) AS e FROM profiled WHERE {f} IS NOT NULL"
        for f, b in _QBINS
    )
    + """
)
SELECT feature, CAST(i - 1 AS INTEGER) AS edge_index, e[i] AS edge
FROM edge_lists, LATERAL (SELECT unnest(generate_series(1, len(e))) AS i)
WHERE e IS NOT NULL"""
)

_HBINS = [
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
]


def _histogram(long: str) -> str:
    return f"""
bounds AS (
  SELECT feature, b, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM {long} WHERE v IS NOT NULL GROUP BY feature, b
),
widths AS (SELECT *, (hi - lo) / b AS w FROM bounds),
binned AS (
  SELECT l.feature, CAST(least(floor((l.v - w.lo) / w.w), w.b - 1) AS INTEGER) AS bin
  FROM {long} l JOIN widths w USING (feature) WHERE l.v IS NOT NULL
),
counts AS (SELECT feature, bin, count(*) AS count FROM binned GROUP BY 1, 2),
all_bins AS (SELECT feature, lo, w, CAST(unnest(generate_series(0, b - 1)) AS INTEGER) AS bin FROM widths)
SELECT a.feature, a.bin, a.lo + a.bin * a.w AS bin_low, a.lo + (a.bin + 1) * a.w AS bin_high,
       coalesce(c.count, 0) AS count
FROM all_bins a LEFT JOIN counts c USING (feature, bin)"""


FEATURE_HISTOGRAMS_SQL = (
    TRAIN_CTES
    + ","
    + _PROFILED.format(src="clean")
    + ",\nlong AS (\n"
    + "\nUNION ALL\n".join(f"  SELECT '{f}' AS feature, {b} AS b, CAST({f} AS DOUBLE) AS v FROM profiled" for f, b in _HBINS)
    + "\n),"
    + _histogram("long")
)

HISTOGRAM_SQL = (
    TRAIN_CTES
    + ",\nlong AS (SELECT 'air_temperature' AS feature, 12 AS b, air_temperature AS v FROM clean),"
    + _histogram("long").replace("SELECT a.feature, a.bin", "SELECT a.bin")
)


def _fixed_histogram(source: str, value: str, lo: float, hi: float, bins: int) -> str:
    w = f"({hi!r} - ({lo!r})) / {bins}"
    return f"""
groups AS (SELECT DISTINCT meter FROM {source}),
counts AS (
  SELECT meter, CAST(least(floor(({value} - ({lo!r})) / ({w})), {bins - 1}) AS INTEGER) AS bin, count(*) AS count
  FROM {source} WHERE {value} >= {lo!r} AND {value} <= {hi!r} GROUP BY 1, 2
),
all_bins AS (SELECT meter, CAST(unnest(generate_series(0, {bins - 1})) AS INTEGER) AS bin FROM groups)
SELECT a.meter, a.bin, {lo!r} + a.bin * ({w}) AS bin_low, {lo!r} + (a.bin + 1) * ({w}) AS bin_high,
       coalesce(c.count, 0) AS count
FROM all_bins a LEFT JOIN counts c USING (meter, bin)"""


GROUPED_HISTOGRAM_RAW_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + ",\nsrc AS (SELECT meter, meter_reading AS x FROM loaded_readings WHERE meter IS NOT NULL AND meter_reading IS NOT NULL),"
    + _fixed_histogram("src", "x", -20.0, 500.0, 14)
)

GROUPED_HISTOGRAM_LOG_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + ",\nsrc AS (SELECT meter, ln(1 + meter_reading) AS y FROM loaded_readings WHERE meter IS NOT NULL AND meter_reading > -1),"
    + _fixed_histogram("src", "y", 0.0, 18.0, 29)
)

DENSITY_SUMMARY_SQL = (
    TRAIN_CTES
    + ","
    + _TIME_SEGMENT_BODY
    + """,
v AS (SELECT segment_value AS g, mean_reading AS x FROM segment_means WHERE segment = 'hour' AND mean_reading IS NOT NULL),
st AS (
  SELECT g, count(*) AS n, stddev_samp(x) AS s, min(x) AS mn, max(x) AS mx FROM v GROUP BY g
  HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
h AS (SELECT *, s * pow(CAST(n AS DOUBLE), -0.2) AS bw FROM st),
ab AS (SELECT *, mn - 2 * bw AS a, mx + 2 * bw AS b FROM h),
pts AS (SELECT g, n, bw, CAST(unnest(generate_series(0, 99)) AS INTEGER) AS point, a, b FROM ab),
ys AS (SELECT *, a + point * ((b - a) / 99) AS y FROM pts)
SELECT ys.g AS segment_value, ys.point, ys.y,
       sum(exp(-(((ys.y - v.x) / ys.bw) * ((ys.y - v.x) / ys.bw)) / 2)) / (ys.n * ys.bw * sqrt(2 * pi())) AS density
FROM ys JOIN v USING (g) GROUP BY ys.g, ys.point, ys.y, ys.n, ys.bw"""
)


def _correlation(source: str, cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(regr_count({b}, {a}) AS BIGINT) AS n, "
                f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM {source}"
            )
    return "\nUNION ALL\n".join(parts)


_BASE_CORR = [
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
]
_LAG_CORR = ["meter_reading"] + [c for v in _LAG5 for c in [v, f"{v}_lag_1", f"{v}_lag_2", f"{v}_lag_3"]]

CORRELATION_MATRIX_BASE_SQL = TRAIN_CTES + "\n" + _correlation("combined", _BASE_CORR)
CORRELATION_MATRIX_LAGS_SQL = TRAIN_LAG5_CTES + "\n" + _correlation("combined", _LAG_CORR)

_SPLIT = """,
n_rows AS (SELECT count(*) AS n FROM tagged WHERE "timestamp" IS NOT NULL),
pos AS (SELECT least(CAST(round_even(n * 0.8, 0) AS BIGINT), n - 1) AS p FROM n_rows WHERE n > 0),
cut AS (
  SELECT "timestamp" AS cutoff FROM (
    SELECT "timestamp", row_number() OVER (ORDER BY "timestamp") - 1 AS i FROM tagged WHERE "timestamp" IS NOT NULL
  ) WHERE i = (SELECT p FROM pos)
)"""

TIME_SPLIT_TRAIN_SQL = (
    TRAIN_CTES + _SPLIT + f"\nSELECT {_COMBINED_COLS} FROM clean WHERE \"timestamp\" < (SELECT cutoff FROM cut)"
)
TIME_SPLIT_HOLDOUT_SQL = (
    TRAIN_CTES + _SPLIT + f"\nSELECT {_COMBINED_COLS} FROM clean WHERE \"timestamp\" >= (SELECT cutoff FROM cut)"
)
SPLIT_SUMMARY_SQL = (
    TRAIN_CTES
    + _SPLIT
    + """,
parts AS (
  SELECT CASE WHEN "timestamp" < (SELECT cutoff FROM cut) THEN 'train' ELSE 'holdout' END AS split, "timestamp"
  FROM clean WHERE "timestamp" IS NOT NULL
)
SELECT s.split, count(p."timestamp") AS rows, min(p."timestamp") AS first_timestamp, max(p."timestamp") AS last_timestamp,
       (SELECT cutoff FROM cut) AS cutoff
FROM (VALUES ('train'), ('holdout')) s(split) LEFT JOIN parts p USING (split) GROUP BY s.split"""
)

STREAM_DAILY_METER_MEANS_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """
SELECT meter, CAST("timestamp" AS DATE) AS dt, count(*) AS rows, avg(meter_reading) AS mean_reading
FROM loaded_readings
WHERE "timestamp" IS NOT NULL AND meter IS NOT NULL AND meter_reading IS NOT NULL
  AND received_at <= "timestamp" + INTERVAL 604800 SECOND
GROUP BY 1, 2"""
)

STREAM_ENRICH_READINGS_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + ",\n"
    + LOADED_WEATHER_CTE.strip()
    + ","
    + _grid_ctes("tr", "train_weather")
    + ",\ntr_lagged AS (SELECT *, "
    + _lag_cols(_LAG3)
    + ' FROM tr_filled WINDOW w AS (PARTITION BY site_id ORDER BY "timestamp")),'
    + OFFSETS_CTE
    + ","
    + _combined_ctes("loaded_readings", "tr_lagged", _LAG3_OUT)
    + "\nSELECT "
    + _COMBINED_COLS.replace("meter_reading,", "meter_reading, received_at,")
    + " FROM combined"
)

FORECAST_REQUEST_COVERAGE_SQL = (
    COMBINE_TEST_DATA_SQL.split("\nSELECT row_id, ")[0]
    + """
SELECT building_id, meter, count(*) AS requests, count("timestamp") AS with_time, count(site_id) AS with_site,
       count(hour_offset) AS with_offset,
       count(*) FILTER (WHERE air_temperature IS NOT NULL OR wind_speed IS NOT NULL OR precip_depth_1_hr IS NOT NULL) AS with_weather
FROM combined GROUP BY building_id, meter"""
)

ZERO_READING_RUNS_SQL = (
    "WITH "
    + LOADED_READINGS_CTE.strip()
    + """,
deduped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY building_id, meter, "timestamp"
                                 ORDER BY received_at DESC, meter_reading DESC NULLS LAST) AS rn
    FROM loaded_readings WHERE "timestamp" IS NOT NULL AND meter IS NOT NULL
  ) WHERE rn = 1
),
zeros AS (
  SELECT building_id, meter, "timestamp",
         CAST(epoch("timestamp") / 3600 AS BIGINT) - row_number() OVER (PARTITION BY building_id, meter ORDER BY "timestamp") AS g
  FROM deduped WHERE minute("timestamp") = 0 AND second("timestamp") = 0 AND meter_reading = 0
)
SELECT building_id, meter, min("timestamp") AS run_start, max("timestamp") AS run_end, count(*) AS hours
FROM zeros GROUP BY building_id, meter, g HAVING count(*) >= 2"""
)

WEATHER_GAP_RUNS_SQL = (
    _WEATHER_ONLY
    + _grid_ctes("tr", "train_weather")
    + ","
    + _grid_ctes("te", "test_weather")
    + """,
missing AS (
  SELECT 'train' AS dataset, site_id, "timestamp" FROM tr_unfilled WHERE filled_in IS NULL
  UNION ALL
  SELECT 'test', site_id, "timestamp" FROM te_unfilled WHERE filled_in IS NULL
),
grouped AS (
  SELECT *, CAST(epoch("timestamp") / 3600 AS BIGINT)
            - row_number() OVER (PARTITION BY dataset, site_id ORDER BY "timestamp") AS g
  FROM missing
)
SELECT dataset, site_id, min("timestamp") AS run_start, max("timestamp") AS run_end, count(*) AS hours
FROM grouped GROUP BY dataset, site_id, g"""
)

REFERENCE_SQL = {
    "site_local_hour_profile": SITE_LOCAL_HOUR_PROFILE_SQL,
    "combine_training_data": COMBINE_TRAINING_DATA_SQL,
    "combine_test_data": COMBINE_TEST_DATA_SQL,
    "load_readings": LOAD_READINGS_SQL,
    "load_requests": LOAD_REQUESTS_SQL,
    "load_buildings": LOAD_BUILDINGS_SQL,
    "load_weather": LOAD_WEATHER_SQL,
    "validate_readings": VALIDATE_READINGS_SQL,
    "dedupe_readings": DEDUPE_READINGS_SQL,
    "refresh_daily_totals": REFRESH_DAILY_TOTALS_SQL,
    "site_outages": SITE_OUTAGES_SQL,
    "rain_effect": RAIN_EFFECT_SQL,
    "energy_benchmark": ENERGY_BENCHMARK_SQL,
    "stored_daily_means": STORED_DAILY_MEANS_SQL,
    "narrow_types_report": NARROW_TYPES_REPORT_SQL,
    "category_levels": CATEGORY_LEVELS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "holiday_calendar": HOLIDAY_CALENDAR_SQL,
    "hourly_weather_grid": HOURLY_WEATHER_GRID_SQL,
    "fill_weather": FILL_WEATHER_SQL,
    "fill_test_weather": FILL_TEST_WEATHER_SQL,
    "weather_lags": WEATHER_LAGS_SQL,
    "filled_weather_lags": FILLED_WEATHER_LAGS_SQL,
    "learn_site_offsets": LEARN_SITE_OFFSETS_SQL,
    "learn_site_offsets_all_ties": LEARN_SITE_OFFSETS_ALL_TIES_SQL,
    "hourly_temperature_profile": HOURLY_TEMPERATURE_PROFILE_SQL,
    "compare_weather_datasets": COMPARE_WEATHER_DATASETS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "weather_time_coverage": WEATHER_TIME_COVERAGE_SQL,
    "mahalanobis_weather": MAHALANOBIS_WEATHER_SQL,
    "weather_features": WEATHER_FEATURES_SQL,
    "daily_mean": DAILY_MEAN_SQL,
    "daily_mean_by_meter": DAILY_MEAN_BY_METER_SQL,
    "daily_mean_by_site": DAILY_MEAN_BY_SITE_SQL,
    "daily_mean_by_meter_use": DAILY_MEAN_BY_METER_USE_SQL,
    "daily_mean_by_time_segment": DAILY_MEAN_BY_TIME_SEGMENT_SQL,
    "daily_mean_by_day_flag": DAILY_MEAN_BY_DAY_FLAG_SQL,
    "daily_mean_by_precip_bin": DAILY_MEAN_BY_PRECIP_BIN_SQL,
    "daily_mean_by_floor_bin": DAILY_MEAN_BY_FLOOR_BIN_SQL,
    "temperature_response": TEMPERATURE_RESPONSE_SQL,
    "daily_entity_vs_rest": DAILY_ENTITY_VS_REST_SQL,
    "top_steam_buildings": TOP_STEAM_BUILDINGS_SQL,
    "top_precip_values": TOP_PRECIP_VALUES_SQL,
    "entity_profile": ENTITY_PROFILE_SQL,
    "median_comparison": MEDIAN_COMPARISON_SQL,
    "semi_join_cohort": SEMI_JOIN_COHORT_SQL,
    "site_steam_peers": SITE_STEAM_PEERS_SQL,
    "cohort_comparison": COHORT_COMPARISON_SQL,
    "tag_problems": TAG_PROBLEMS_SQL,
    "problem_share": PROBLEM_SHARE_SQL,
    "reading_coverage": READING_COVERAGE_SQL,
    "box_summary_daily_by_meter": BOX_SUMMARY_DAILY_BY_METER_SQL,
    "box_summary_floor_area": BOX_SUMMARY_FLOOR_AREA_SQL,
    "building_features": BUILDING_FEATURES_SQL,
    "local_time_features": LOCAL_TIME_FEATURES_SQL,
    "quantile_bins": QUANTILE_BINS_SQL,
    "daily_mean_by_area_bin": DAILY_MEAN_BY_AREA_BIN_SQL,
    "daily_area_by_age_bin": DAILY_AREA_BY_AGE_BIN_SQL,
    "categorical_labels": CATEGORICAL_LABELS_SQL,
    "quantile_bin_edges": QUANTILE_BIN_EDGES_SQL,
    "feature_histograms": FEATURE_HISTOGRAMS_SQL,
    "histogram": HISTOGRAM_SQL,
    "grouped_histogram_raw": GROUPED_HISTOGRAM_RAW_SQL,
    "grouped_histogram_log": GROUPED_HISTOGRAM_LOG_SQL,
    "density_summary": DENSITY_SUMMARY_SQL,
    "correlation_matrix_base": CORRELATION_MATRIX_BASE_SQL,
    "correlation_matrix_lags": CORRELATION_MATRIX_LAGS_SQL,
    "time_split_train": TIME_SPLIT_TRAIN_SQL,
    "time_split_holdout": TIME_SPLIT_HOLDOUT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "zero_reading_runs": ZERO_READING_RUNS_SQL,
    "forecast_request_coverage": FORECAST_REQUEST_COVERAGE_SQL,
    "weather_gap_runs": WEATHER_GAP_RUNS_SQL,
    "stream_upsert_readings": DEDUPE_READINGS_SQL,
    "stream_daily_meter_means": STREAM_DAILY_METER_MEANS_SQL,
    "stream_enrich_readings": STREAM_ENRICH_READINGS_SQL,
}
