"""DuckDB statements of what the jobs return, used by the tests as independent checks.

Each constant is a complete query over the landed tables registered as views
under their own names (``weather_obs``, ``air_obs``, ``stations`` ...). They
restate the semantics set-wise, without sharing code with the Spark jobs.
"""

from __future__ import annotations

# White space trimmed around landed texts: space, tab, line feed, carriage return, form feed, vertical tab.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([+-]([01][0-9]|2[0-3]):[0-5][0-9])?"
_NUM_RE = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_MISSING = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'None')"
_W = ("temp", "prcp", "wspd", "wdir", "pres")
_A = ("pm10", "pm2_5", "uv_index", "ozone", "carbon_monoxide")


def _local_time(t: str) -> str:
    shift = (
        f"25200 - CASE WHEN length({t}) = 25 THEN (CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END)"
        f" * (CAST(substr({t}, 21, 2) AS INTEGER) * 3600 + CAST(substr({t}, 24, 2) AS INTEGER) * 60) ELSE 0 END"
    )
    return (
        f"CASE WHEN regexp_full_match(coalesce({t}, ''), '{_TIME_RE}') THEN "
        f"CAST(try_strptime(replace(substr({t}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) "
        f"+ to_seconds({shift}) END"
    )


_W_TRIM = ", ".join(f"trim({m}, {_WS}) AS t_{m}" for m in _W)
_W_VALUES = ", ".join(
    f"CASE WHEN regexp_full_match(coalesce(t_{m}, ''), '{_NUM_RE}') THEN CAST(t_{m} AS DOUBLE) END AS {m}" for m in _W
)
_W_MISS = ", ".join(f"({m} IS NULL OR t_{m} IN {_MISSING}) AS miss_{m}" for m in _W)
_W_NONNUM = ", ".join(
    f"(NOT ({m} IS NULL OR t_{m} IN {_MISSING}) AND NOT regexp_full_match(t_{m}, '{_NUM_RE}')) AS bad_{m}" for m in _W
)

# Parsed weather rows (all landed rows, time null when unreadable).
WEATHER_PARSED_CTE = f"""
w_trim AS (
  SELECT src_seq, station_id, time_text, ingested_at, trim(time_text, {_WS}) AS tt, {", ".join(_W)}, {_W_TRIM}
  FROM weather_obs
),
w_all AS (
  SELECT src_seq, station_id, time_text, ingested_at, {_local_time("tt")} AS time, tt,
         {_W_VALUES}, {_W_MISS}, {_W_NONNUM}
  FROM w_trim
),
w AS (
  SELECT *, min(src_seq) OVER (PARTITION BY station_id, time) AS first_src_seq FROM w_all WHERE time IS NOT NULL
)"""

_A_VALUES = ", ".join(f"CASE WHEN NOT isnan({m}) THEN {m} END AS {m}" for m in _A)
_A_MISS = ", ".join(f"({m} IS NULL OR isnan({m})) AS miss_{m}" for m in _A)

AIR_PARSED_CTE = f"""
a_all AS (
  SELECT src_seq, station_id, time_text, ingested_at, trim(time_text, {_WS}) AS tt,
         {_local_time(f"trim(time_text, {_WS})")} AS time, {_A_VALUES}, {_A_MISS}
  FROM air_obs
),
a AS (
  SELECT *, min(src_seq) OVER (PARTITION BY station_id, time) AS first_src_seq FROM a_all WHERE time IS NOT NULL
)"""


def _flags(pairs: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{rid}' END" for rid, cond in pairs)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


WEATHER_RULES = [
    ("W-NEG-1", "prcp < 0 OR wspd < 0"),
    ("W-BOUND-3", "pres < 950 OR pres > 1050"),
    ("W-BOUND-1", "temp < 0 OR temp > 45"),
    ("W-BOUND-2", "wdir < 0 OR wdir > 360"),
    ("W-LOGIC-1", "wspd = 0 AND (wdir IS NULL OR wdir <> 0)"),
    ("DTYPE-1", " OR ".join(f"bad_{m}" for m in _W)),
    ("MISSING-1", " OR ".join(f"miss_{m}" for m in _W)),
    ("GEN-DUP-1", "src_seq > first_src_seq"),
    ("GEN-TZ-1", "NOT coalesce(ends_with(tt, '+07:00'), false)"),
]
AIR_RULES = [
    ("AQ-NEG-1", " OR ".join(f"{m} < 0" for m in _A)),
    ("AQ-LOGIC-1", "pm2_5 > pm10"),
    ("AQ-LOGIC-2", "(hour(time) >= 19 OR hour(time) <= 5) AND uv_index > 0.1"),
    ("MISSING-1", " OR ".join(f"miss_{m}" for m in _A)),
    ("GEN-DUP-1", "src_seq > first_src_seq"),
    ("GEN-TZ-1", "NOT coalesce(ends_with(tt, '+07:00'), false)"),
]

FLAGGED_CTE = f"""
wf AS (SELECT *, {_flags(WEATHER_RULES)} AS qa_flags FROM w),
af AS (SELECT *, {_flags(AIR_RULES)} AS qa_flags FROM a)"""

BASE = f"WITH {WEATHER_PARSED_CTE},\n{AIR_PARSED_CTE},\n{FLAGGED_CTE}"

INGEST_WEATHER_OBS_SQL = f"""{BASE}
SELECT src_seq, station_id, time, time_text, {", ".join(_W)} FROM w"""

INGEST_AIR_OBS_SQL = f"""{BASE}
SELECT src_seq, station_id, time, time_text, {", ".join(_A)} FROM a"""

QUARANTINE_BAD_TIMES_SQL = f"""{BASE}
SELECT 'weather' AS source, src_seq, station_id, time_text, ingested_at FROM w_all WHERE time IS NULL
UNION ALL
SELECT 'air', src_seq, station_id, time_text, ingested_at FROM a_all WHERE time IS NULL"""

WEATHER_FLAGGED_SQL = f"""{BASE}
SELECT src_seq, station_id, time, time_text, {", ".join(_W)}, qa_flags FROM wf"""

AIR_FLAGGED_SQL = f"""{BASE}
SELECT src_seq, station_id, time, time_text, {", ".join(_A)}, qa_flags FROM af"""

QA_DUPLICATE_TIMESTAMPS_SQL = f"""{BASE}
SELECT 'weather' AS source, src_seq, station_id, time, first_src_seq FROM w WHERE src_seq > first_src_seq
UNION ALL
SELECT 'air', src_seq, station_id, time, first_src_seq FROM a WHERE src_seq > first_src_seq"""

QA_INVALID_TIMEZONE_SQL = f"""{BASE}
SELECT 'weather' AS source, src_seq, station_id, time_text, time FROM w WHERE NOT ends_with(tt, '+07:00')
UNION ALL
SELECT 'air', src_seq, station_id, time_text, time FROM a WHERE NOT ends_with(tt, '+07:00')"""

QA_MISSING_VALUES_SQL = f"""{BASE}
SELECT 'weather' AS source, src_seq, station_id, time,
       CAST({" + ".join(f"CAST(miss_{m} AS INTEGER)" for m in _W)} AS INTEGER) AS missing_cells
FROM w WHERE {" OR ".join(f"miss_{m}" for m in _W)}
UNION ALL
SELECT 'air', src_seq, station_id, time, CAST({" + ".join(f"CAST(miss_{m} AS INTEGER)" for m in _A)} AS INTEGER)
FROM a WHERE {" OR ".join(f"miss_{m}" for m in _A)}"""

QA_NON_NUMERIC_SQL = f"""{BASE}
SELECT src_seq, station_id, time,
       list_filter([{", ".join(f"CASE WHEN bad_{m} THEN '{m}' END" for m in _W)}], lambda x: x IS NOT NULL) AS bad_columns
FROM w WHERE {" OR ".join(f"bad_{m}" for m in _W)}"""


def _single(table: str, cond: str, cols: str) -> str:
    return f"{BASE}\nSELECT src_seq, station_id, time, {cols} FROM {table} WHERE coalesce({cond}, false)"


QA_WEATHER_NEGATIVE_SQL = _single("w", "prcp < 0 OR wspd < 0", "prcp, wspd")
QA_TEMP_BOUNDS_SQL = _single("w", "temp < 0 OR temp > 45", "temp")
QA_WIND_DIRECTION_BOUNDS_SQL = _single("w", "wdir < 0 OR wdir > 360", "wdir")
QA_PRESSURE_BOUNDS_SQL = _single("w", "pres < 950 OR pres > 1050", "pres")
QA_CALM_WIND_LOGIC_SQL = _single("w", "wspd = 0 AND (wdir IS NULL OR wdir <> 0)", "wspd, wdir")
QA_PM_LOGIC_SQL = _single("a", "pm2_5 > pm10", "pm10, pm2_5")
QA_NIGHT_UV_SQL = _single("a", "(hour(time) >= 19 OR hour(time) <= 5) AND uv_index > 0.1", "uv_index")
QA_AIR_NEGATIVE_SQL = _single(
    "a",
    " OR ".join(f"{m} < 0" for m in _A),
    f"list_filter([{', '.join(f'CASE WHEN {m} < 0 THEN {chr(39)}{m}{chr(39)} END' for m in _A)}], lambda x: x IS NOT NULL) AS negative_columns",
)

CLEAN_CTE = f"""
wc AS (
  SELECT src_seq, station_id, time,
    CASE WHEN list_contains(qa_flags, 'W-BOUND-1') THEN NULL ELSE temp END AS temp,
    CASE WHEN list_contains(qa_flags, 'W-NEG-1') THEN NULL ELSE prcp END AS prcp,
    CASE WHEN list_contains(qa_flags, 'W-NEG-1') THEN NULL ELSE wspd END AS wspd,
    CASE WHEN list_contains(qa_flags, 'W-LOGIC-1') THEN 0.0
         WHEN list_contains(qa_flags, 'W-BOUND-2') THEN NULL ELSE wdir END AS wdir,
    pres, qa_flags
  FROM wf WHERE NOT list_contains(qa_flags, 'GEN-DUP-1')
),
ac AS (
  SELECT src_seq, station_id, time,
    CASE WHEN list_contains(qa_flags, 'AQ-NEG-1') OR list_contains(qa_flags, 'AQ-LOGIC-1') THEN NULL ELSE pm10 END AS pm10,
    CASE WHEN list_contains(qa_flags, 'AQ-NEG-1') OR list_contains(qa_flags, 'AQ-LOGIC-1') THEN NULL ELSE pm2_5 END AS pm2_5,
    CASE WHEN list_contains(qa_flags, 'AQ-LOGIC-2') THEN 0.0
         WHEN list_contains(qa_flags, 'AQ-NEG-1') THEN NULL ELSE uv_index END AS uv_index,
    CASE WHEN list_contains(qa_flags, 'AQ-NEG-1') THEN NULL ELSE ozone END AS ozone,
    CASE WHEN list_contains(qa_flags, 'AQ-NEG-1') THEN NULL ELSE carbon_monoxide END AS carbon_monoxide,
    qa_flags
  FROM af WHERE NOT list_contains(qa_flags, 'GEN-DUP-1')
)"""

CLEAN_BASE = f"{BASE},\n{CLEAN_CTE}"

WEATHER_CLEAN_SQL = f"""{CLEAN_BASE}
SELECT * FROM wc"""

AIR_CLEAN_SQL = f"""{CLEAN_BASE}
SELECT * FROM ac"""

DEDUP_FIRST_ARRIVAL_SQL = f"""{BASE}
SELECT 'weather' AS source, station_id, time, min(src_seq) AS src_seq, count(*) AS copies FROM w GROUP BY ALL
UNION ALL
SELECT 'air', station_id, time, min(src_seq), count(*) FROM a GROUP BY ALL"""

_ANGLE = "((degrees(atan2(avg(sin(radians(wdir))), avg(cos(radians(wdir))))) % 360 + 360) % 360)"
_DIR = (
    f"CASE WHEN count(wdir) = 0 THEN NULL "
    f"WHEN sqrt(avg(sin(radians(wdir))) ^ 2 + avg(cos(radians(wdir))) ^ 2) < 1e-9 THEN 0.0 "
    f"WHEN round({_ANGLE}, 6) >= 360 THEN 0.0 ELSE round({_ANGLE}, 6) END"
)

_FLAGS_AGG = "list_sort(list_distinct(flatten(list(qa_flags))))"

DAILY_CTE = f"""
dw_agg AS (
  SELECT station_id, CAST(time AS DATE) AS time,
    avg(temp) AS temperature_mean, quantile_cont(temp, 0.5) AS temperature_p50,
    quantile_cont(temp, 0.95) AS temperature_p95, coalesce(sum(prcp), 0.0) AS precipitation_sum,
    avg(wspd) AS wind_speed_mean, {_DIR} AS wind_direction_mean, avg(pres) AS air_pressure,
    {_FLAGS_AGG} AS qa_flags
  FROM wc GROUP BY 1, 2
),
dw_span AS (SELECT station_id, min(time) AS lo, max(time) AS hi FROM dw_agg GROUP BY 1),
dw_cal AS (SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS time FROM dw_span),
dw AS (
  SELECT c.station_id, c.time, temperature_mean, temperature_p50, temperature_p95,
    coalesce(precipitation_sum, 0.0) AS precipitation_sum, wind_speed_mean, wind_direction_mean, air_pressure,
    coalesce(qa_flags, CAST([] AS VARCHAR[])) AS qa_flags
  FROM dw_cal c LEFT JOIN dw_agg d USING (station_id, time)
),
da_agg AS (
  SELECT station_id, CAST(time AS DATE) AS time,
    avg(pm10) AS pm10_mean, quantile_cont(pm10, 0.95) AS pm10_p95, avg(pm2_5) AS pm2_5_mean,
    quantile_cont(pm2_5, 0.95) AS pm2_5_p95, max(uv_index) AS uv_index_max, avg(ozone) AS ozone_mean,
    avg(carbon_monoxide) AS carbon_monoxide_mean, {_FLAGS_AGG} AS qa_flags
  FROM ac GROUP BY 1, 2
),
da_span AS (SELECT station_id, min(time) AS lo, max(time) AS hi FROM da_agg GROUP BY 1),
da_cal AS (SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS time FROM da_span),
da AS (
  SELECT c.station_id, c.time, pm10_mean, pm10_p95, pm2_5_mean, pm2_5_p95, uv_index_max, ozone_mean,
    carbon_monoxide_mean, coalesce(qa_flags, CAST([] AS VARCHAR[])) AS qa_flags
  FROM da_cal c LEFT JOIN da_agg d USING (station_id, time)
)"""

_DW_COLS = ("temperature_mean", "temperature_p50", "temperature_p95", "precipitation_sum",
            "wind_speed_mean", "wind_direction_mean", "air_pressure")
_DA_COLS = ("pm10_mean", "pm10_p95", "pm2_5_mean", "pm2_5_p95", "uv_index_max", "ozone_mean", "carbon_monoxide_mean")


def _interp(src: str, cols: tuple[str, ...], zero: tuple[str, ...] = ()) -> str:
    looks = []
    for c in cols:
        v = f"coalesce({c}, 0.0)" if c in zero else c
        looks.append(
            f"last_value(CASE WHEN {v} IS NOT NULL THEN {v} END IGNORE NULLS) OVER back AS pv_{c}, "
            f"last_value(CASE WHEN {v} IS NOT NULL THEN time END IGNORE NULLS) OVER back AS pt_{c}, "
            f"first_value(CASE WHEN {v} IS NOT NULL THEN {v} END IGNORE NULLS) OVER ahead AS nv_{c}, "
            f"first_value(CASE WHEN {v} IS NOT NULL THEN time END IGNORE NULLS) OVER ahead AS nt_{c}, {v} AS v_{c}"
        )
    fills = ", ".join(
        f"CASE WHEN v_{c} IS NOT NULL THEN v_{c} "
        f"WHEN pv_{c} IS NOT NULL AND nv_{c} IS NOT NULL THEN pv_{c} + (nv_{c} - pv_{c}) * (time - pt_{c}) / (nt_{c} - pt_{c}) "
        f"ELSE coalesce(pv_{c}, nv_{c}) END AS {c}"
        for c in cols
    )
    return (
        f"(SELECT station_id, time, {fills}, qa_flags FROM (SELECT station_id, time, qa_flags, {', '.join(looks)} FROM {src} "
        f"WINDOW back AS (PARTITION BY station_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"ahead AS (PARTITION BY station_id ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)))"
    )


FILL_CTE = f"""
fw AS {_interp("dw", _DW_COLS, zero=("precipitation_sum",))},
fa AS {_interp("da", _DA_COLS)},
j AS (
  SELECT coalesce(fw.station_id, fa.station_id) AS station_id, coalesce(fw.time, fa.time) AS time,
    {", ".join(f"fw.{c}" for c in _DW_COLS)}, {", ".join(f"fa.{c}" for c in _DA_COLS)},
    list_sort(list_distinct(list_concat(coalesce(fw.qa_flags, CAST([] AS VARCHAR[])), coalesce(fa.qa_flags, CAST([] AS VARCHAR[]))))) AS qa_flags
  FROM fw FULL OUTER JOIN fa ON fw.station_id = fa.station_id AND fw.time = fa.time
)"""

DAILY_BASE = f"{CLEAN_BASE},\n{DAILY_CTE},\n{FILL_CTE}"


def _r2(c: str) -> str:
    return f"round_even(round({c} * 100, 6), 0) / 100 + 0.0"


DAILY_WEATHER_SQL = f"{DAILY_BASE}\nSELECT * FROM dw"
DAILY_AIR_SQL = f"{DAILY_BASE}\nSELECT * FROM da"
FILL_DAILY_WEATHER_SQL = f"{DAILY_BASE}\nSELECT * FROM fw"
FILL_DAILY_AIR_SQL = f"{DAILY_BASE}\nSELECT * FROM fa"
JOIN_DAILY_SQL = f"{DAILY_BASE}\nSELECT * FROM j"

DAILY_WEATHER_AIR_SQL = f"""{DAILY_BASE}
SELECT station_id, time, {", ".join(f"{_r2(c)} AS {c}" for c in _DW_COLS + _DA_COLS)},
       coalesce(array_to_string(qa_flags, '; '), '') AS qa_flags
FROM j"""

WEEKLY_PRESSURE_SQL = f"""{DAILY_BASE}
SELECT station_id, CAST(time + to_days(CAST(6 - (isodow(time) - 1) AS INTEGER)) AS DATE) AS time,
  {_r2("avg(air_pressure)")} AS pressure_mean, {_r2("coalesce(stddev_samp(air_pressure), 0.0)")} AS pressure_std,
  coalesce(array_to_string(list_sort(list_distinct(flatten(list(qa_flags)))), '; '), '') AS qa_flags
FROM j GROUP BY 1, 2"""

MONTHLY_CTE = f"""m AS (
  SELECT station_id, CAST(date_trunc('month', time) AS DATE) AS time,
    avg(temperature_mean) AS temperature_mean, quantile_cont(temperature_p50, 0.5) AS temperature_p50,
    quantile_cont(temperature_p95, 0.95) AS temperature_p95, coalesce(sum(precipitation_sum), 0.0) AS precipitation_total,
    CAST(count_if(coalesce(round(precipitation_sum, 9) >= 1, false)) AS BIGINT) AS rainy_days_count,
    avg(wind_speed_mean) AS wind_speed_mean, avg(pm2_5_mean) AS pm2_5_mean,
    CAST(count_if(coalesce(round(pm2_5_mean, 9) > 50, false)) AS BIGINT) AS polluted_days_count,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(qa_flags)))), '; '), '') AS qa_flags
  FROM j GROUP BY 1, 2
),
ms AS (
SELECT station_id, time, {_r2("temperature_mean")} AS temperature_mean, {_r2("temperature_p50")} AS temperature_p50,
  {_r2("temperature_p95")} AS temperature_p95, {_r2("precipitation_total")} AS precipitation_total, rainy_days_count,
  {_r2("wind_speed_mean")} AS wind_speed_mean, {_r2("pm2_5_mean")} AS pm2_5_mean, polluted_days_count, qa_flags,
  {_r2("pm2_5_mean / nullif(avg(pm2_5_mean) OVER (PARTITION BY station_id, year(time)), 0) * 100")} AS AQI_index_100
FROM m
)"""

MONTHLY_SUMMARY_SQL = f"""{DAILY_BASE},
{MONTHLY_CTE}
SELECT * FROM ms"""

CONFLICTING_DUPLICATES_SQL = f"""{BASE}
SELECT station_id, time, count(*) AS rows,
  count(DISTINCT ({", ".join(f"coalesce(CAST({m} AS VARCHAR), '<null>')" for m in _W)})) AS versions,
  min(src_seq) AS first_src_seq, max(src_seq) AS last_src_seq
FROM w GROUP BY 1, 2 HAVING count(DISTINCT ({", ".join(f"coalesce(CAST({m} AS VARCHAR), '<null>')" for m in _W)})) > 1"""

_DELAY = "(epoch_us(ingested_at) - (epoch_us(time) - 25200000000)) / 3.6e9"

LATE_ROW_PROFILE_SQL = f"""{BASE}
SELECT 'weather' AS source, station_id, CAST(time AS DATE) AS day, count(*) AS rows,
  count_if({_DELAY} > 24) AS late_rows, max({_DELAY}) AS max_delay_hours FROM w GROUP BY ALL
UNION ALL
SELECT 'air', station_id, CAST(time AS DATE), count(*), count_if({_DELAY} > 24), max({_DELAY}) FROM a GROUP BY ALL"""

_YEAR_HOURS = "CAST((make_date(year + 1, 1, 1) - make_date(year, 1, 1)) * 24 AS BIGINT)"

STATION_YEAR_COMPLETENESS_SQL = f"""{BASE},
y AS (
  SELECT 'weather' AS source, station_id, CAST(year(time) AS INTEGER) AS year, count(*) AS rows,
         count(DISTINCT time) AS distinct_hours FROM w WHERE year(time) IN (2023, 2024) GROUP BY ALL
  UNION ALL
  SELECT 'air', station_id, CAST(year(time) AS INTEGER), count(*), count(DISTINCT time) FROM a
  WHERE year(time) IN (2023, 2024) GROUP BY ALL
)
SELECT source, station_id, year, rows, distinct_hours, rows - distinct_hours AS duplicate_rows,
  {_YEAR_HOURS} - distinct_hours AS missing_hours, distinct_hours / {_YEAR_HOURS} AS completeness
FROM y"""

QA_MISSING_HOURS_SQL = f"""{BASE},
grid AS (
  SELECT s.source, s.station_id, unnest(generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR)) AS time
  FROM (SELECT DISTINCT 'weather' AS source, station_id FROM w UNION ALL SELECT DISTINCT 'air', station_id FROM a) s
),
seen AS (SELECT DISTINCT 'weather' AS source, station_id, time FROM w UNION ALL SELECT DISTINCT 'air', station_id, time FROM a)
SELECT g.source, g.station_id, g.time FROM grid g ANTI JOIN seen s USING (source, station_id, time)"""

HOURLY_CALENDAR_LABELS_SQL = f"""{BASE}
SELECT src_seq, station_id, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
  CAST(hour(time) AS INTEGER) AS hour,
  (['Thứ 2', 'Thứ 3', 'Thứ 4', 'Thứ 5', 'Thứ 6', 'Thứ 7', 'Chủ nhật'])[isodow(time)] AS weekday_label,
  strftime(time, '%m/%Y') AS month_label, strftime(time, '%d/%m') AS day_label
FROM w"""

SELECT_OBSERVATIONS_SQL = f"""{BASE}
SELECT src_seq, station_id, time, {", ".join(_W)} FROM w
WHERE station_id IN (SELECT station_id FROM stations WHERE starts_with(station_code, 'VN-'))
  AND time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:00'"""

_W_NULLS = " + ".join(f"CAST({m} IS NULL AS BIGINT)" for m in _W)
_A_NULLS = " + ".join(f"CAST({m} IS NULL AS BIGINT)" for m in _A)
_W_MISS_N = " + ".join(f"CAST(miss_{m} AS BIGINT)" for m in _W)
_A_MISS_N = " + ".join(f"CAST(miss_{m} AS BIGINT)" for m in _A)
_DW_NULLS = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in _DW_COLS)
_DA_NULLS = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in _DA_COLS)

NULL_CELL_PROFILE_SQL = f"""{DAILY_BASE}
SELECT 'weather_flagged' AS stage, station_id, count(*) AS rows, sum({_W_MISS_N}) AS missing_cells FROM wf GROUP BY ALL
UNION ALL SELECT 'air_flagged', station_id, count(*), sum({_A_MISS_N}) FROM af GROUP BY ALL
UNION ALL SELECT 'weather_clean', station_id, count(*), sum({_W_NULLS}) FROM wc GROUP BY ALL
UNION ALL SELECT 'air_clean', station_id, count(*), sum({_A_NULLS}) FROM ac GROUP BY ALL
UNION ALL SELECT 'daily_weather', station_id, count(*), sum({_DW_NULLS}) FROM dw GROUP BY ALL
UNION ALL SELECT 'daily_air', station_id, count(*), sum({_DA_NULLS}) FROM da GROUP BY ALL
UNION ALL SELECT 'fill_daily_weather', station_id, count(*), sum({_DW_NULLS}) FROM fw GROUP BY ALL
UNION ALL SELECT 'fill_daily_air', station_id, count(*), sum({_DA_NULLS}) FROM fa GROUP BY ALL
UNION ALL SELECT 'join_daily', station_id, count(*), sum({_DW_NULLS} + {_DA_NULLS}) FROM j GROUP BY ALL"""

CLEANING_IMPACT_CTE = f"""
ci AS (
  SELECT 'weather' AS source, f.station_id, f.initial_rows, f.initial_missing_cells,
    f.initial_rows - c.kept AS duplicates_dropped, c.nulls - f.initial_missing_cells AS cells_blanked, c.corrected AS rows_corrected
  FROM (SELECT station_id, count(*) AS initial_rows, sum({_W_MISS_N}) AS initial_missing_cells FROM wf GROUP BY 1) f
  JOIN (SELECT station_id, count(*) AS kept, sum({_W_NULLS}) AS nulls,
               count_if(list_contains(qa_flags, 'W-LOGIC-1')) AS corrected FROM wc GROUP BY 1) c USING (station_id)
  UNION ALL
  SELECT 'air', f.station_id, f.initial_rows, f.initial_missing_cells,
    f.initial_rows - c.kept, c.nulls - f.initial_missing_cells, c.corrected
  FROM (SELECT station_id, count(*) AS initial_rows, sum({_A_MISS_N}) AS initial_missing_cells FROM af GROUP BY 1) f
  JOIN (SELECT station_id, count(*) AS kept, sum({_A_NULLS}) AS nulls,
               count_if(list_contains(qa_flags, 'AQ-LOGIC-2')) AS corrected FROM ac GROUP BY 1) c USING (station_id)
)"""

CLEANING_IMPACT_SQL = f"""{DAILY_BASE},
{CLEANING_IMPACT_CTE}
SELECT * FROM ci"""

FILL_IMPACT_CTE = f"""
fi AS (
  SELECT f.station_id,
    coalesce(wh.n, 0) AS weather_rows_hourly, coalesce(ah.n, 0) AS air_rows_hourly,
    coalesce(d1.n, 0) AS daily_weather_rows, coalesce(d1.pz, 0) AS precipitation_filled_zero,
    coalesce(d1.nulls, 0) - coalesce(f1.nulls, 0) AS cells_filled_weather,
    coalesce(d2.nulls, 0) - coalesce(f2.nulls, 0) AS cells_filled_air,
    f.n AS final_rows, CAST(16 AS BIGINT) AS final_columns, f.nulls AS remaining_missing_cells
  FROM (SELECT station_id, count(*) AS n, sum({_DW_NULLS} + {_DA_NULLS}) AS nulls FROM j GROUP BY 1) f
  LEFT JOIN (SELECT station_id, count(*) AS n FROM wc GROUP BY 1) wh USING (station_id)
  LEFT JOIN (SELECT station_id, count(*) AS n FROM ac GROUP BY 1) ah USING (station_id)
  LEFT JOIN (SELECT station_id, count(*) AS n, count_if(precipitation_sum IS NULL) AS pz, sum({_DW_NULLS}) AS nulls FROM dw GROUP BY 1) d1 USING (station_id)
  LEFT JOIN (SELECT station_id, sum({_DW_NULLS}) AS nulls FROM fw GROUP BY 1) f1 USING (station_id)
  LEFT JOIN (SELECT station_id, sum({_DA_NULLS}) AS nulls FROM da GROUP BY 1) d2 USING (station_id)
  LEFT JOIN (SELECT station_id, sum({_DA_NULLS}) AS nulls FROM fa GROUP BY 1) f2 USING (station_id)
)"""

FILL_IMPACT_SQL = f"""{DAILY_BASE},
{FILL_IMPACT_CTE}
SELECT * FROM fi"""

_RULE_IDS = {
    "weather_specific": ("wf", ["W-NEG-1", "W-BOUND-3", "W-BOUND-1", "W-BOUND-2", "W-LOGIC-1"]),
    "weather_general": ("wf", ["DTYPE-1", "MISSING-1", "GEN-DUP-1", "GEN-TZ-1", "GEN-GAP-1"]),
    "air_quality_specific": ("af", ["AQ-NEG-1", "AQ-LOGIC-1", "AQ-LOGIC-2"]),
    "air_quality_general": ("af", ["DTYPE-1", "MISSING-1", "GEN-DUP-1", "GEN-TZ-1", "GEN-GAP-1"]),
}


def _summary_rows() -> str:
    parts = []
    for rule_set, (table, ids) in _RULE_IDS.items():
        src = "weather" if table == "wf" else "air"
        for rid in ids:
            if rid == "GEN-GAP-1":
                count = (
                    f"(17544 - (SELECT count(DISTINCT time) FROM {table[0]} x WHERE x.station_id = t.station_id "
                    f"AND x.time BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:00:00'))"
                )
            else:
                count = f"(SELECT count_if(list_contains(qa_flags, '{rid}')) FROM {table} x WHERE x.station_id = t.station_id)"
            parts.append(
                f"SELECT station_id, '{rule_set}' AS rule_set, '{rid}' AS id, CAST({count} AS BIGINT) AS count, rows "
                f"FROM (SELECT station_id, count(*) AS rows FROM {table} GROUP BY 1) t"
            )
    return "\nUNION ALL ".join(parts)


QA_RULE_SUMMARY_SQL = f"""{BASE},
s AS ({_summary_rows()})
SELECT station_id, rule_set, id, count, count * 100.0 / rows AS percentage FROM s"""

QA_FLAG_RATES_MONTHLY_SQL = f"""{BASE},
fl AS (
  SELECT 'weather' AS source, station_id, CAST(date_trunc('month', time) AS DATE) AS month, qa_flags FROM wf
  UNION ALL SELECT 'air', station_id, CAST(date_trunc('month', time) AS DATE), qa_flags FROM af
),
tot AS (SELECT source, station_id, month, count(*) AS rows FROM fl GROUP BY ALL),
hit AS (SELECT source, station_id, month, id, count(*) AS flagged
        FROM (SELECT source, station_id, month, unnest(list_distinct(qa_flags)) AS id FROM fl) GROUP BY ALL)
SELECT source, station_id, month, id, flagged, rows, flagged / rows AS share FROM hit JOIN tot USING (source, station_id, month)"""

UNPACK_AIR_RESPONSES_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) * FROM air_responses),
s AS (
  SELECT response_id, station_id, start_s, end_s, interval_s, pm10, pm2_5, uv_index, ozone, carbon_monoxide,
         unnest(range(greatest(len(pm10), len(pm2_5), len(uv_index), len(ozone), len(carbon_monoxide)))) AS step
  FROM r
)
SELECT response_id, station_id, CAST(step AS INTEGER) AS step,
  CAST(make_timestamp((start_s + step * interval_s + 25200) * 1000000) AS TIMESTAMP) AS time,
  CASE WHEN NOT isnan(pm10[step + 1]) THEN pm10[step + 1] END AS pm10,
  CASE WHEN NOT isnan(pm2_5[step + 1]) THEN pm2_5[step + 1] END AS pm2_5,
  CASE WHEN NOT isnan(uv_index[step + 1]) THEN uv_index[step + 1] END AS uv_index,
  CASE WHEN NOT isnan(ozone[step + 1]) THEN ozone[step + 1] END AS ozone,
  CASE WHEN NOT isnan(carbon_monoxide[step + 1]) THEN carbon_monoxide[step + 1] END AS carbon_monoxide
FROM s WHERE start_s + step * interval_s < end_s"""

_REPORT_CLASSES = """
rf AS (
  SELECT file_name, content, regexp_extract(file_name, '[^/]*$') AS base,
         CASE WHEN json_valid(content) AND json_type(CAST(content AS JSON)) = 'OBJECT' THEN CAST(content AS JSON) END AS doc
  FROM report_files
),
cls AS (
  SELECT file_name, base,
    CASE WHEN doc IS NULL THEN 'corrupt' WHEN contains(base, 'qa_summary') THEN 'summary'
         WHEN contains(base, 'qa_impact_report') THEN 'impact' ELSE 'unrecognised' END AS kind,
    CASE WHEN doc IS NOT NULL THEN CAST(len(json_keys(doc)) AS BIGINT) END AS entries, doc
  FROM rf
)"""

CLASSIFY_REPORT_FILES_SQL = f"""WITH {_REPORT_CLASSES}
SELECT file_name, base, kind, entries FROM cls"""

_SUMMARY_ROWS = """
srows AS (
  SELECT file_name, k AS id, doc FROM (SELECT file_name, doc, unnest(json_keys(doc)) AS k FROM cls WHERE kind = 'summary')
),
summary AS (
  SELECT file_name, id,
    coalesce(json_extract_string(json_extract(doc, '$."' || id || '"'), '$.description'), 'N/A') AS description,
    coalesce(TRY_CAST(json_extract(json_extract(doc, '$."' || id || '"'), '$.count') AS BIGINT), 0) AS count,
    coalesce(TRY_CAST(json_extract(json_extract(doc, '$."' || id || '"'), '$.percentage') AS DOUBLE), 0.0) AS percentage
  FROM srows
)"""

_IMPACT_PATHS = [
    ("IMPACT-INIT-WEATHER-ROWS", "$.initial_state.weather_rows"),
    ("IMPACT-INIT-AIR-ROWS", "$.initial_state.air_quality_rows"),
    ("IMPACT-INIT-WEATHER-NAN", "$.initial_state.weather_nan_cells"),
    ("IMPACT-INIT-AIR-NAN", "$.initial_state.air_quality_nan_cells"),
    ("IMPACT-CLEAN-DUP-WEATHER", "$.cleaning_actions.rows_deleted_duplicates.weather"),
    ("IMPACT-CLEAN-DUP-AIR", "$.cleaning_actions.rows_deleted_duplicates.air_quality"),
    ("IMPACT-CLEAN-NULL-WEATHER", "$.cleaning_actions.cells_nullified_by_qa.weather"),
    ("IMPACT-CLEAN-NULL-AIR", "$.cleaning_actions.cells_nullified_by_qa.air_quality"),
    ("IMPACT-FILL-PRECIP-ZERO", "$.fill_actions.precipitation_filled_zero"),
    ("IMPACT-FILL-INTERP-WEATHER", "$.fill_actions.cells_interpolated_linear.weather"),
    ("IMPACT-FILL-INTERP-AIR", "$.fill_actions.cells_interpolated_linear.air_quality"),
    ("IMPACT-FINAL-ROWS", "$.final_state.total_rows"),
    ("IMPACT-FINAL-NAN", "$.final_state.remaining_nan_cells"),
]

_IMPACT_ROWS = "impact AS (\n" + "\nUNION ALL ".join(
    f"SELECT file_name, '{i}' AS id, coalesce(TRY_CAST(json_extract(doc, '{p}') AS BIGINT), 0) AS count FROM cls WHERE kind = 'impact'"
    for i, p in _IMPACT_PATHS
) + """
UNION ALL SELECT file_name, 'IMPACT-CLEAN-CORRECT-' || k, coalesce(TRY_CAST(json_extract(json_extract(doc, '$.cleaning_actions.cells_corrected_by_qa'), '$."' || k || '"') AS BIGINT), 0)
FROM (SELECT file_name, doc, unnest(json_keys(json_extract(doc, '$.cleaning_actions.cells_corrected_by_qa'))) AS k
      FROM cls WHERE kind = 'impact' AND json_type(json_extract(doc, '$.cleaning_actions.cells_corrected_by_qa')) = 'OBJECT')
)"""

FLATTEN_RULE_SUMMARIES_SQL = f"""WITH {_REPORT_CLASSES},
{_SUMMARY_ROWS}
SELECT file_name, id, description, count, percentage FROM summary"""

FLATTEN_IMPACT_REPORTS_SQL = f"""WITH {_REPORT_CLASSES},
{_IMPACT_ROWS}
SELECT file_name, id, count, CAST(NULL AS DOUBLE) AS percentage FROM impact"""

CONSOLIDATED_QA_REPORT_SQL = f"""WITH {_REPORT_CLASSES},
{_SUMMARY_ROWS},
{_IMPACT_ROWS}
SELECT file_name, id, count, percentage FROM summary
UNION ALL SELECT file_name, id, count, CAST(NULL AS DOUBLE) FROM impact"""

QA_REPORT_PREVIEW_SQL = f"""WITH {_REPORT_CLASSES},
{_SUMMARY_ROWS},
{_IMPACT_ROWS},
u AS (SELECT file_name, id, count, percentage FROM summary
      UNION ALL SELECT file_name, id, count, CAST(NULL AS DOUBLE) FROM impact),
ranked AS (
  SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder, file_name, id, count, percentage FROM u
)
SELECT folder, CAST(rank AS INTEGER) AS rank, file_name, id, count, percentage FROM (
  SELECT *, row_number() OVER (PARTITION BY folder ORDER BY id COLLATE "C", file_name COLLATE "C") AS rank FROM ranked
) WHERE rank <= 15"""

_DAILY_EXPORT = f"""
de AS (
  SELECT station_id, time, {", ".join(f"{_r2(c)} AS {c}" for c in _DW_COLS + _DA_COLS)}, qa_flags FROM j
)"""


_DAILY_EXPORT = f"""
de AS (
  SELECT station_id, time, {", ".join(f"{_r2(c)} AS {c}" for c in _DW_COLS + _DA_COLS)},
         coalesce(array_to_string(qa_flags, '; '), '') AS qa_flags FROM j
)"""

MONTHLY_PM25_TREND_SQL = f"""{DAILY_BASE},
{MONTHLY_CTE}
SELECT station_id, strftime(time, '%m/%Y') AS month_label, pm2_5_mean, AQI_index_100, 100.0 AS baseline FROM ms"""

RAINY_VS_POLLUTED_DAYS_SQL = f"""{DAILY_BASE},
{MONTHLY_CTE}
SELECT station_id, strftime(time, '%m/%Y') AS month_label, rainy_days_count, polluted_days_count FROM ms"""

RAIN_PM25_POINTS_SQL = f"""{DAILY_BASE},
{_DAILY_EXPORT}
SELECT station_id, time, precipitation_sum, pm2_5_mean, coalesce(precipitation_sum > 0, false) AS rainy FROM de"""

RAIN_PM25_TREND_SQL = f"""{DAILY_BASE},
{_DAILY_EXPORT},
rd AS (SELECT station_id, time, precipitation_sum AS x, pm2_5_mean AS y FROM de WHERE precipitation_sum > 0 AND pm2_5_mean IS NOT NULL),
st AS (SELECT station_id, count(*) AS n, avg(x) AS mx, avg(y) AS my, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy FROM rd GROUP BY 1),
f AS (
  SELECT rd.*, n, mx, sxx,
    CASE WHEN n >= 2 AND sxx > 0 THEN my + sxy / sxx * (x - mx) END AS fitted,
    CASE WHEN n > 2 AND sxx > 0 THEN 1.96 * sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) * sqrt(1.0 / n + (x - mx) ^ 2 / sxx) END AS half
  FROM rd JOIN st USING (station_id)
)
SELECT station_id, time, x AS precipitation_sum, y AS pm2_5_mean, fitted, fitted - half AS lower, fitted + half AS upper FROM f"""

WIND_ROSE_SQL = f"""{DAILY_BASE},
{_DAILY_EXPORT},
k AS (
  SELECT station_id, wind_direction_mean AS d, wind_speed_mean AS v,
    min(wind_speed_mean) OVER (PARTITION BY station_id) AS lo, max(wind_speed_mean) OVER (PARTITION BY station_id) AS hi,
    count(*) OVER (PARTITION BY station_id) AS total
  FROM de WHERE wind_direction_mean IS NOT NULL AND wind_speed_mean IS NOT NULL
),
c AS (
  SELECT station_id, total,
    CAST(((floor((d + 11.25) / 22.5) % 16) + 16) % 16 AS INTEGER) AS sector,
    CAST(CASE WHEN round(hi, 9) = round(lo, 9) THEN 1
      WHEN round(v, 9) < round(lo + (hi - lo) * 0.2, 9) THEN 1
      WHEN round(v, 9) < round(lo + (hi - lo) * 0.4, 9) THEN 2
      WHEN round(v, 9) < round(lo + (hi - lo) * 0.6, 9) THEN 3
      WHEN round(v, 9) < round(lo + (hi - lo) * 0.8, 9) THEN 4
      WHEN round(v, 9) < round(lo + (hi - lo) * 1.0, 9) THEN 5 ELSE 6 END AS INTEGER) AS speed_class
  FROM k
)
SELECT station_id, sector, speed_class, count(*) AS days, count(*) * 100.0 / any_value(total) AS percent
FROM c GROUP BY station_id, sector, speed_class"""

HOLIDAY_SPLIT_CTE = f"""
hs AS (
  SELECT de.station_id, h.holiday_id, de.time,
    de.time BETWEEN h.holiday_start AND h.holiday_end AS is_holiday,
    NOT (de.time BETWEEN h.holiday_start AND h.holiday_end) AS in_training,
    de.time BETWEEN h.window_start AND h.window_end AS in_window
  FROM de JOIN stations s USING (station_id) JOIN holidays h ON h.country_code = s.country_code
  WHERE year(de.time) = year(h.holiday_start)
    AND pm2_5_mean IS NOT NULL AND precipitation_sum IS NOT NULL AND wind_speed_mean IS NOT NULL
    AND temperature_mean IS NOT NULL AND air_pressure IS NOT NULL
)"""

HOLIDAY_SPLIT_SQL = f"""{DAILY_BASE},
{_DAILY_EXPORT},
{HOLIDAY_SPLIT_CTE}
SELECT * FROM hs"""

STREAM_WEATHER_FLAGS_SQL = f"""{BASE}
SELECT src_seq, station_id, time, qa_flags FROM wf"""

STREAM_DEDUP_HOURS_SQL = f"""{BASE}
SELECT station_id, time, src_seq, {", ".join(_W)} FROM w WHERE src_seq = first_src_seq"""

STREAM_RULE_COUNTS_SQL = f"""{BASE}
SELECT station_id, id, count(*) AS count FROM (SELECT station_id, unnest(qa_flags) AS id FROM wf) GROUP BY ALL"""

# Local midnight starting the third day after a reading's date, as epoch microseconds.
_DEADLINE = "(epoch_us(CAST(CAST(time AS DATE) + 3 AS TIMESTAMP)) - 25200000000)"

STREAM_LATE_QUARANTINE_SQL = f"""{BASE}
SELECT src_seq, station_id, time, ingested_at, (epoch_us(ingested_at) - {_DEADLINE}) / 3.6e9 AS hours_late
FROM w WHERE epoch_us(ingested_at) > {_DEADLINE}"""

# The daily roll-up over on-time readings only; days without on-time readings are absent.
STREAM_DAILY_WEATHER_SQL = (
    BASE.replace("FROM weather_obs", "FROM weather_obs WHERE true", 1)
    .replace(
        "w AS (\n  SELECT *, min(src_seq) OVER (PARTITION BY station_id, time) AS first_src_seq FROM w_all WHERE time IS NOT NULL\n)",
        f"w AS (\n  SELECT *, min(src_seq) OVER (PARTITION BY station_id, time) AS first_src_seq FROM w_all\n"
        f"  WHERE time IS NOT NULL AND epoch_us(ingested_at) <= {_DEADLINE}\n)",
    )
    + ",\n"
    + CLEAN_CTE
    + ",\n"
    + DAILY_CTE
    + "\nSELECT * FROM dw_agg"
)

STREAM_AIR_FLAGS_SQL = f"""{BASE}
SELECT src_seq, station_id, time, qa_flags FROM af"""

READ_HOURLY_CSV_SQL = f"""{BASE}
SELECT 'weather' AS source, src_seq, station_id, time, {", ".join(_W)}, {", ".join(f"NULL AS {m}" for m in _A)} FROM w
UNION ALL
SELECT 'air', src_seq, station_id, time, {", ".join("NULL" for _ in _W)}, {", ".join(_A)} FROM a"""

WEEKLY_AIR_SQL = f"""{DAILY_BASE}
SELECT station_id, CAST(time + to_days(CAST(6 - (isodow(time) - 1) AS INTEGER)) AS DATE) AS time,
  {_r2("avg(pm2_5_mean)")} AS pm2_5_mean, {_r2("max(pm2_5_mean)")} AS pm2_5_max
FROM j GROUP BY 1, 2"""

RAIN_EVENT_WASHOUT_SQL = f"""{CLEAN_BASE},
wet AS (
  SELECT *, coalesce(time - lag(time) OVER (PARTITION BY station_id ORDER BY time) > INTERVAL 6 HOUR, true) AS starts
  FROM wc WHERE prcp > 0
),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY station_id ORDER BY time) AS event FROM wet
),
ev AS (
  SELECT station_id, min(time) AS event_start, max(time) AS event_end, count(*) AS wet_hours, sum(prcp) AS rain_total
  FROM numbered GROUP BY station_id, event
),
pm AS (
  SELECT ev.*,
    (SELECT avg(pm2_5) FROM ac WHERE ac.station_id = ev.station_id
      AND ac.time >= event_start - INTERVAL 6 HOUR AND ac.time < event_start) AS pm2_5_before,
    (SELECT avg(pm2_5) FROM ac WHERE ac.station_id = ev.station_id
      AND ac.time > event_end AND ac.time <= event_end + INTERVAL 6 HOUR) AS pm2_5_after
  FROM ev
)
SELECT *, pm2_5_after / nullif(pm2_5_before, 0) AS ratio FROM pm"""

POLLUTION_EPISODES_SQL = f"""{DAILY_BASE},
p AS (SELECT *, time - CAST(row_number() OVER (PARTITION BY station_id ORDER BY time) AS INTEGER) AS run
      FROM j WHERE round(pm2_5_mean, 9) > 50)
SELECT station_id, min(time) AS start_day, max(time) AS end_day, count(*) AS days, avg(pm2_5_mean) AS pm2_5_mean,
  max(pm2_5_mean) AS pm2_5_peak, first(time ORDER BY round(pm2_5_mean, 9) DESC, time) AS peak_day,
  coalesce(sum(precipitation_sum), 0.0) AS precipitation_total, avg(wind_speed_mean) AS wind_speed_mean
FROM p GROUP BY station_id, run"""

ROLLING_PM25_SQL = f"""{CLEAN_BASE}
SELECT station_id, time, count(pm2_5) OVER last_day AS readings, avg(pm2_5) OVER last_day AS pm2_5_24h,
  coalesce(round(avg(pm2_5) OVER last_day, 9) > 50, false) AS polluted
FROM ac
WINDOW last_day AS (PARTITION BY station_id ORDER BY time
  RANGE BETWEEN INTERVAL '23 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW)"""

POLLUTION_BY_WIND_SECTOR_SQL = f"""{CLEAN_BASE},
p AS (
  SELECT station_id, CAST(floor(round((wdir + 11.25) / 22.5, 9)) AS INTEGER) % 16 AS sector, pm2_5
  FROM wc JOIN ac USING (station_id, time) WHERE wspd > 0 AND wdir IS NOT NULL AND pm2_5 IS NOT NULL
),
q AS (SELECT station_id, round(quantile_cont(pm2_5, 0.75), 9) AS bound FROM p GROUP BY 1)
SELECT station_id, sector, count(*) AS hours, avg(pm2_5) AS pm2_5_mean,
  count_if(round(pm2_5, 9) > bound) AS high_hours, count_if(round(pm2_5, 9) > bound) / count(*) AS high_share
FROM p JOIN q USING (station_id) GROUP BY 1, 2"""

STATION_DRIFT_SQL = f"""
WITH d AS (SELECT station_id, time, pm2_5_mean AS v FROM ({DAILY_AIR_SQL}) WHERE pm2_5_mean IS NOT NULL),
s AS (SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations SEMI JOIN d USING (station_id)),
ranked AS (
  SELECT a.station_id, b.station_id AS neighbour, row_number() OVER (PARTITION BY a.station_id ORDER BY
    round(2 * 6371000 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
      + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))), b.station_id) AS place
  FROM s a JOIN s b ON a.station_id != b.station_id
),
dev AS (
  SELECT own.station_id, own.time, any_value(own.v) - median(near.v) AS deviation
  FROM d own JOIN ranked r ON r.station_id = own.station_id AND place <= 3
  JOIN d near ON near.station_id = r.neighbour AND near.time = own.time GROUP BY 1, 2
),
m AS (
  SELECT station_id, CAST(date_trunc('month', time) AS DATE) AS month, count(*) AS days, avg(deviation) AS deviation
  FROM dev GROUP BY 1, 2
)
SELECT *, deviation - median(deviation) OVER (PARTITION BY station_id) AS drift FROM m"""

BACKFILL_AIR_HOURS_SQL = f"""{CLEAN_BASE},
steps AS ({UNPACK_AIR_RESPONSES_SQL}),
latest AS (
  SELECT DISTINCT ON (station_id, time) s.* FROM steps s
  JOIN (SELECT DISTINCT response_id, requested_at FROM air_responses) r USING (response_id)
  WHERE time = date_trunc('hour', time)
  ORDER BY station_id, time, requested_at DESC, response_id DESC, step
),
kept AS (
  SELECT *, coalesce(least({", ".join(_A)}) < 0, false) AS bad, coalesce(pm2_5 > pm10, false) AS mixed,
    coalesce((hour(time) >= 19 OR hour(time) <= 5) AND uv_index > 0.1, false) AS night
  FROM latest ANTI JOIN ac USING (station_id, time)
)
SELECT station_id, time, 'feed' AS origin, {", ".join(_A)} FROM ac
UNION ALL
SELECT station_id, time, 'response', CASE WHEN NOT bad AND NOT mixed THEN pm10 END,
  CASE WHEN NOT bad AND NOT mixed THEN pm2_5 END, CASE WHEN night THEN 0.0 WHEN NOT bad THEN uv_index END,
  CASE WHEN NOT bad THEN ozone END, CASE WHEN NOT bad THEN carbon_monoxide END
FROM kept"""

AIR_STEPS_WITH_WEATHER_SQL = f"""{CLEAN_BASE},
steps AS ({UNPACK_AIR_RESPONSES_SQL}),
near AS (
  SELECT DISTINCT ON (response_id, step) response_id, step, wc.time AS weather_time,
    CAST(epoch(wc.time) - epoch(steps.time) AS BIGINT) AS offset_s, {", ".join(_W)}
  FROM steps JOIN wc ON wc.station_id = steps.station_id
    AND wc.time BETWEEN steps.time - INTERVAL 1 HOUR AND steps.time + INTERVAL 1 HOUR
  ORDER BY response_id, step, abs(epoch_us(wc.time) - epoch_us(steps.time)), wc.time
)
SELECT steps.*, weather_time, offset_s, {", ".join(_W)} FROM steps LEFT JOIN near USING (response_id, step)"""

RESTATED_DAILY_WEATHER_SQL = f"""
WITH published AS ({STREAM_DAILY_WEATHER_SQL}),
restated AS ({CLEAN_BASE},
{DAILY_CTE}
SELECT * FROM dw_agg),
cells AS (
""" + "\nUNION ALL\n".join(
    f"SELECT r.station_id, r.time, '{c}' AS measure, {_r2(f'p.{c}')} AS published, {_r2(f'r.{c}')} AS restated, "
    "p.time IS NOT NULL AS was_published FROM restated r LEFT JOIN published p ON p.station_id = r.station_id AND p.time = r.time"
    for c in _DW_COLS
) + """
)
SELECT * FROM cells WHERE published IS DISTINCT FROM restated"""
