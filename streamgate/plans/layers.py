"""The published tables in batch form, composed from the operators.

Each function takes DataFrames (broker records, landing lines or an upstream
table) and returns the table's DataFrame; the streaming refresh in
``streamgate.streaming.refresh`` runs the same compositions incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgate.functions.numeric import rounded_mean
from streamgate.functions.payload import READING_FIELDS
from streamgate.functions.timefmt import utc_date
from streamgate.operators import dimensions, quality
from streamgate.operators.enrich import breaches, enrich
from streamgate.operators.eventtime import first_by, window_health
from streamgate.operators.messages import ENVELOPE, capture, parse_records

READING_KEY = ("device_id", "ts")
CLEAN_COLUMNS = (*READING_FIELDS, "ingested_at")
ALERT_COLUMNS = (
    "ts", "device_id", "engine_temp", "max_safe_temp", "speed", "latitude", "longitude",
    "make", "model", "depot", "driver_id", "driver_name",
)


def telemetry_raw(messages: DataFrame) -> DataFrame:
    """Raw layer: every broker record with its lineage, repeats included."""
    return capture(messages)


def parsed_readings(messages: DataFrame) -> DataFrame:
    """Every record decoded into a typed reading, repeats kept, nothing filtered."""
    return parse_records(messages).select(*CLEAN_COLUMNS)


def deduplicated(messages: DataFrame) -> DataFrame:
    """One row per reading key: the first copy by broker (timestamp, partition, offset).

    Valid or not, the first copy claims the key, so an invalid row can hide a
    valid one sent later.  Rows with a NULL device id or time group on the
    NULL like any value; partial aggregation collapses such groups on the map
    side, so they never reach one task whole.
    """
    parsed = parse_records(messages).select(*READING_FIELDS, "ingested_at", *ENVELOPE)
    return first_by(parsed, READING_KEY, ENVELOPE)


def telemetry(messages: DataFrame, gate_first: bool = False) -> DataFrame:
    """Clean layer: typed, deduplicated, valid readings, one row per (device_id, ts).

    By default deduplication comes before the validity gate.  With
    ``gate_first`` invalid rows are removed first, so they cannot hide a valid
    copy of the same key.
    """
    if gate_first:
        parsed = parse_records(messages).select(*READING_FIELDS, "ingested_at", *ENVELOPE)
        return first_by(quality.keep_valid(parsed), READING_KEY, ENVELOPE).select(*CLEAN_COLUMNS)
    return quality.keep_valid(deduplicated(messages)).select(*CLEAN_COLUMNS)


def telemetry_quarantine(messages: DataFrame, include_unknown: bool = False) -> DataFrame:
    """Rejected readings with their first failing reason, without deduplication."""
    return quality.quarantine(parsed_readings(messages), include_unknown)


def vehicles(landing: DataFrame) -> DataFrame:
    """Vehicle dimension: typed landing lines with a device id; repeated keys kept."""
    return dimensions.typed_vehicles(landing)


def drivers(landing: DataFrame) -> DataFrame:
    """Driver dimension: typed landing lines with a driver id; repeated keys kept."""
    return dimensions.typed_drivers(landing)


def device_health(clean: DataFrame) -> DataFrame:
    """Per-device engine and speed figures in ten-minute event-time windows."""
    return window_health(clean, "10 minutes")


def overheat_alerts(clean: DataFrame, vehicle_rows: DataFrame, driver_rows: DataFrame) -> DataFrame:
    """One alert per reading above its vehicle's limit, with vehicle and driver details.

    Inner join to vehicles (unlisted devices drop out), the strict limit test,
    then a left join to drivers so that a missing driver leaves a NULL name.
    """
    readings = clean.select("ts", "device_id", "engine_temp", "speed", "latitude", "longitude")
    with_vehicle = enrich(readings, vehicle_rows, "device_id", ("max_safe_temp", "make", "model", "depot", "driver_id"))
    hot = breaches(with_vehicle, "engine_temp", "max_safe_temp")
    named = driver_rows.select("driver_id", F.col("name").alias("driver_name"))
    return enrich(hot, named, "driver_id", ("driver_name",), how="left").select(*ALERT_COLUMNS)


def fleet_daily_summary(clean: DataFrame, vehicle_rows: DataFrame) -> DataFrame:
    """Daily figures per depot over all readings of listed vehicles.

    Averages weight readings, not vehicles; repeated vehicle rows count a
    reading again, as the append-only dimension implies.
    """
    readings = clean.select("device_id", "ts", "speed", "engine_temp", "fuel_pct")
    joined = enrich(readings, vehicle_rows, "device_id", ("depot",))
    return joined.groupBy(utc_date(F.col("ts")).alias("date"), "depot").agg(
        F.count(F.lit(1)).alias("readings"),
        rounded_mean(F.col("speed")).alias("avg_speed"),
        rounded_mean(F.col("engine_temp")).alias("avg_engine_temp"),
        rounded_mean(F.col("fuel_pct")).alias("avg_fuel_pct"),
    )


def rule_metrics(messages: DataFrame, vehicle_landing: DataFrame, driver_landing: DataFrame) -> DataFrame:
    """Pass and fail counts of the four named rules, as a refresh reports them.

    The reading rules are judged on the rows deduplication keeps; the warn
    rule only on those the drop rule lets through.  The key rules are judged
    on every landing line.
    """
    valid = quality.valid_reading()
    readings = quality.rule_counts(
        deduplicated(messages),
        [
            quality.Rule("valid_record", "telemetry", "drop", valid),
            quality.Rule("plausible_location", "telemetry", "warn", quality.plausible_location()),
        ],
        scopes=[None, valid],
    )
    vehicle_rule = quality.Rule("has_device_id", "vehicles", "drop", quality.has_key("device_id"))
    driver_rule = quality.Rule("has_driver_id", "drivers", "drop", quality.has_key("driver_id"))
    return (
        readings.unionByName(quality.rule_counts(vehicle_landing, [vehicle_rule]))
        .unionByName(quality.rule_counts(driver_landing, [driver_rule]))
    )


def location_warnings(clean: DataFrame) -> DataFrame:
    """Clean readings failing the warn-only location rule (kept in the clean table)."""
    return clean.where(~quality.plausible_location()).select("device_id", "ts", "latitude", "longitude")


def clean_with_record_time(messages: DataFrame) -> DataFrame:
    """Clean readings with the broker ``timestamp`` of the record that was kept."""
    return quality.keep_valid(deduplicated(messages)).select(*CLEAN_COLUMNS, "timestamp")


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the layers return; tests compare the jobs with it.  The
# processing-time column ingested_at is not reproducible and is NULL here.

PARSED_READINGS_CTE = r"""
payloads AS (
    SELECT "timestamp", "partition", "offset", value, decode(value) AS txt FROM telemetry_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM payloads
), fields AS (
    SELECT "timestamp", "partition", "offset", value,
        json_extract_string(j, '$.device_id') AS device_id,
        trim(json_extract_string(j, '$.ts')) AS ts_text,
        CASE WHEN json_type(j, '$.speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.speed') AS DOUBLE) END AS speed,
        CASE WHEN json_type(j, '$.engine_temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.engine_temp') AS DOUBLE) END AS engine_temp,
        CASE WHEN json_type(j, '$.fuel_pct') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.fuel_pct') AS DOUBLE) END AS fuel_pct,
        CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.latitude') AS DOUBLE) END AS latitude,
        CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.longitude') AS DOUBLE) END AS longitude
    FROM objects
), parsed AS (
    SELECT "timestamp", "partition", "offset", value, device_id,
        CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
             THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ)
        END AS ts,
        speed, engine_temp, fuel_pct, latitude, longitude
    FROM fields
), kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY device_id, ts ORDER BY "timestamp", "partition", "offset") AS copy_rank
        FROM parsed
    ) WHERE copy_rank = 1
), clean AS (
    SELECT device_id, ts, speed, engine_temp, fuel_pct, latitude, longitude, "timestamp"
    FROM kept
    WHERE device_id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 220 AND engine_temp BETWEEN 40 AND 200
), vehicles AS (
    SELECT device_id, make, model, vehicle_class,
           CASE WHEN regexp_matches(year, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
           depot, driver_id,
           CASE WHEN regexp_matches(max_safe_temp, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(max_safe_temp) AS INTEGER) END AS max_safe_temp
    FROM vehicle_landing WHERE device_id IS NOT NULL
), drivers AS (
    SELECT driver_id, name FROM driver_landing WHERE driver_id IS NOT NULL
)
"""


def rounded_mean_sql(column: str) -> str:
    """Exact mean of a column with at most six decimals, rounded half away from zero to one decimal."""
    s = f"sum(CAST(round({column} * 1000000) AS HUGEINT))"
    n = f"count({column})"
    return f"CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n} * 100000) // (2 * {n} * 100000)) / 10.0 END"


CLEAN_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT device_id, ts AT TIME ZONE 'UTC' AS ts, speed, engine_temp, fuel_pct, latitude, longitude,
       CAST(NULL AS TIMESTAMP) AS ingested_at
FROM clean
"""

_REASON_SQL = """
    CASE WHEN device_id IS NULL THEN 'null_device_id'
         WHEN ts IS NULL THEN 'bad_timestamp'
         WHEN speed < 0 OR speed > 220 OR isnan(speed) THEN 'speed_out_of_range'
         {tail}
    END
"""

QUARANTINE_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT device_id, ts AT TIME ZONE 'UTC' AS ts, speed, engine_temp, fuel_pct, latitude, longitude,
       CAST(NULL AS TIMESTAMP) AS ingested_at,
       {_REASON_SQL.format(tail="ELSE 'temp_out_of_range'")} AS reject_reason
FROM parsed
WHERE NOT (device_id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 220 AND engine_temp BETWEEN 40 AND 200)
"""

QUARANTINE_COMPLETE_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT device_id, ts AT TIME ZONE 'UTC' AS ts, speed, engine_temp, fuel_pct, latitude, longitude,
       CAST(NULL AS TIMESTAMP) AS ingested_at,
       {_REASON_SQL.format(tail="WHEN engine_temp < 40 OR engine_temp > 200 OR isnan(engine_temp) THEN 'temp_out_of_range' WHEN speed IS NULL THEN 'missing_speed' ELSE 'missing_temp'")} AS reject_reason
FROM parsed
WHERE (device_id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 220 AND engine_temp BETWEEN 40 AND 200) IS NOT TRUE
"""

DEVICE_HEALTH_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 600000000) AS BIGINT) * 600000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(ts) / 600000000) AS BIGINT) * 600000000 + 600000000) AS window_end,
       device_id,
       {rounded_mean_sql("engine_temp")} AS avg_engine_temp, round(max(engine_temp), 1) AS max_engine_temp,
       {rounded_mean_sql("speed")} AS avg_speed, round(max(speed), 1) AS max_speed,
       count(*) AS reading_count
FROM clean GROUP BY 1, 2, 3
"""

OVERHEAT_ALERTS_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT c.ts AT TIME ZONE 'UTC' AS ts, c.device_id, c.engine_temp, v.max_safe_temp, c.speed, c.latitude, c.longitude,
       v.make, v.model, v.depot, v.driver_id, d.name AS driver_name
FROM clean c JOIN vehicles v ON c.device_id = v.device_id
LEFT JOIN drivers d ON d.driver_id = v.driver_id
WHERE c.engine_temp > v.max_safe_temp
"""

FLEET_DAILY_SUMMARY_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT CAST(c.ts AT TIME ZONE 'UTC' AS DATE) AS date, v.depot, count(*) AS readings,
       {rounded_mean_sql("c.speed")} AS avg_speed,
       {rounded_mean_sql("c.engine_temp")} AS avg_engine_temp,
       {rounded_mean_sql("c.fuel_pct")} AS avg_fuel_pct
FROM clean c JOIN vehicles v ON c.device_id = v.device_id
GROUP BY 1, 2
"""

LOCATION_WARNINGS_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT device_id, ts AT TIME ZONE 'UTC' AS ts, latitude, longitude FROM clean
WHERE (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) IS NOT TRUE
"""
