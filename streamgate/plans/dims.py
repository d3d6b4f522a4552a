"""Dimension jobs: keyed current tables, versions, change capture and landing audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.functions.timefmt import utc_date, utc_instant
from streamgate.operators import dimensions as dim
from streamgate.plans import core, layers
from streamgate.sources import inputs

SILENCE_CUTOFF = "2025-03-10 00:00:00"


def vehicle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim.typed_vehicles(inputs.vehicle_landing(spark, data_dir), lineage=True)


def driver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim.typed_drivers(inputs.driver_landing(spark, data_dir), lineage=True)


def vehicle_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per device from the newest landed line (an upserted dimension)."""
    return dim.current(vehicle_lines(spark, data_dir), "device_id", dim.VEHICLE_ATTRS)


def drivers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per driver id from the newest landed line."""
    return dim.current(driver_lines(spark, data_dir), "driver_id", dim.DRIVER_ATTRS)


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each vehicle with its validity interval (slowly changing dimension)."""
    return dim.history(vehicle_lines(spark, data_dir), "device_id", dim.VEHICLE_ATTRS)


def vehicle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute-level change capture between consecutive vehicle versions."""
    return dim.changes(vehicle_history(spark, data_dir), "device_id", dim.VEHICLE_ATTRS)


def alerts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts judged against the vehicle and driver versions in force at each reading's time.

    Versions are distinct per key and time, so repeated dimension lines do not
    repeat alerts.
    """
    clean = core.clean_table(spark, data_dir).select("ts", "device_id", "engine_temp", "speed", "latitude", "longitude")
    versions = vehicle_history(spark, data_dir).select(
        "device_id", "valid_from", "valid_to", "max_safe_temp", "make", "model", "depot", "driver_id"
    )
    hot = dim.as_of(clean, versions, "device_id", "ts").where(F.col("engine_temp") > F.col("max_safe_temp"))
    hot = hot.drop("valid_from", "valid_to")
    driver_versions = dim.history(driver_lines(spark, data_dir), "driver_id", dim.DRIVER_ATTRS).select(
        "driver_id", "valid_from", "valid_to", F.col("name").alias("driver_name")
    )
    named = dim.as_of(hot, driver_versions, "driver_id", "ts", how="left")
    return named.select(*layers.ALERT_COLUMNS)


def unknown_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with clean readings that no vehicle file lists, with volume and time span."""
    clean = core.clean_table(spark, data_dir)
    listed = core.vehicles_ingest(spark, data_dir).select("device_id")
    per_device = clean.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_device.join(listed, "device_id", "left_anti")


def vehicles_without_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vehicles whose driver id is missing or matches no driver line."""
    current = vehicle_current(spark, data_dir).select("device_id", "driver_id", "depot")
    known = core.drivers_ingest(spark, data_dir).select("driver_id").distinct()
    return current.join(known, "driver_id", "left_anti").select("device_id", "driver_id", "depot")


def silent_vehicles(spark: SparkSession, data_dir: str, as_of: str = SILENCE_CUTOFF) -> DataFrame:
    """Listed vehicles with no clean reading in the 24 hours before ``as_of`` (UTC)."""
    cutoff = utc_instant(as_of)
    clean = core.clean_table(spark, data_dir).where(F.col("ts") < cutoff)
    seen = clean.groupBy("device_id").agg(
        F.max("ts").alias("last_seen"),
        F.max(F.when(F.col("ts") >= cutoff - F.expr("INTERVAL 24 HOURS"), F.lit(1))).alias("_recent"),
    )
    current = vehicle_current(spark, data_dir).select("device_id", "depot")
    return current.join(seen, "device_id", "left").where(F.col("_recent").isNull()).select("device_id", "depot", "last_seen")


def vehicle_service_status(spark: SparkSession, data_dir: str, as_of: str = SILENCE_CUTOFF) -> DataFrame:
    """Whether each listed vehicle reports, is silent, is retired, or still sends although it is retired.

    Of a device's retirements the one that landed last counts.  A last day in
    service on or after ``as_of`` is only planned.
    """
    cutoff = utc_instant(as_of)
    lines = inputs.retirement_landing(spark, data_dir).select("device_id", "landed_at", "source_file", dim.date_from_text(F.col("retired_on")).alias("retired_on"))
    last = F.max(F.struct("landed_at", "source_file", "retired_on"))["retired_on"].alias("retired_on")
    retired = lines.dropna(subset=["device_id", "retired_on"]).groupBy("device_id").agg(last)
    seen = core.clean_table(spark, data_dir).where(F.col("ts") < cutoff).groupBy("device_id").agg(F.max("ts").alias("last_seen"))
    fleet = vehicle_current(spark, data_dir).select("device_id", "depot").join(retired, "device_id", "left").join(seen, "device_id", "left")
    out_of_service = F.col("retired_on") < utc_date(cutoff)
    status = (
        F.when(out_of_service & (utc_date(F.col("last_seen")) > F.col("retired_on")), "still_sending")
        .when(out_of_service, "retired")
        .when(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff - F.expr("INTERVAL 24 HOURS")), "silent")
        .otherwise("reporting")
    )
    return fleet.select("device_id", "depot", "retired_on", "last_seen", status.alias("status"))


def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest clean reading of every device, far-future readings included.

    ``max_by`` is an associative merge, so daily slices combine to the same table.
    """
    clean = core.clean_table(spark, data_dir)
    cols = ("ts", "speed", "engine_temp", "fuel_pct", "latitude", "longitude")
    latest = clean.groupBy("device_id").agg(F.max(F.struct(*cols)).alias("_last"))
    return latest.select("device_id", *[F.col(f"_last.{c}").alias(c) for c in cols])


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed dimension file: lines, lines without a key, distinct keys, repeated lines."""

    def report(landing: DataFrame, dataset: str, key: str) -> DataFrame:
        # Group identical lines first (NULL equal to NULL), then roll up per file.
        lines = landing.groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return lines.groupBy("source_file").agg(
            F.lit(dataset).alias("dataset"),
            F.max("landed_at").alias("landed_at"),
            F.sum("_copies").alias("lines"),
            F.sum(F.when(F.col(key).isNull(), F.col("_copies")).otherwise(0)).alias("missing_key"),
            F.count_distinct(key).alias("distinct_keys"),
            (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_lines"),
        ).select("dataset", "source_file", "landed_at", "lines", "missing_key", "distinct_keys", "repeated_lines")

    return report(inputs.vehicle_landing(spark, data_dir), "vehicles", "device_id").unionByName(
        report(inputs.driver_landing(spark, data_dir), "drivers", "driver_id")
    )


def _infer_columns(landing: DataFrame, dataset: str) -> DataFrame:
    columns = [c for c in landing.columns if c not in ("source_file", "landed_at")]
    aggs = []
    for c in columns:
        v = F.trim(F.col(c))
        present = v.isNotNull() & (v != "")
        is_int = v.rlike(r"^[+-]?\d+$") & v.try_cast("int").isNotNull()
        is_date = v.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
        aggs += [
            F.count_if(present).alias(f"{c}__n"),
            F.count_if(present & ~is_int).alias(f"{c}__not_int"),
            F.count_if(present & ~is_date).alias(f"{c}__not_date"),
        ]
    counted = landing.agg(*aggs)
    rows = []
    for i, c in enumerate(columns, start=1):
        kind = (
            F.when((F.col(f"{c}__n") > 0) & (F.col(f"{c}__not_int") == 0), "int")
            .when((F.col(f"{c}__n") > 0) & (F.col(f"{c}__not_date") == 0), "date")
            .otherwise("string")
        )
        rows.append(F.struct(F.lit(dataset).alias("dataset"), F.lit(i).alias("position"), F.lit(c).alias("column_name"), kind.alias("inferred_type")))
    return counted.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of each landing folder, inferred once over all its values in one pass."""
    return _infer_columns(inputs.vehicle_landing(spark, data_dir), "vehicles").unionByName(
        _infer_columns(inputs.driver_landing(spark, data_dir), "drivers")
    )


def landing_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the dimension files that do not fit their column's type, with their text as written."""
    vehicles = dim.misfits(inputs.vehicle_landing(spark, data_dir), "device_id", dim.VEHICLE_TYPES)
    drivers = dim.misfits(inputs.driver_landing(spark, data_dir), "driver_id", dim.DRIVER_TYPES)
    return vehicles.select(F.lit("vehicles").alias("dataset"), "*").unionByName(drivers.select(F.lit("drivers").alias("dataset"), "*"))


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the dimension jobs return; tests compare the jobs with it.

_TYPED_VEHICLES_SQL = """
    SELECT device_id, make, model, vehicle_class,
           CASE WHEN regexp_matches(year, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
           depot, driver_id,
           CASE WHEN regexp_matches(max_safe_temp, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(max_safe_temp) AS INTEGER) END AS max_safe_temp,
           source_file, landed_at
    FROM vehicle_landing WHERE device_id IS NOT NULL
"""

_TYPED_DRIVERS_SQL = """
    SELECT driver_id, name, license_category,
           CASE WHEN regexp_matches(hired_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(hired_date AS DATE) END AS hired_date,
           source_file, landed_at
    FROM driver_landing WHERE driver_id IS NOT NULL
"""

LANDING_MISFITS_SQL = """
SELECT 'vehicles' AS dataset, source_file, landed_at AT TIME ZONE 'UTC' AS landed_at, device_id AS record_id, column_name, raw_value
FROM (SELECT * FROM vehicle_landing WHERE device_id IS NOT NULL)
CROSS JOIN LATERAL (VALUES ('year', year), ('max_safe_temp', max_safe_temp)) v(column_name, raw_value)
WHERE regexp_matches(raw_value, '\\S') AND NOT (regexp_matches(raw_value, '^\\s*[+-]?[0-9]+\\s*$') AND TRY_CAST(trim(raw_value) AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'drivers', source_file, landed_at AT TIME ZONE 'UTC', driver_id, 'hired_date', hired_date FROM driver_landing
WHERE driver_id IS NOT NULL AND regexp_matches(hired_date, '\\S')
  AND NOT (regexp_matches(hired_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(hired_date AS DATE) IS NOT NULL)
"""

VEHICLES_INGEST_SQL = f"""
SELECT device_id, make, model, vehicle_class, year, depot, driver_id, max_safe_temp
FROM ({_TYPED_VEHICLES_SQL})
"""

DRIVERS_INGEST_SQL = f"""
SELECT driver_id, name, license_category, hired_date FROM ({_TYPED_DRIVERS_SQL})
"""

VEHICLE_CURRENT_SQL = f"""
SELECT device_id, make, model, vehicle_class, year, depot, driver_id, max_safe_temp, landed_at AT TIME ZONE 'UTC' AS updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY device_id
        ORDER BY landed_at DESC, source_file DESC, make DESC NULLS LAST, model DESC NULLS LAST,
                 vehicle_class DESC NULLS LAST, year DESC NULLS LAST, depot DESC NULLS LAST,
                 driver_id DESC NULLS LAST, max_safe_temp DESC NULLS LAST) AS rn
    FROM ({_TYPED_VEHICLES_SQL})
) WHERE rn = 1
"""

DRIVERS_CURRENT_SQL = f"""
SELECT driver_id, name, license_category, hired_date, landed_at AT TIME ZONE 'UTC' AS updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY driver_id
        ORDER BY landed_at DESC, source_file DESC, name DESC NULLS LAST, license_category DESC NULLS LAST,
                 hired_date DESC NULLS LAST) AS rn
    FROM ({_TYPED_DRIVERS_SQL})
) WHERE rn = 1
"""

VEHICLES_WITHOUT_DRIVER_SQL = f"""
SELECT c.device_id, c.driver_id, c.depot
FROM ({VEHICLE_CURRENT_SQL}) c
WHERE c.driver_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM driver_landing d WHERE d.driver_id = c.driver_id)
"""

VEHICLE_HISTORY_SQL = f"""
WITH per_file AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY device_id, landed_at
            ORDER BY source_file DESC, make DESC NULLS LAST, model DESC NULLS LAST, vehicle_class DESC NULLS LAST,
                     year DESC NULLS LAST, depot DESC NULLS LAST, driver_id DESC NULLS LAST,
                     max_safe_temp DESC NULLS LAST) AS rn
        FROM ({_TYPED_VEHICLES_SQL})
    ) WHERE rn = 1
), flagged AS (
    SELECT *,
        lag(landed_at) OVER w IS NULL
        OR lag(make) OVER w IS DISTINCT FROM make OR lag(model) OVER w IS DISTINCT FROM model
        OR lag(vehicle_class) OVER w IS DISTINCT FROM vehicle_class OR lag(year) OVER w IS DISTINCT FROM year
        OR lag(depot) OVER w IS DISTINCT FROM depot OR lag(driver_id) OVER w IS DISTINCT FROM driver_id
        OR lag(max_safe_temp) OVER w IS DISTINCT FROM max_safe_temp AS is_new
    FROM per_file WINDOW w AS (PARTITION BY device_id ORDER BY landed_at)
)
SELECT device_id, landed_at AT TIME ZONE 'UTC' AS valid_from,
       lead(landed_at) OVER (PARTITION BY device_id ORDER BY landed_at) AT TIME ZONE 'UTC' AS valid_to,
       lead(landed_at) OVER (PARTITION BY device_id ORDER BY landed_at) IS NULL AS is_current,
       make, model, vehicle_class, year, depot, driver_id, max_safe_temp
FROM flagged WHERE is_new
"""

LANDING_FILE_REPORT_SQL = """
WITH v AS (
    SELECT source_file, landed_at, device_id AS k, count(*) AS c
    FROM vehicle_landing
    GROUP BY source_file, landed_at, device_id, make, model, vehicle_class, year, depot, driver_id, max_safe_temp
), d AS (
    SELECT source_file, landed_at, driver_id AS k, count(*) AS c
    FROM driver_landing
    GROUP BY source_file, landed_at, driver_id, name, license_category, hired_date
), both_sets AS (
    SELECT 'vehicles' AS dataset, * FROM v UNION ALL SELECT 'drivers' AS dataset, * FROM d
)
SELECT dataset, source_file, max(landed_at) AT TIME ZONE 'UTC' AS landed_at, CAST(sum(c) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN k IS NULL THEN c ELSE 0 END) AS BIGINT) AS missing_key,
       count(DISTINCT k) AS distinct_keys, CAST(sum(c) - count(*) AS BIGINT) AS repeated_lines
FROM both_sets GROUP BY dataset, source_file
"""

_CLEAN_WITH = "WITH " + layers.PARSED_READINGS_CTE

UNKNOWN_DEVICES_SQL = _CLEAN_WITH + """
SELECT device_id, count(*) AS readings, min(ts) AT TIME ZONE 'UTC' AS first_ts, max(ts) AT TIME ZONE 'UTC' AS last_ts
FROM clean c WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.device_id = c.device_id)
GROUP BY device_id
"""

DEVICE_LAST_SEEN_SQL = _CLEAN_WITH + """
SELECT device_id, ts AT TIME ZONE 'UTC' AS ts, speed, engine_temp, fuel_pct, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) AS rn FROM clean
) WHERE rn = 1
"""

SILENT_VEHICLES_SQL = _CLEAN_WITH + f"""
, cur AS ({VEHICLE_CURRENT_SQL}),
seen AS (
    SELECT device_id, max(ts) AS last_seen,
           count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2025-03-09 00:00:00+00') AS recent
    FROM clean WHERE ts < TIMESTAMPTZ '2025-03-10 00:00:00+00' GROUP BY device_id
)
SELECT c.device_id, c.depot, s.last_seen AT TIME ZONE 'UTC' AS last_seen
FROM cur c LEFT JOIN seen s ON c.device_id = s.device_id
WHERE coalesce(s.recent, 0) = 0
"""

VEHICLE_SERVICE_STATUS_SQL = _CLEAN_WITH + f"""
, cur AS ({VEHICLE_CURRENT_SQL}),
retired AS (
    SELECT device_id, TRY_CAST(retired_on AS DATE) AS retired_on,
           row_number() OVER (PARTITION BY device_id ORDER BY landed_at DESC, source_file DESC, TRY_CAST(retired_on AS DATE) DESC) AS rn
    FROM retirement_landing
    WHERE device_id IS NOT NULL AND regexp_matches(retired_on, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST(retired_on AS DATE) IS NOT NULL
),
seen AS (SELECT device_id, max(ts) AT TIME ZONE 'UTC' AS last_seen FROM clean WHERE ts < TIMESTAMPTZ '2025-03-10 00:00:00+00' GROUP BY device_id)
SELECT c.device_id, c.depot, r.retired_on, s.last_seen,
       CASE WHEN r.retired_on < DATE '2025-03-10' AND CAST(s.last_seen AS DATE) > r.retired_on THEN 'still_sending'
            WHEN r.retired_on < DATE '2025-03-10' THEN 'retired'
            WHEN s.last_seen IS NULL OR s.last_seen < TIMESTAMP '2025-03-09 00:00:00' THEN 'silent' ELSE 'reporting' END AS status
FROM cur c LEFT JOIN (SELECT * FROM retired WHERE rn = 1) r ON r.device_id = c.device_id LEFT JOIN seen s ON s.device_id = c.device_id
"""

ALERTS_AS_OF_SQL = _CLEAN_WITH + f"""
, versions AS ({VEHICLE_HISTORY_SQL}),
hot AS (
    SELECT c.ts, c.device_id, c.engine_temp, v.max_safe_temp, c.speed, c.latitude, c.longitude,
           v.make, v.model, v.depot, v.driver_id
    FROM clean c JOIN versions v ON c.device_id = v.device_id
     AND v.valid_from <= c.ts AT TIME ZONE 'UTC' AND (v.valid_to IS NULL OR c.ts AT TIME ZONE 'UTC' < v.valid_to)
    WHERE c.engine_temp > v.max_safe_temp
), driver_lines AS ({_TYPED_DRIVERS_SQL}),
named AS (
    SELECT h.*, d.name AS driver_name,
           row_number() OVER (PARTITION BY h.device_id, h.ts
                              ORDER BY d.landed_at DESC NULLS LAST, d.source_file DESC NULLS LAST, d.name DESC NULLS LAST,
                                       d.license_category DESC NULLS LAST, d.hired_date DESC NULLS LAST) AS rn
    FROM hot h LEFT JOIN driver_lines d ON d.driver_id = h.driver_id AND d.landed_at <= h.ts
)
SELECT ts AT TIME ZONE 'UTC' AS ts, device_id, engine_temp, max_safe_temp, speed, latitude, longitude,
       make, model, depot, driver_id, driver_name
FROM named WHERE rn = 1
"""

VEHICLE_CHANGES_SQL = f"""
WITH versions AS ({VEHICLE_HISTORY_SQL}),
paired AS (
    SELECT device_id, valid_from AS changed_at,
           lag(make) OVER w AS o_make, make AS n_make, lag(model) OVER w AS o_model, model AS n_model,
           lag(vehicle_class) OVER w AS o_class, vehicle_class AS n_class,
           CAST(lag(year) OVER w AS VARCHAR) AS o_year, CAST(year AS VARCHAR) AS n_year,
           lag(depot) OVER w AS o_depot, depot AS n_depot, lag(driver_id) OVER w AS o_driver, driver_id AS n_driver,
           CAST(lag(max_safe_temp) OVER w AS VARCHAR) AS o_limit, CAST(max_safe_temp AS VARCHAR) AS n_limit,
           lag(valid_from) OVER w AS prev_from
    FROM versions WINDOW w AS (PARTITION BY device_id ORDER BY valid_from)
), changes AS (
    SELECT device_id, changed_at, 'make' AS column_name, o_make AS old_value, n_make AS new_value FROM paired WHERE prev_from IS NOT NULL
    UNION ALL SELECT device_id, changed_at, 'model', o_model, n_model FROM paired WHERE prev_from IS NOT NULL
    UNION ALL SELECT device_id, changed_at, 'vehicle_class', o_class, n_class FROM paired WHERE prev_from IS NOT NULL
    UNION ALL SELECT device_id, changed_at, 'year', o_year, n_year FROM paired WHERE prev_from IS NOT NULL
    UNION ALL SELECT device_id, changed_at, 'depot', o_depot, n_depot FROM paired WHERE prev_from IS NOT NULL
    UNION ALL SELECT device_id, changed_at, 'driver_id', o_driver, n_driver FROM paired WHERE prev_from IS NOT NULL
    UNION ALL SELECT device_id, changed_at, 'max_safe_temp', o_limit, n_limit FROM paired WHERE prev_from IS NOT NULL
)
SELECT * FROM changes WHERE old_value IS DISTINCT FROM new_value
"""

_INFER_COLUMN_SQL = """
    SELECT '{dataset}' AS dataset, CAST({position} AS INTEGER) AS position, '{column}' AS column_name,
           CASE WHEN count(*) FILTER (WHERE trim({column}) <> '') = 0 THEN 'string'
                WHEN count(*) FILTER (WHERE trim({column}) <> '' AND NOT (regexp_matches(trim({column}), '^[+-]?[0-9]+$')
                                      AND TRY_CAST(trim({column}) AS INTEGER) IS NOT NULL)) = 0 THEN 'int'
                WHEN count(*) FILTER (WHERE trim({column}) <> '' AND NOT (regexp_matches(trim({column}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                                      AND TRY_CAST(trim({column}) AS DATE) IS NOT NULL)) = 0 THEN 'date'
                ELSE 'string' END AS inferred_type
    FROM {table}
"""

CSV_SCHEMA_INFERENCE_SQL = "\nUNION ALL\n".join(
    [
        _INFER_COLUMN_SQL.format(dataset="vehicles", position=i, column=c, table="vehicle_landing")
        for i, c in enumerate(dim.VEHICLE_COLUMNS, start=1)
    ]
    + [
        _INFER_COLUMN_SQL.format(dataset="drivers", position=i, column=c, table="driver_landing")
        for i, c in enumerate(dim.DRIVER_COLUMNS, start=1)
    ]
)
