"""Fleet reports over clean readings and the current vehicle dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgate.functions.timefmt import utc_date, utc_hour
from streamgate.operators.enrich import enrich, over
from streamgate.operators.eventtime import window_health
from streamgate.operators.percentiles import exact_percentiles
from streamgate.plans import core, dims, layers

TOP_DEVICES = 10
Z_LIMIT = 3.0


def _clean_with_vehicle(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Clean readings joined to the current vehicle row (unlisted devices drop out)."""
    return enrich(core.clean_table(spark, data_dir), dims.vehicle_current(spark, data_dir), "device_id", columns)


def sliding_device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device health over ten-minute windows starting every five minutes."""
    return window_health(core.clean_table(spark, data_dir), "10 minutes", "5 minutes")


def top_hot_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest devices of each UTC day by their peak engine temperature.

    The ranking window runs over one row per (day, device), not over readings.
    """
    peaks = core.clean_table(spark, data_dir).groupBy(utc_date(F.col("ts")).alias("date"), "device_id").agg(
        F.max("engine_temp").alias("max_engine_temp")
    )
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("max_engine_temp"), F.asc("device_id")))
    return peaks.withColumn("rank", rank).where(F.col("rank") <= TOP_DEVICES).select(
        "date", "rank", "device_id", "max_engine_temp"
    )


def speed_percentiles_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily speed median and 95th percentile per depot (linear interpolation)."""
    rows = _clean_with_vehicle(spark, data_dir, ("depot",)).withColumn("date", utc_date(F.col("ts")))
    return exact_percentiles(rows, ("date", "depot"), "speed", {"p50_speed": 0.5, "p95_speed": 0.95})


def temp_anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three population standard deviations from their device's mean.

    Device statistics are a grouped aggregate joined back, so no window holds
    a whole device.
    """
    clean = core.clean_table(spark, data_dir).select("device_id", "ts", "engine_temp")
    stats = clean.groupBy("device_id").agg(
        F.avg("engine_temp").alias("device_mean"), F.stddev_pop("engine_temp").alias("device_std")
    )
    scored = clean.join(stats, "device_id").withColumn(
        "z", (F.col("engine_temp") - F.col("device_mean")) / F.col("device_std")
    )
    return scored.where((F.col("device_std") > 0) & (F.abs(F.col("z")) > Z_LIMIT)).select(
        "device_id", "ts", "engine_temp", "device_mean", "device_std", "z"
    )


def depot_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings and mean temperature rolled up: depot and class, depot, day, grand total."""
    rows = _clean_with_vehicle(spark, data_dir, ("depot", "vehicle_class")).withColumn("date", utc_date(F.col("ts")))
    rolled = rows.rollup("date", "depot", "vehicle_class").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("engine_temp").alias("avg_engine_temp"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select("date", "depot", "vehicle_class", level.cast("int").alias("level"), "readings", "avg_engine_temp")


def driver_alert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alert counts per driver through the current vehicle each drives, with the current name."""
    rows = _clean_with_vehicle(spark, data_dir, ("driver_id", "max_safe_temp")).where(
        F.col("driver_id").isNotNull() & (F.col("engine_temp") > F.col("max_safe_temp"))
    )
    per_day = rows.groupBy("driver_id", utc_date(F.col("ts")).alias("date")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("device_id").alias("devices")
    )
    names = dims.drivers_current(spark, data_dir).select("driver_id", F.col("name").alias("driver_name"))
    return per_day.join(names, "driver_id", "left")


def alerts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readings above the vehicle limit per make and model."""
    rows = _clean_with_vehicle(spark, data_dir, ("make", "model", "max_safe_temp"))
    return (
        rows.groupBy("make", "model")
        .agg(
            F.count_distinct("device_id").alias("vehicles"),
            F.count(F.lit(1)).alias("readings"),
            F.count_if(over("engine_temp", "max_safe_temp")).alias("over_limit"),
        )
        .withColumn("over_limit_share", F.col("over_limit") / F.col("readings"))
    )


def hourly_depot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly engine figures and alert counts per depot, by each vehicle's current depot and limit."""
    rows = _clean_with_vehicle(spark, data_dir, ("depot", "max_safe_temp"))
    return rows.groupBy(utc_hour(F.col("ts")).alias("hour"), "depot").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.avg("engine_temp").alias("avg_engine_temp"),
        F.max("engine_temp").alias("max_engine_temp"),
        F.count_if(over("engine_temp", "max_safe_temp")).alias("over_limit"),
    )


def geo_grid_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly heat map: readings, devices and mean speed per 0.01-degree cell."""
    rows = core.clean_table(spark, data_dir).where(
        F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    )
    return rows.groupBy(
        utc_hour(F.col("ts")).alias("hour"),
        F.floor(F.col("latitude") * F.lit(100.0)).cast("long").alias("lat_cell"),
        F.floor(F.col("longitude") * F.lit(100.0)).cast("long").alias("lon_cell"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.avg("speed").alias("avg_speed"),
    )


# Reference SQL (DuckDB, input tables registered as views under their names)
# stating what the reports return; tests compare the jobs with it.

CURRENT_VEHICLES_CTE = """
, current_vehicles AS (
    SELECT * FROM (
        SELECT device_id, make, model, vehicle_class, depot, driver_id, max_safe_temp,
               row_number() OVER (
                   PARTITION BY device_id
                   ORDER BY landed_at DESC, source_file DESC, make DESC NULLS LAST, model DESC NULLS LAST,
                            vehicle_class DESC NULLS LAST, year DESC NULLS LAST, depot DESC NULLS LAST,
                            driver_id DESC NULLS LAST, max_safe_temp DESC NULLS LAST) AS rn
        FROM (
            SELECT device_id, make, model, vehicle_class,
                   CASE WHEN regexp_matches(year, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(year) AS INTEGER) END AS year,
                   depot, driver_id,
                   CASE WHEN regexp_matches(max_safe_temp, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(max_safe_temp) AS INTEGER) END AS max_safe_temp,
                   source_file, landed_at
            FROM vehicle_landing WHERE device_id IS NOT NULL)
    ) WHERE rn = 1
), cv AS (
    SELECT c.*, v.make, v.model, v.vehicle_class, v.depot, v.driver_id, v.max_safe_temp
    FROM clean c JOIN current_vehicles v ON c.device_id = v.device_id
)
"""

_WITH = "WITH " + layers.PARSED_READINGS_CTE + CURRENT_VEHICLES_CTE

TOP_HOT_DEVICES_DAILY_SQL = _WITH + """
SELECT date, CAST(rank AS INTEGER) AS rank, device_id, max_engine_temp FROM (
    SELECT date, device_id, max_engine_temp,
           row_number() OVER (PARTITION BY date ORDER BY max_engine_temp DESC, device_id ASC) AS rank
    FROM (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, device_id, max(engine_temp) AS max_engine_temp
          FROM clean GROUP BY 1, 2)
) WHERE rank <= 10
"""

SPEED_PERCENTILES_DEPOT_SQL = _WITH + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, depot, count(*) AS readings,
       quantile_cont(speed, 0.5) AS p50_speed, quantile_cont(speed, 0.95) AS p95_speed
FROM cv GROUP BY 1, 2
"""

TEMP_ANOMALY_ZSCORE_SQL = _WITH + """
SELECT device_id, ts AT TIME ZONE 'UTC' AS ts, engine_temp, device_mean, device_std, (engine_temp - device_mean) / device_std AS z
FROM (SELECT device_id, ts, engine_temp,
             avg(engine_temp) OVER (PARTITION BY device_id) AS device_mean,
             stddev_pop(engine_temp) OVER (PARTITION BY device_id) AS device_std FROM clean)
WHERE device_std > 0 AND abs(engine_temp - device_mean) / device_std > 3
"""

DEPOT_CLASS_ROLLUP_SQL = _WITH + """
SELECT date, depot, vehicle_class,
       CAST(CASE grouping(date, depot, vehicle_class) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       count(*) AS readings, avg(engine_temp) AS avg_engine_temp
FROM (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date FROM cv)
GROUP BY ROLLUP (date, depot, vehicle_class)
"""

DRIVER_ALERT_DAILY_SQL = _WITH + """
, current_drivers AS (
    SELECT driver_id, name FROM (
        SELECT driver_id, name, row_number() OVER (
            PARTITION BY driver_id ORDER BY landed_at DESC, source_file DESC, name DESC NULLS LAST,
                     license_category DESC NULLS LAST,
                     CASE WHEN regexp_matches(hired_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(hired_date AS DATE) END DESC NULLS LAST) AS rn
        FROM driver_landing WHERE driver_id IS NOT NULL) WHERE rn = 1
)
SELECT a.driver_id, a.date, a.alerts, a.devices, d.name AS driver_name FROM (
    SELECT driver_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS alerts, count(DISTINCT device_id) AS devices
    FROM cv WHERE driver_id IS NOT NULL AND engine_temp > max_safe_temp GROUP BY 1, 2
) a LEFT JOIN current_drivers d ON a.driver_id = d.driver_id
"""

ALERTS_BY_MODEL_SQL = _WITH + """
SELECT make, model, count(DISTINCT device_id) AS vehicles, count(*) AS readings,
       count(*) FILTER (WHERE engine_temp > max_safe_temp) AS over_limit,
       count(*) FILTER (WHERE engine_temp > max_safe_temp) / count(*) AS over_limit_share
FROM cv GROUP BY 1, 2
"""

HOURLY_DEPOT_HEALTH_SQL = _WITH + """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, depot, count(*) AS readings,
       count(DISTINCT device_id) AS devices, avg(engine_temp) AS avg_engine_temp, max(engine_temp) AS max_engine_temp,
       count(*) FILTER (WHERE engine_temp > max_safe_temp) AS over_limit
FROM cv GROUP BY 1, 2
"""

GEO_GRID_HOURLY_SQL = _WITH + """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour,
       CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
       count(*) AS readings, count(DISTINCT device_id) AS devices, avg(speed) AS avg_speed
FROM clean WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2, 3
"""

SLIDING_DEVICE_HEALTH_SQL = _WITH + f"""
, slid AS (
    SELECT CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000 AS start_us, * FROM clean
    UNION ALL
    SELECT CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000 - 300000000 AS start_us, * FROM clean
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 600000000) AS window_end, device_id,
       {layers.rounded_mean_sql("engine_temp")} AS avg_engine_temp, round(max(engine_temp), 1) AS max_engine_temp,
       {layers.rounded_mean_sql("speed")} AS avg_speed, round(max(speed), 1) AS max_speed, count(*) AS reading_count
FROM slid GROUP BY 1, 2, 3
"""
