"""Jobs for the raw, clean and report layers, each a function of (spark, data_dir).

``data_dir`` holds the input tables as Parquet (see ``streamgate.sources.inputs``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamgate.plans import layers
from streamgate.session import storage_root
from streamgate.sources import inputs

CLEAN_SCHEMA = T.StructType(
    [T.StructField("device_id", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in ("speed", "engine_temp", "fuel_pct", "latitude", "longitude")]
    + [T.StructField("ingested_at", T.TimestampType())]
)


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker record decoded into a typed reading; bad text gives NULLs, never an error."""
    return layers.parsed_readings(inputs.messages(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table: first copy per (device_id, ts), kept only when valid."""
    return layers.telemetry(inputs.messages(spark, data_dir))


def gate_first_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with validation before deduplication."""
    return layers.telemetry(inputs.messages(spark, data_dir), gate_first=True)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose validity is FALSE, with the first failing reason."""
    return layers.telemetry_quarantine(inputs.messages(spark, data_dir))


def quarantine_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine that also takes readings of undetermined validity, with their own reasons."""
    return layers.telemetry_quarantine(inputs.messages(spark, data_dir), include_unknown=True)


def vehicles_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle dimension from all landed lines."""
    return layers.vehicles(inputs.vehicle_landing(spark, data_dir))


def drivers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver dimension from all landed lines."""
    return layers.drivers(inputs.driver_landing(spark, data_dir))


def device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute device health over all clean readings, open windows included.

    This and the other report-layer jobs read the stored clean table (see ``clean_table``).
    """
    return layers.device_health(clean_table(spark, data_dir))


def overheat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for readings above their vehicle's limit, enriched with vehicle and driver."""
    return layers.overheat_alerts(
        clean_table(spark, data_dir), vehicles_ingest(spark, data_dir), drivers_ingest(spark, data_dir)
    )


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily depot figures recomputed from all clean readings and vehicles."""
    return layers.fleet_daily_summary(clean_table(spark, data_dir), vehicles_ingest(spark, data_dir))


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts per named quality rule."""
    return layers.rule_metrics(
        inputs.messages(spark, data_dir), inputs.vehicle_landing(spark, data_dir), inputs.driver_landing(spark, data_dir)
    )


def location_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings off the globe (or without coordinates), which the clean table keeps."""
    return layers.location_warnings(clean_table(spark, data_dir))


# Reference SQL (DuckDB, input tables registered as views under their names)
# for the jobs above that layers.py does not already state.

PARSE_READINGS_SQL = "WITH " + layers.PARSED_READINGS_CTE + """
SELECT device_id, ts AT TIME ZONE 'UTC' AS ts, speed, engine_temp, fuel_pct, latitude, longitude,
       CAST(NULL AS TIMESTAMP) AS ingested_at
FROM parsed
"""

GATE_FIRST_CLEAN_SQL = "WITH " + layers.PARSED_READINGS_CTE + """
SELECT device_id, ts AT TIME ZONE 'UTC' AS ts, speed, engine_temp, fuel_pct, latitude, longitude,
       CAST(NULL AS TIMESTAMP) AS ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, ts ORDER BY "timestamp", "partition", "offset") AS rn
    FROM parsed
    WHERE device_id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 220 AND engine_temp BETWEEN 40 AND 200
) WHERE rn = 1
"""

RULE_METRICS_SQL = "WITH " + layers.PARSED_READINGS_CTE + """
, judged AS (
    SELECT coalesce(device_id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 220 AND engine_temp BETWEEN 40 AND 200, false) AS ok,
           coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS loc
    FROM kept
)
SELECT 'valid_record' AS rule_name, 'telemetry' AS table_name, 'drop' AS action,
       count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed FROM judged
UNION ALL
SELECT 'plausible_location', 'telemetry', 'warn', count(*) FILTER (WHERE ok AND loc), count(*) FILTER (WHERE ok AND NOT loc) FROM judged
UNION ALL
SELECT 'has_device_id', 'vehicles', 'drop', count(device_id), count(*) - count(device_id) FROM vehicle_landing
UNION ALL
SELECT 'has_driver_id', 'drivers', 'drop', count(driver_id), count(*) - count(driver_id) FROM driver_landing
"""


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, materialised once per version of the broker input, for the reports to read.

    Reports read the clean readings, often more than once in one job (a
    per-bucket summary next to the detail rows), and many reports read the
    same input.  Rather than decoding and deduplicating the raw records again
    each time, they read this stored copy: it is written once under the
    storage root, keyed by the rules and by the path, size and modification time of every input file, and
    used only after its write has completed (its ``_SUCCESS`` marker exists).
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.hadoop.fs.Path(inputs.table_path(data_dir, inputs.MESSAGES))
    files, found = source.getFileSystem(conf).listFiles(source, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    key = "\n".join([str(clean_readings(spark, data_dir).semanticHash()), *sorted(found)])
    target = f"{storage_root(spark)}/clean-{hashlib.sha1(key.encode()).hexdigest()[:20]}"
    marker = jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")
    if not marker.getFileSystem(conf).exists(marker):
        clean_readings(spark, data_dir).write.mode("overwrite").parquet(target)
    return spark.read.schema(CLEAN_SCHEMA).parquet(target)
