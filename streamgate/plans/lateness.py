"""Late-data side outputs and incremental upkeep of the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgate.functions.numeric import rounded_quotient, scaled
from streamgate.functions.payload import READING_FIELDS
from streamgate.functions.timefmt import utc_date, utc_hour
from streamgate.operators import quality
from streamgate.operators.enrich import enrich
from streamgate.operators.eventtime import behind_watermark, first_by, window_start
from streamgate.operators.messages import ENVELOPE, parse_records
from streamgate.plans import layers
from streamgate.sources import inputs

HEALTH_DELAY_SECONDS = 15 * 60
SUMMARY_MEASURES = ("speed", "engine_temp", "fuel_pct")
WINDOW_MICROS = 10 * 60 * 1_000_000


def late_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings that hourly-delivered health windows would ignore as late.

    Readings are delivered by the broker hour of their record; a reading at or
    before the 15-minute health watermark of its delivery is kept here as a
    side output instead of being dropped silently.
    """
    clean = layers.clean_with_record_time(inputs.messages(spark, data_dir)).withColumn(
        "delivered_hour", utc_hour(F.col("timestamp"))
    )
    marked = behind_watermark(clean, "delivered_hour", "ts", HEALTH_DELAY_SECONDS)
    return marked.where("late").select(
        "device_id", "ts", window_start(F.col("ts"), WINDOW_MICROS).alias("window_start"), "delivered_hour"
    )


def merge_daily_summary(summary: DataFrame, clean_so_far: DataFrame, new_rows: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Recompute only the (date, depot) groups that ``new_rows`` touch, and merge them into ``summary``.

    Untouched groups are carried over as they are.  The recompute reads only
    the touched dates of the clean readings (a date filter that prunes a
    date-partitioned table).
    """
    touched = (
        new_rows.select("device_id", utc_date(F.col("ts")).alias("date"))
        .join(vehicles.select("device_id", "depot"), "device_id")
        .select("date", "depot")
        .distinct()
    )
    dates = touched.select("date").distinct()
    recent = clean_so_far.withColumn("_date", utc_date(F.col("ts"))).join(
        dates.withColumnRenamed("date", "_date"), "_date", "left_semi"
    ).drop("_date")
    fresh = layers.fleet_daily_summary(recent, vehicles)
    recomputed = fresh.join(touched, _same_group(fresh, touched), "left_semi")
    kept = summary.join(touched, _same_group(summary, touched), "left_anti")
    return kept.unionByName(recomputed)


def _same_group(left: DataFrame, right: DataFrame):
    # A NULL depot is a group of its own, so depots match NULL-safely.
    return (left["date"] == right["date"]) & left["depot"].eqNullSafe(right["depot"])


def rule_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, fail and late counts of every rule for each hour in which records or dimension lines arrive.

    The batch form of the counts that hourly refreshes store with their
    micro-batches: the deduplication watermark moves from hour to hour.
    """
    messages = inputs.messages(spark, data_dir)
    parsed = parse_records(messages).withColumn("refresh_hour", utc_hour(F.col("timestamp")))
    marked = behind_watermark(parsed, "refresh_hour", "ts", 600)
    late = marked.where("late").groupBy("refresh_hour").agg(F.count("*").alias("late"))
    kept = first_by(marked.where("NOT late").select(*READING_FIELDS, *ENVELOPE, "refresh_hour"), layers.READING_KEY, ENVELOPE)
    valid, located = F.coalesce(quality.valid_reading(), F.lit(False)), quality.plausible_location()
    judged = kept.groupBy("refresh_hour").agg(
        F.count_if(valid).alias("valid"), F.count_if(~valid).alias("invalid"), F.count_if(valid & located).alias("located"), F.count_if(valid & ~located).alias("elsewhere")
    )
    readings = judged.join(late, "refresh_hour", "full").na.fill(0).selectExpr(
        "refresh_hour", "stack(2, 'valid_record', 'drop', valid, invalid, late, 'plausible_location', 'warn', located, elsewhere, 0L) AS (rule_name, action, passed, failed, late)"
    ).select("refresh_hour", "rule_name", F.lit("telemetry").alias("table_name"), "action", "passed", "failed", "late")

    def landed(lines: DataFrame, table: str, key: str) -> DataFrame:
        counts = lines.groupBy(utc_hour(F.col("landed_at")).alias("refresh_hour")).agg(F.count(key).alias("passed"), F.count_if(F.col(key).isNull()).alias("failed"))
        names = [F.lit(value).alias(name) for name, value in (("rule_name", f"has_{key}"), ("table_name", table), ("action", "drop"))]
        return counts.select("refresh_hour", *names, "passed", "failed", F.lit(0).cast("long").alias("late"))

    vehicles = landed(inputs.vehicle_landing(spark, data_dir), "vehicles", "device_id")
    drivers = landed(inputs.driver_landing(spark, data_dir), "drivers", "driver_id")
    return readings.unionByName(vehicles).unionByName(drivers).where("passed + failed + late > 0")


def summary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the daily depot figures, published once a day with the readings that have arrived by then.

    Each day's new readings are summed up once; running totals of these sums
    give the figures as they stood, so no reading is read again for a later version.
    """
    clean = layers.clean_with_record_time(inputs.messages(spark, data_dir)).withColumn("published_on", utc_date(F.col("timestamp")))
    listed = enrich(clean.select("device_id", "ts", "published_on", *SUMMARY_MEASURES), layers.vehicles(inputs.vehicle_landing(spark, data_dir)), "device_id", ("depot",))
    sums = [total for c in SUMMARY_MEASURES for total in (F.sum(scaled(F.col(c))).alias(f"sum_{c}"), F.count(scaled(F.col(c))).alias(f"n_{c}"))]
    arrived = listed.groupBy(utc_date(F.col("ts")).alias("date"), "depot", "published_on").agg(F.count("*").alias("new"), *sums)
    published = Window.partitionBy("date", "depot").orderBy("published_on")
    means = [rounded_quotient(F.sum(f"sum_{c}").over(published), F.sum(f"n_{c}").over(published)).alias(f"avg_{c}") for c in SUMMARY_MEASURES]
    return arrived.select("date", "depot", F.row_number().over(published).alias("revision"), "published_on", F.sum("new").over(published).alias("readings"), *means)


# Reference SQL (DuckDB, input tables registered as views under their names).

LATE_WINDOW_ROWS_SQL = "WITH " + layers.PARSED_READINGS_CTE + """
, delivered AS (
    SELECT *, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS delivered_hour FROM clean
), marks AS (
    SELECT delivered_hour,
           max(max_ms) OVER (ORDER BY delivered_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 900000000 AS w_us
    FROM (SELECT delivered_hour, max(floor(epoch_us(ts) / 1000)) AS max_ms FROM delivered GROUP BY 1)
)
SELECT d.device_id, d.ts AT TIME ZONE 'UTC' AS ts,
       make_timestamp(CAST(floor(epoch_us(d.ts) / 600000000) AS BIGINT) * 600000000) AS window_start, d.delivered_hour
FROM delivered d JOIN marks m USING (delivered_hour)
WHERE epoch_us(d.ts) <= m.w_us
"""

SUMMARY_REVISIONS_SQL = "WITH " + layers.PARSED_READINGS_CTE + f"""
, listed AS (
    SELECT CAST(c.ts AT TIME ZONE 'UTC' AS DATE) AS date, CAST(c."timestamp" AT TIME ZONE 'UTC' AS DATE) AS arrived, v.depot, c.speed, c.engine_temp, c.fuel_pct
    FROM clean c JOIN vehicles v ON c.device_id = v.device_id
), versions AS (SELECT DISTINCT date, depot, arrived AS published_on FROM listed)
SELECT p.date, p.depot, CAST(row_number() OVER (PARTITION BY p.date, p.depot ORDER BY p.published_on) AS INTEGER) AS revision, p.published_on,
       count(*) AS readings, {layers.rounded_mean_sql("speed")} AS avg_speed, {layers.rounded_mean_sql("engine_temp")} AS avg_engine_temp,
       {layers.rounded_mean_sql("fuel_pct")} AS avg_fuel_pct
FROM versions p JOIN listed r ON r.date = p.date AND r.depot IS NOT DISTINCT FROM p.depot AND r.arrived <= p.published_on
GROUP BY p.date, p.depot, p.published_on
"""
