"""Streaming jobs over the given tables, each a function of (spark, data_dir) or of delivery folders.

The topic is the broker dump in ``data_dir`` read as a file stream (the
offline stand-in for the Kafka source); dimension landings are written as
header CSV files, one folder per landed file, which the CSV readers pick up
incrementally.  Every job works in a fresh folder under the session's storage
root and returns a batch read of what it wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.functions.payload import READING_FIELDS
from streamgate.operators import dimensions
from streamgate.operators.messages import parse
from streamgate.plans import dims, layers, replay
from streamgate.session import files_of, new_run_dir, stored, use_utc
from streamgate.sources import inputs, landing
from streamgate.streaming import maintenance
from streamgate.streaming.keyed import KeyedTable
from streamgate.streaming.lakehouse import TABLES, Lakehouse
from streamgate.streaming.refresh import Refresh
from streamgate.streaming.sinks import batch_folder
from streamgate.streaming.topic import read_landed_records

def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broker dump in ``data_dir`` as a stream from its earliest record."""
    table = inputs.table_path(data_dir, inputs.MESSAGES)
    files, path = files_of(spark, table)
    if files.getFileStatus(path).isDirectory():
        return read_landed_records(spark, table)
    return read_landed_records(spark, data_dir, file_glob=f"{inputs.MESSAGES}.parquet")


def land_dimension_files(spark: SparkSession, lake: Lakehouse, dataset: str, lines: DataFrame, landed_before=None) -> list[str]:
    """Write each landed file's lines as header CSV into the dataset's landing folder.

    One folder per ``source_file``; a file already landed is skipped, so a
    repeated landing adds nothing.  ``landed_before`` (a timestamp) limits the
    landing to files that had arrived by then.  Returns the landed folders.
    """
    columns = list(dimensions.VEHICLE_COLUMNS if dataset == "vehicles" else dimensions.DRIVER_COLUMNS)
    files = lines.select("source_file", "landed_at").distinct()
    if landed_before is not None:
        files = files.where(F.col("landed_at") < F.lit(landed_before))
    landed = []
    # One row per landed file: a handful, bounded by how often files land.
    for row in files.orderBy("landed_at", "source_file").collect():
        # Files of different folders may share a name, so the whole path tells them apart.
        stem = row["source_file"].rstrip("/").split("/")[-1]
        target = f"{lake.landing(dataset)}/{stem}-{hashlib.sha1(row['source_file'].encode()).hexdigest()[:12]}"
        files, path = files_of(spark, target)
        if not files.exists(path):
            landing.export_csv(lines.where(F.col("source_file") == row["source_file"]).select(*columns), target)
        landed.append(target)
    return landed


def new_lake(spark: SparkSession, name: str) -> Lakehouse:
    use_utc(spark)
    return Lakehouse(spark, new_run_dir(spark, name))


def refresh_once(spark: SparkSession, data_dir: str, lake: Lakehouse) -> Refresh:
    """One triggered refresh of all tables in ``lake`` from the inputs in ``data_dir``."""
    land_dimension_files(spark, lake, "vehicles", inputs.vehicle_landing(spark, data_dir))
    land_dimension_files(spark, lake, "drivers", inputs.driver_landing(spark, data_dir))
    refresh = Refresh(lake, topic_stream(spark, data_dir))
    refresh.run()
    return refresh


def raw_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every broker record to the raw table as a stream from the earliest offset."""
    lake = new_lake(spark, "raw-capture")
    refresh = Refresh(lake, topic_stream(spark, data_dir))
    refresh.raw()
    return refresh.table("telemetry_raw")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole flow once from empty storage and report what each table holds."""
    lake = new_lake(spark, "full-refresh")
    return refresh_once(spark, data_dir, lake).report()


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full refresh, list the published tables with namespace, quality, comment and column count."""
    lake = new_lake(spark, "catalog")
    refresh_once(spark, data_dir, lake)
    rows = []
    for spec in TABLES:
        qualified = f"{spec.layer}.{spec.name}"
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
        table = spark.catalog.getTable(qualified)
        columns = spark.catalog.listColumns(qualified)
        rows.append((spec.layer, spec.name, props.get("quality"), table.description, len(columns)))
    return spark.createDataFrame(rows, "namespace string, table_name string, quality string, comment string, column_count int")


def restart_no_new_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second triggered refresh with no new input adds nothing and leaves the summary unchanged."""
    lake = new_lake(spark, "restart")
    first = refresh_once(spark, data_dir, lake)
    before = {spec.name: first.table(spec.name) for spec in TABLES}
    counts_before = {name: df.count() for name, df in before.items()}
    summary_before = before["fleet_daily_summary"].checkpoint()
    second = refresh_once(spark, data_dir, lake)
    rows = []
    for spec in TABLES:
        after = second.table(spec.name)
        if spec.streaming:
            added = after.count() - counts_before[spec.name]
        else:
            # Replaced, not appended: the rows must be identical.
            changed = after.exceptAll(summary_before).count() + summary_before.exceptAll(after).count()
            added = after.count() - counts_before[spec.name] + changed
        rows.append((spec.name, added))
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


def backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild clean and quarantine from the stored raw table after a rule fix."""
    lake = new_lake(spark, "backfill")
    refresh = refresh_once(spark, data_dir, lake)
    rebuild(refresh)
    return refresh.table("telemetry")


def rebuild(refresh: Refresh) -> None:
    """Replace clean and quarantine by running their queries over the whole raw table.

    Both get a new folder and a new checkpoint.  A query without a checkpoint
    reads all raw records in one micro-batch, before which nothing is late, and
    leaves behind the offsets and the keys it has seen.  Later refreshes
    therefore add only new records, and no retry of an old one.
    """
    tag = new_run_dir(refresh.spark, "rebuild").rsplit("/", 1)[-1]
    for name, run in (("telemetry", refresh.clean), ("telemetry_quarantine", refresh.quarantine)):
        refresh.lake.new_version(name, tag)
        run()


def drivers_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per driver, kept by merging the landed files one by one into a keyed table."""
    use_utc(spark)
    lines = dims.driver_lines(spark, data_dir)
    table = KeyedTable(spark, new_run_dir(spark, "drivers"), "driver_id", ("landed_at", "source_file", *dimensions.DRIVER_ATTRS))
    for file in lines.select("landed_at", "source_file").distinct().orderBy("landed_at", "source_file").collect():
        table.merge(lines.where((F.col("landed_at") == F.lit(file["landed_at"])) & (F.col("source_file") == file["source_file"])))
    return table.read(lines.schema).select(*dimensions.DRIVER_COLUMNS, F.col("landed_at").alias("updated_at"))


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files that a full refresh leaves, and report each table's rows and small files afterwards."""
    refresh = refresh_once(spark, data_dir, new_lake(spark, "compaction"))
    rows = []
    for spec in TABLES:
        maintenance.compact(refresh, spec.name)
        rows.append((spec.name, refresh.table(spec.name).count(), maintenance.small_files(refresh, spec.name)[0]))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, small_files bigint")


def driver_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the personal data of drivers without a current vehicle from the tables of a full refresh."""
    refresh = refresh_once(spark, data_dir, new_lake(spark, "erasure"))
    return maintenance.erase_drivers(refresh, dims.vehicle_current(spark, data_dir))


def fault_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a faulty copy of the clean readings, run capture and quality gate on it, and count where each fault ends.

    A message is traced by its reading: to the clean table by key, to the
    quarantine table by all its values.  What is in neither is ``lost``.
    """
    lake = new_lake(spark, "fault-drill")
    faulty = stored(replay.fault_injection(spark, data_dir), "faulty-readings")
    replay.publish_to_folder(replay.encoded_messages(faulty), lake.landing("topic"), "fault-drill")
    refresh = Refresh(lake, read_landed_records(spark, lake.landing("topic")))
    refresh.raw()
    refresh.clean()
    refresh.quarantine()

    sent = parse(refresh.table("telemetry_raw"), keep=("offset",))
    clean = refresh.table("telemetry").select(*layers.READING_KEY, F.lit("clean").alias("found"))
    rejected = refresh.table("telemetry_quarantine").select(*READING_FIELDS, "reject_reason").distinct().alias("r")
    same = [F.col(f"s.{name}").eqNullSafe(F.col(f"r.{name}")) for name in READING_FIELDS]
    traced = sent.join(clean, list(layers.READING_KEY), "left").alias("s").join(rejected, same, "left")
    outcome = traced.select(F.col("offset").alias("row_number"), F.coalesce("found", "reject_reason", F.lit("lost")).alias("outcome"))
    fault = F.coalesce("fault", F.lit("none")).alias("fault")
    return faulty.join(outcome, "row_number").groupBy(fault, "outcome").agg(F.count(F.lit(1)).alias("records"))


def stream_device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health windows as a separate stream over the clean table, each window emitted once it closes.

    The clean table is written in one batch, then read as a stream with its
    own 15-minute watermark and checkpoint; the final no-data micro-batch
    emits the windows the watermark has closed.
    """
    lake = new_lake(spark, "stream-health")
    clean = layers.telemetry(inputs.messages(spark, data_dir))
    clean.write.parquet(batch_folder(lake.path("telemetry"), 0))
    refresh = Refresh(lake, None)
    refresh.device_health()
    return refresh.table("device_health")


# Reference SQL (DuckDB, input tables registered as views under their names).

RAW_CAPTURE_SQL = """
SELECT decode(value) AS raw_payload, "timestamp" AT TIME ZONE 'UTC' AS event_hub_ts, "partition", "offset",
       CAST(NULL AS TIMESTAMP) AS ingested_at
FROM telemetry_messages
"""

FAULT_DRILL_SQL = f"""
SELECT coalesce(fault, 'none') AS fault,
       CASE fault WHEN 'null_device' THEN 'null_device_id' WHEN 'negative_speed' THEN 'speed_out_of_range'
                  WHEN 'sensor_max' THEN 'temp_out_of_range' WHEN 'bad_ts' THEN 'bad_timestamp'
                  WHEN 'null_temp' THEN 'lost' ELSE 'clean' END AS outcome,
       count(*) AS records
FROM ({replay.FAULT_INJECTION_SQL}) GROUP BY ALL
"""

STREAM_DEVICE_HEALTH_SQL = f"""
WITH health AS ({layers.DEVICE_HEALTH_SQL}),
latest AS (SELECT max(ts) AS t FROM ({layers.CLEAN_READINGS_SQL}))
SELECT health.* FROM health, latest
WHERE epoch_us(window_end) <= floor(epoch_us(latest.t) / 1000) * 1000 - 900000000
"""

FULL_REFRESH_SQL = f"""
SELECT 'telemetry_raw' AS table_name, 'bronze' AS layer, (SELECT count(*) FROM telemetry_messages) AS row_count, 'bronze' AS quality
UNION ALL SELECT 'telemetry', 'silver', (SELECT count(*) FROM ({layers.CLEAN_READINGS_SQL})), 'silver'
UNION ALL SELECT 'telemetry_quarantine', 'silver', (SELECT count(*) FROM ({layers.QUARANTINE_SQL})), 'silver'
UNION ALL SELECT 'vehicles', 'silver', (SELECT count(*) FROM vehicle_landing WHERE device_id IS NOT NULL), NULL
UNION ALL SELECT 'drivers', 'silver', (SELECT count(*) FROM driver_landing WHERE driver_id IS NOT NULL), NULL
UNION ALL SELECT 'device_health', 'gold', (SELECT count(*) FROM ({STREAM_DEVICE_HEALTH_SQL})), 'gold'
UNION ALL SELECT 'overheat_alerts', 'gold', (SELECT count(*) FROM ({layers.OVERHEAT_ALERTS_SQL})), 'gold'
UNION ALL SELECT 'fleet_daily_summary', 'gold', (SELECT count(*) FROM ({layers.FLEET_DAILY_SUMMARY_SQL})), 'gold'
"""
