"""The streaming refresh: raw, dimensions, clean and quarantine, then the reports.

Each streaming table is its own query with its own checkpoint.  A triggered
refresh runs them in dependency order with ``availableNow`` and stops when the
input is exhausted; a continuous one starts them all and lets them run.  The
daily summary is recomputed in batch and replaces its table.  The same
operators as the batch layers are used.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamgate.operators import dimensions, quality
from streamgate.operators.eventtime import SORTED_STREAMS, deduplicate_stream, window_health_stream
from streamgate.operators.messages import capture, parse
from streamgate.plans import layers
from streamgate.session import files_of, settings
from streamgate.streaming import landed
from streamgate.streaming.lakehouse import TABLES, Lakehouse
from streamgate.streaming.sinks import batch_folder, counted, late_rows, run_to_end, start, start_append, total_counts

DEDUP_DELAY = "10 minutes"
WINDOW_DELAY = "15 minutes"
#: Columns of the raw table that say which copy of a reading came first.
BROKER_ORDER = ("event_hub_ts", "partition", "offset")

RAW_SCHEMA = T.StructType(
    [
        T.StructField("raw_payload", T.StringType()),
        T.StructField("event_hub_ts", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
CLEAN_SCHEMA = T.StructType(
    [T.StructField("device_id", T.StringType()), T.StructField("ts", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in ("speed", "engine_temp", "fuel_pct", "latitude", "longitude")]
    + [T.StructField("ingested_at", T.TimestampType())]
)
QUARANTINE_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("reject_reason", T.StringType())])
VEHICLE_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in ("year", "max_safe_temp") else T.StringType()) for c in dimensions.VEHICLE_COLUMNS]
)
DRIVER_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "hired_date" else T.StringType()) for c in dimensions.DRIVER_COLUMNS]
)
HEALTH_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()), T.StructField("device_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("avg_engine_temp", "max_engine_temp", "avg_speed", "max_speed")]
    + [T.StructField("reading_count", T.LongType())]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField(c, {"ts": T.TimestampType(), "max_safe_temp": T.IntegerType()}.get(
            c, T.DoubleType() if c in ("engine_temp", "speed", "latitude", "longitude") else T.StringType()))
        for c in layers.ALERT_COLUMNS
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("depot", T.StringType()), T.StructField("readings", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("avg_speed", "avg_engine_temp", "avg_fuel_pct")]
)
SCHEMAS = {
    "telemetry_raw": RAW_SCHEMA,
    "telemetry": CLEAN_SCHEMA,
    "telemetry_quarantine": QUARANTINE_SCHEMA,
    "vehicles": VEHICLE_SCHEMA,
    "drivers": DRIVER_SCHEMA,
    "device_health": HEALTH_SCHEMA,
    "overheat_alerts": ALERT_SCHEMA,
    "fleet_daily_summary": SUMMARY_SCHEMA,
}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
KEPT_PROGRESS = "spark.sql.streaming.numRecentProgressUpdates"


@dataclass
class RefreshOptions:
    """How a refresh runs.

    ``rocksdb_state`` keeps dedup and window state in RocksDB instead of the
    JVM heap, for key counts that do not fit in memory; like the shuffle
    partition count, it is fixed when a checkpoint is first created.
    ``interval`` is how often a continuous refresh looks for new input.
    """

    gate_first: bool = False
    include_unknown: bool = False
    rocksdb_state: bool = False
    interval: str = "1 minute"


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def clean_stream(raw: DataFrame, gate_first: bool = False) -> DataFrame:
    """Parsed raw rows, deduplicated within a 10-minute watermark; the writer applies the drop rule to them."""
    parsed = parse(raw, keep=("ingested_at", *BROKER_ORDER))
    return deduplicate_stream(quality.keep_valid(parsed) if gate_first else parsed, layers.READING_KEY, "ts", DEDUP_DELAY, BROKER_ORDER)


def reading_counts() -> dict[str, Column]:
    """Pass and fail counts of the reading rules over deduplicated rows; the warn rule counts valid rows only."""
    valid, located = F.coalesce(quality.valid_reading(), F.lit(False)), quality.plausible_location()
    return {
        "valid_record_passed": F.count_if(valid),
        "valid_record_failed": F.count_if(~valid),
        "plausible_location_passed": F.count_if(valid & located),
        "plausible_location_failed": F.count_if(valid & ~located),
    }


def quarantine_stream(raw: DataFrame, include_unknown: bool = False) -> DataFrame:
    return quality.quarantine(parse(raw), include_unknown)


def health_stream(clean: DataFrame) -> DataFrame:
    """Ten-minute windows per device, emitted once the 15-minute watermark closes them."""
    return window_health_stream(clean, WINDOW_DELAY, "10 minutes")


#: Rules by the table whose stream counts them.
RULES = {
    "telemetry": (("valid_record", "drop"), ("plausible_location", "warn")),
    "vehicles": (("has_device_id", "drop"),),
    "drivers": (("has_driver_id", "drop"),),
}


class Refresh:
    """Triggered or continuous refresh of the eight tables in one lakehouse."""

    def __init__(self, lake: Lakehouse, topic: DataFrame, options: RefreshOptions | None = None):
        self.lake = lake
        self.spark = lake.spark
        self.topic = topic
        self.options = options or RefreshOptions()

    def _start(self, name: str, stream: DataFrame, continuous: bool, sorted_batches: bool = False, **outputs) -> StreamingQuery:
        """Start the query of one table (``outputs``: see ``write_batches``).  Settings hold for it from its start on and are then put back."""
        held = {SORTED_STREAMS: str(not sorted_batches).lower(), KEPT_PROGRESS: "100000"}
        if self.options.rocksdb_state:
            held[STATE_PROVIDER] = ROCKSDB_PROVIDER
        with settings(self.spark, held):
            return start_append(
                stream, self.lake.path(name), self.lake.checkpoint(name), f"{name}_{uuid.uuid4().hex[:8]}", available_now=not continuous,
                processing_time=self.options.interval, counts_path=self.lake.metrics(name), **outputs,
            )

    def _run(self, name: str, query: StreamingQuery) -> list[dict]:
        progress = run_to_end(query)
        self.lake.publish(name, SCHEMAS[name])
        return progress

    def start_raw(self, continuous: bool = False) -> StreamingQuery:
        return self._start("telemetry_raw", capture(self.topic), continuous)

    def start_dimension(self, name: str, continuous: bool = False) -> StreamingQuery:
        """Read the CSV files that land, by the column types stored once for all of them (see :mod:`streamgate.streaming.landed`)."""
        types, key = landed.column_types(self.lake, name), landed.KEYS[name]
        counts = {f"has_{key}_passed": F.count_if(F.col(key).isNotNull()), f"has_{key}_failed": F.count_if(F.col(key).isNull())}

        def typed(lines: DataFrame) -> DataFrame:
            return dimensions.typed(known(lines), key, types)

        def known(lines: DataFrame) -> DataFrame:
            return landed.without_erased(self.lake, lines, drop=name == "drivers")

        beside = {landed.misfit_path(self.lake, name): lambda lines: dimensions.misfits(known(lines), key, types)}
        return self._start(name, landed.line_stream(self.lake, name, types), continuous, transform=typed, counts=counts, beside=beside)

    def _start_clean(self, raw: DataFrame, continuous: bool) -> StreamingQuery:
        def gate(rows: DataFrame) -> DataFrame:
            return quality.keep_valid(rows).select(*layers.CLEAN_COLUMNS)

        return self._start("telemetry", clean_stream(raw, self.options.gate_first), continuous, sorted_batches=True, transform=gate, counts=reading_counts())

    def start_clean(self, continuous: bool = False) -> StreamingQuery:
        return self._start_clean(self.lake.read_stream("telemetry_raw", RAW_SCHEMA), continuous)

    def start_quarantine(self, continuous: bool = False) -> StreamingQuery:
        raw = self.lake.read_stream("telemetry_raw", RAW_SCHEMA)
        return self._start("telemetry_quarantine", quarantine_stream(raw, self.options.include_unknown), continuous)

    def start_health(self, continuous: bool = False) -> StreamingQuery:
        return self._start("device_health", health_stream(self.lake.read_stream("telemetry", CLEAN_SCHEMA)), continuous)

    def start_alerts(self, continuous: bool = False) -> StreamingQuery:
        """Readings against the dimensions, which are read again in every micro-batch."""

        def alerts(readings: DataFrame) -> DataFrame:
            return layers.overheat_alerts(readings, self.table("vehicles"), self.table("drivers"))

        return self._start("overheat_alerts", self.lake.read_stream("telemetry", CLEAN_SCHEMA), continuous, transform=alerts)

    def start_summary(self) -> StreamingQuery:
        """Replace the daily summary whenever readings or vehicles are added."""
        changes = [self.lake.read_stream(name, SCHEMAS[name]).select("device_id") for name in ("telemetry", "vehicles")]

        def replace(added: DataFrame, batch_id: int) -> None:
            self.daily_summary()

        writer = changes[0].unionByName(changes[1]).writeStream.foreachBatch(replace)
        checkpoint = f"{self.lake.root}/_checkpoints/fleet_daily_summary/changes"
        return start(writer, checkpoint, f"fleet_daily_summary_{uuid.uuid4().hex[:8]}", False, self.options.interval)

    def raw(self) -> list[dict]:
        return self._run("telemetry_raw", self.start_raw())

    def dimension(self, name: str) -> list[dict]:
        return self._run(name, self.start_dimension(name))

    def clean(self) -> list[dict]:
        return self._counted_clean(self.start_clean())

    def _counted_clean(self, query: StreamingQuery) -> list[dict]:
        """Run the clean query and store how many rows each micro-batch dropped as late, beside its other counts."""
        progress = self._run("telemetry", query)
        late = [(batch_id, "valid_record_late", rows) for batch_id, rows in late_rows(progress).items() if rows]
        if late:
            counts = self.spark.createDataFrame(late, "batch_id long, name string, value long")
            counts.coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{self.lake.metrics('telemetry')}/late", late[0][0]))
        return progress

    def clean_from_topic(self) -> int:
        """Clean table fed straight from the topic (parse, watermark, dedup, gate) in one query.

        The trailing no-data micro-batch matters: it records the watermark the
        data batch reached, which the next refresh then starts from.  Returns
        how many rows the watermark dropped as late.
        """
        return sum(late_rows(self._counted_clean(self._start_clean(capture(self.topic), False))).values())

    def quarantine(self) -> list[dict]:
        return self._run("telemetry_quarantine", self.start_quarantine())

    def device_health(self) -> list[dict]:
        return self._run("device_health", self.start_health())

    def overheat_alerts(self) -> list[dict]:
        return self._run("overheat_alerts", self.start_alerts())

    def daily_summary(self) -> None:
        """Replace the summary with a full recompute over all clean readings and vehicles.

        Each recompute lands in a new folder and the catalog entry is moved to
        it, so readers never see a half-written table.
        """
        summary = layers.fleet_daily_summary(self.table("telemetry"), self.table("vehicles"))
        self.lake.replace("fleet_daily_summary", summary, SCHEMAS["fleet_daily_summary"])

    def table(self, name: str) -> DataFrame:
        return self.lake.read(name, SCHEMAS[name]) if self.lake.exists(name) else _empty(self.spark, name)

    def run(self) -> None:
        """All tables in dependency order."""
        self.raw()
        self.dimension("vehicles")
        self.dimension("drivers")
        self.clean()
        self.quarantine()
        self.device_health()
        self.overheat_alerts()
        self.daily_summary()

    def start_all(self) -> ContinuousRefresh:
        """Start all eight tables at once; each goes on as its input arrives, until the result is stopped."""
        for path in (self.lake.landing("vehicles"), self.lake.landing("drivers"), *(self.lake.path(spec.name) for spec in TABLES if spec.streaming)):
            files, folder = files_of(self.spark, path)
            files.mkdirs(folder)
        for spec in TABLES:
            if spec.streaming:
                self.lake.publish(spec.name, SCHEMAS[spec.name])
        steps = [
            self.start_raw, lambda c: self.start_dimension("vehicles", c), lambda c: self.start_dimension("drivers", c),
            self.start_clean, self.start_quarantine, self.start_health, self.start_alerts, lambda c: self.start_summary(),
        ]
        queries: list[StreamingQuery] = []
        try:
            for step in steps:
                queries.append(step(True))
        except Exception:
            for query in queries:
                query.stop()
            raise
        return ContinuousRefresh(queries)

    def rule_counts(self) -> DataFrame:
        """Stored counts of all rules: ``table_name, batch_id, name, value``, whatever refresh took them."""
        found = None
        for name in RULES:
            path = self.lake.metrics(name)
            files, folder = files_of(self.spark, path)
            if files.exists(folder):
                counts = counted(self.spark, path).select(F.lit(name).alias("table_name"), "*")
                found = counts if found is None else found.unionByName(counts)
        return self.spark.createDataFrame([], "table_name string, batch_id long, name string, value long") if found is None else found

    def rule_history(self) -> DataFrame:
        """Pass, fail and late counts of each rule for every micro-batch that its table has had."""
        rules = [(f"{rule}_{what}", rule, action, what) for named in RULES.values() for rule, action in named for what in ("passed", "failed", "late")]
        named = self.rule_counts().join(F.broadcast(self.spark.createDataFrame(rules, "name string, rule_name string, action string, what string")), "name")
        totals = [F.coalesce(F.sum(F.when(F.col("what") == what, F.col("value"))), F.lit(0)).alias(what) for what in ("passed", "failed", "late")]
        return named.groupBy("table_name", "batch_id", "rule_name", "action").agg(*totals)

    def rule_report(self) -> DataFrame:
        """Pass and fail counts per named rule over all refreshes of the current tables."""
        totals = total_counts(self.rule_counts())
        rows = [(rule, table, action, totals.get(f"{rule}_passed", 0), totals.get(f"{rule}_failed", 0)) for table, rules in RULES.items() for rule, action in rules]
        return self.spark.createDataFrame(rows, "rule_name string, table_name string, action string, passed bigint, failed bigint")

    def report(self) -> DataFrame:
        """One row per table: name, layer, row count and quality property."""
        rows = []
        for spec in TABLES:
            rows.append((spec.name, spec.layer, self.table(spec.name).count(), spec.quality))
        return self.spark.createDataFrame(rows, "table_name string, layer string, row_count bigint, quality string")


@dataclass
class ContinuousRefresh:
    """The running queries of a continuous refresh, in dependency order."""

    queries: list[StreamingQuery]

    def catch_up(self) -> None:
        """Wait until everything that has arrived is in all tables."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Finish what has arrived, then stop.  A later refresh, triggered or continuous, goes on from there."""
        try:
            self.catch_up()
        finally:
            for query in self.queries:
                query.stop()
