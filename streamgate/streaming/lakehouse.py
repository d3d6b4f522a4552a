"""Table storage for the refresh: one folder per table and layer, one checkpoint per stream.

Streaming tables are written by ``foreachBatch`` into one sub-folder per
micro-batch id (``batch-000042``), overwritten if a batch is retried, so each
batch lands exactly once.  Streams that read a table see its batch folders only;
batch readers and the catalog see everything in the table's current folder.
Which folder that is stands in a small file beside the tables, so that any later
job continues where the last one stopped.

Tables are published in the session catalog as external Parquet tables in the
``bronze``, ``silver`` and ``gold`` namespaces with a comment and, except for the
dimensions, a ``quality`` property.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamgate.session import files_of, read_text, write_text


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    comment: str
    quality: str | None
    streaming: bool = True


TABLES = (
    TableSpec("telemetry_raw", "bronze", "Every broker record of the readings topic with its lineage.", "bronze"),
    TableSpec("telemetry", "silver", "Typed, deduplicated and valid vehicle readings, one per device and time.", "silver"),
    TableSpec("telemetry_quarantine", "silver", "Rejected readings with the first failing rule as reject_reason.", "silver"),
    TableSpec("vehicles", "silver", "Vehicle dimension as landed; repeated device ids are kept.", None),
    TableSpec("drivers", "silver", "Driver dimension as landed; repeated driver ids are kept.", None),
    TableSpec("device_health", "gold", "Engine and speed figures per device in closed ten-minute windows.", "gold"),
    TableSpec("overheat_alerts", "gold", "Readings above their vehicle's safe engine temperature, with vehicle and driver.", "gold"),
    TableSpec("fleet_daily_summary", "gold", "Daily readings and mean speed, temperature and fuel per depot.", "gold", streaming=False),
)
SPECS = {t.name: t for t in TABLES}


class Lakehouse:
    """Paths, readers and catalog entries of the eight tables under one root folder.

    ``versions`` names a table's current folder and ``checkpoints`` the one of
    its stream, ``v0`` for both at first.  ``feeds`` lists the folders whose
    batches its readers' streams take; it grows when a table moves on without
    its rows being new.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        state = json.loads(read_text(spark, self._state_file()) or "{}")
        self.versions: dict[str, str] = state.get("versions", {})
        self.checkpoints: dict[str, str] = state.get("checkpoints", {})
        self.feeds: dict[str, list[str]] = state.get("feeds", {})

    def _state_file(self) -> str:
        return f"{self.root}/_tables.json"

    def _save(self) -> None:
        state = {"versions": self.versions, "checkpoints": self.checkpoints, "feeds": self.feeds}
        write_text(self.spark, self._state_file(), json.dumps(state, indent=1, sort_keys=True))

    def path(self, name: str) -> str:
        return f"{self.root}/{SPECS[name].layer}/{name}/{self.versions.get(name, 'v0')}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}/{self.checkpoints.get(name, 'v0')}"

    def landing(self, dataset: str) -> str:
        return f"{self.root}/landing/{dataset}"

    def metrics(self, name: str) -> str:
        """Where the counts of a table's rules lie, one folder per micro-batch."""
        return f"{self.root}/_rule_counts/{name}/{self.checkpoints.get(name, 'v0')}"

    def new_version(self, name: str, version: str) -> None:
        """Point ``name`` at a fresh folder and checkpoint, leaving the old ones untouched.

        Streams that read the table take the batches of the new folder.
        """
        self.versions[name] = self.checkpoints[name] = version
        self.feeds[name] = [version]
        self._save()

    def move_rows(self, name: str, version: str) -> None:
        """Point ``name`` at a folder that already holds its rows, written anew.

        Its own stream goes on from its checkpoint and adds batches there.  Streams that read the table
        take batches of the old and the new folder, so they miss none and read
        no row again, as rewritten rows do not lie in batch folders.
        """
        if SPECS[name].streaming:
            self.feeds[name] = [*self.feeds.get(name, ["v0"]), version]
        self.versions[name] = version
        self._save()

    def replace(self, name: str, rows: DataFrame, schema: T.StructType, check: Callable[[DataFrame], bool] | None = None) -> None:
        """Write a table's rows to a new folder and move its readers and catalog entry there once it is complete and passes the check."""
        version = f"r{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{SPECS[name].layer}/{name}/{version}"
        rows.write.mode("errorifexists").parquet(path)
        if check and not check(self.spark.read.schema(schema).parquet(path)):
            raise ValueError(f"the rows of {name} changed while they were written again; the table stays as it was")
        self.move_rows(name, version)
        self.publish(name, schema)

    def exists(self, name: str) -> bool:
        """Whether the table's folder has been written."""
        files, path = files_of(self.spark, self.path(name))
        return bool(files.exists(path))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_stream(self, name: str, schema: T.StructType) -> DataFrame:
        """The table's micro-batches as a stream; the table need not exist yet."""
        folders = self.feeds.get(name, ["v0"])
        base = f"{self.root}/{SPECS[name].layer}/{name}"
        batches = f"{base}/{{{','.join(folders)}}}/batch-*"
        return self.spark.readStream.option("recursiveFileLookup", "true").schema(schema).parquet(batches)

    def publish(self, name: str, schema: T.StructType) -> None:
        """Create the namespace if absent and (re)register the table over its current folder."""
        spec = SPECS[name]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        props = f"'quality' = '{spec.quality}', " if spec.quality else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {spec.layer}")
        self.spark.sql(f"DROP TABLE IF EXISTS {spec.layer}.{name}")
        comment = spec.comment.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {spec.layer}.{name} ({columns}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{self.path(name)}' "
            f"COMMENT '{comment}' TBLPROPERTIES ({props}'layer' = '{spec.layer}')"
        )
