"""Tables with one row per key, kept by merging new rows in.

Keys are dealt to buckets.  A merge reads and writes only the buckets that its
rows belong to, and a small file names the current folder of each bucket, so
readers see a merge as a whole or not at all.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.session import read_text, write_text


class KeyedTable:
    """A table under ``path`` that keeps, for each key, the row that is greatest by ``order``.

    NULL is lower than any value.  Merging in any order, or the same rows again,
    gives the same table, so a delivery can be retried.  One merge runs at a
    time.  The number of buckets is fixed with the first merge; choose it so that one
    bucket fits into a task.  Replaced folders are left for the owner of the storage to delete.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str], buckets: int = 64):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, list(order)
        self.state = json.loads(read_text(spark, f"{self.path}/_buckets.json") or json.dumps({"buckets": buckets, "folders": {}}))

    def merge(self, rows: DataFrame) -> None:
        """Insert rows with new keys and replace those that ``rows`` has a greater one for."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.state["buckets"])).cast("int")
        touched = [str(row[0]) for row in rows.select(bucket).distinct().collect()]
        old = [self.state["folders"][b] for b in touched if b in self.state["folders"]]
        both = rows.unionByName(self.spark.read.schema(rows.schema).parquet(*old)) if old else rows
        rest = [c for c in rows.columns if c != self.key and c not in self.order]
        # The greatest row is found before the shuffle in part, so a key with many rows costs one row for each task.
        best = both.groupBy(self.key).agg(F.max(F.struct(*self.order, *rest)).alias("best")).select(self.key, "best.*").select(*rows.columns)
        folder = f"{self.path}/merge-{uuid.uuid4().hex[:12]}"
        best.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        self.state["folders"] |= {b: f"{folder}/bucket={b}" for b in touched}
        write_text(self.spark, f"{self.path}/_buckets.json", json.dumps(self.state))

    def read(self, schema) -> DataFrame:
        folders = list(self.state["folders"].values())
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
