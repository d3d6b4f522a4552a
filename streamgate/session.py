"""Session settings the jobs rely on, and the shared storage root for their tables."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Spark then removes a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Readings carry UTC instants and every calendar day, hour and minute in the
    reports is a UTC one, so the session zone must not follow the machine's.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold session settings for what starts within, then put the old ones back."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and landing files written by jobs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only when the session names none and runs on one
    machine (a local run or a test) is a fresh local folder created and
    registered as that setting; on a cluster that would lose data.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^,]*(,\s*\d+)?\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the whole cluster shares")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamgate-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path under the storage root that no earlier run has used (created by its first writer)."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to a new folder on the shared storage and read them back.

    Later steps then survive the loss of an executor without repeating the
    step, and can read it several times, each time only the columns they use.
    What the step shuffled is removed once its rows are written.
    """
    path = new_run_dir(df.sparkSession, name)
    with settings(df.sparkSession, FREE_SHUFFLES):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_of(spark: SparkSession, path: str) -> tuple:
    """The file system that holds a path, and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file on the shared storage, or None if there is none."""
    files, found = files_of(spark, path)
    if not files.exists(found):
        return None
    stream = files.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or replace a small text file on the shared storage."""
    files, found = files_of(spark, path)
    stream = files.create(found, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
