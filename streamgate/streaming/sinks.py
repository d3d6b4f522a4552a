"""Streaming writes with exactly-once batch folders, and triggered runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamgate.session import files_of


def batch_folder(table_path: str, batch_id: int) -> str:
    return f"{table_path}/batch-{batch_id:09d}"


def write_batches(
    table_path: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    counts: dict[str, Column] | None = None,
    counts_path: str | None = None,
    beside: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
):
    """``foreachBatch`` writer: each micro-batch gets a folder of its own, which appears once it is complete.

    A batch that is retried after that is already there and is not written
    again, so streams that read the table see each row once, and all rows of a
    batch together.

    ``counts`` are aggregates over the rows of the micro-batch before
    ``transform``, taken in the same pass as the write.  They are stored under
    ``counts_path`` by batch id as well: a retried batch replaces its counts,
    and no later batch makes them disappear.  ``beside`` names further tables
    that get rows of the same micro-batch, and what makes those rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        files, target = files_of(batch.sparkSession, batch_folder(table_path, batch_id))
        if files.exists(target):
            return
        unfinished = batch_folder(f"{table_path}/_unfinished", batch_id)
        seen = Observation() if counts else None
        rows = batch.observe(seen, *(count.alias(name) for name, count in counts.items())) if seen else batch
        (transform(rows) if transform else rows).write.mode("overwrite").parquet(unfinished)
        if seen:
            found = [(batch_id, name, int(value or 0)) for name, value in seen.get.items()]
            stored = batch.sparkSession.createDataFrame(found, "batch_id long, name string, value long")
            stored.coalesce(1).write.mode("overwrite").parquet(batch_folder(counts_path, batch_id))
        for path, rows_for in (beside or {}).items():
            rows_for(batch).write.mode("overwrite").parquet(batch_folder(path, batch_id))
        if not files.rename(files_of(batch.sparkSession, unfinished)[1], target):
            raise OSError(f"could not move {unfinished} to {target}")

    return write


def start(writer, checkpoint: str, name: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream writer under a name of its own.

    ``available_now`` processes everything available and stops (a triggered
    refresh); otherwise ``processing_time`` keeps the query running.
    """
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")).start()


def start_append(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    name: str,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    counts: dict[str, Column] | None = None,
    counts_path: str | None = None,
    beside: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> StreamingQuery:
    """Start appending ``stream`` to a table folder (see :func:`write_batches` and :func:`start`)."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batches(table_path, transform, counts, counts_path, beside))
    return start(writer, checkpoint, name, available_now, processing_time)


def run_to_end(query: StreamingQuery) -> list[dict]:
    """Wait for a triggered query to finish and return the progress of its micro-batches."""
    query.awaitTermination()
    return [p for p in query.recentProgress]


def late_rows(progress: list[dict]) -> dict[int, int]:
    """Rows that the watermark dropped as late, by batch id."""
    return {p["batchId"]: sum(op["numRowsDroppedByWatermark"] for op in p["stateOperators"]) for p in progress}


def counted(spark, counts_path: str) -> DataFrame:
    """All stored counts of a stream: ``batch_id, name, value``."""
    return spark.read.schema("batch_id long, name string, value long").option("recursiveFileLookup", "true").parquet(counts_path)


def total_counts(counts: DataFrame) -> dict[str, int]:
    return {row["name"]: row["value"] for row in counts.groupBy("name").agg(F.sum("value").alias("value")).collect()}
