"""Broker records in and out: raw capture, payload parsing and JSON encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgate.functions.payload import READING_FIELDS, typed_fields, wire_fields

RAW_COLUMNS = ("raw_payload", "event_hub_ts", "partition", "offset", "ingested_at")
ENVELOPE = ("timestamp", "partition", "offset")


def capture(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Raw layer: keep each record's payload text with its broker lineage.

    The payload bytes are decoded as UTF-8 text (an empty value stays the empty
    string), the broker time, partition and offset are kept, and ``ingested_at``
    stamps processing time.  The message key and topic are not kept.
    """
    clock = F.current_timestamp() if clock is None else clock
    return messages.select(
        F.col("value").cast("string").alias("raw_payload"),
        F.col("timestamp").alias("event_hub_ts"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        clock.alias("ingested_at"),
    )


def spread_for_decode(df: DataFrame) -> DataFrame:
    """Rebalance a batch input that arrives in fewer splits than the session has cores.

    JSON decoding is the CPU-heavy step; an input stored as one large row
    group would otherwise decode in a single task.  Inputs already split at
    least as widely as the cluster's parallelism (the normal case at scale)
    are left alone, so no shuffle is added there.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parse(raw: DataFrame, payload: str = "raw_payload", keep: Sequence[str] = ("ingested_at",)) -> DataFrame:
    """Typed readings from payload text: the seven declared fields, then ``keep``.

    Works on the raw table (``raw_payload``) and, with ``payload="value"``, on
    broker records directly.  Nothing is filtered and bad text never fails.
    """
    raw = spread_for_decode(raw.select(payload, *keep))
    text = F.col(payload).cast("string")
    wire = raw.select(wire_fields(text).alias("_wire"), text.alias("_text"), *keep)
    # Typed in a generator too, so that a filter on the fields does not type them a second time.
    typed = F.explode(F.array(F.struct(*typed_fields(F.col("_wire"), F.col("_text"))))).alias("_typed")
    return wire.select(typed, *keep).select("_typed.*", *keep)


def parse_records(messages: DataFrame, clock: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed readings with their record's envelope, straight from broker records.

    Same rows and values as capturing and then parsing, plus ``timestamp``,
    ``partition``, ``offset`` (the order that decides which copy is first),
    ``payload_bytes`` and any further record columns named in ``keep``.
    """
    clock = F.current_timestamp() if clock is None else clock
    with_clock = messages.withColumn("ingested_at", clock).withColumn(
        "payload_bytes", F.coalesce(F.octet_length("value"), F.lit(0))
    )
    return parse(with_clock, payload="value", keep=("ingested_at", *ENVELOPE, "payload_bytes", *keep))


def encode(readings: DataFrame, fields: Sequence[str] = READING_FIELDS) -> Column:
    """One JSON object per row with exactly ``fields``; NULLs are written as null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
