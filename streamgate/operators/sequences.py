"""Ordered per-key operators that stay balanced when one key holds much of the data.

A window partitioned by key alone sends every row of a key to one task; a
single gateway device or broker partition can hold a third of all rows.  These
operators split each key into buckets of its ordering column (time buckets for
readings, offset ranges for broker partitions), work inside ``(key, bucket)``
and stitch buckets together through one small summary row per bucket.  The
largest task is then bounded by the bucket width, not by the key's volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def time_bucket(ts: str, width_micros: int = HOUR_MICROS) -> Column:
    """Epoch-aligned time bucket number of a timestamp column."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(width_micros))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each of ``cols``: the preceding row's values within the key.

    ``order`` must be unique within a key.  The first row of a key gets NULLs.
    Rows are shuffled once on ``(keys, bucket)``; the last row of each bucket
    is carried to the key's next non-empty bucket through a per-bucket summary.
    """
    keys = list(keys)
    carried = [order, *[c for c in cols if c != order]]
    b = df.withColumn("_bucket", bucket)
    # One value at a time, not a struct, for which Spark would sort all rows.
    last = b.groupBy(*keys, "_bucket").agg(*[F.max_by(c, order).alias(f"_carry_{c}") for c in carried])
    next_bucket = F.lead("_bucket").over(Window.partitionBy(*keys).orderBy("_bucket"))
    carry = last.withColumn("_next", next_bucket).where(F.col("_next").isNotNull()).select(
        *keys, F.col("_next").alias("_bucket"), *[f"_carry_{c}" for c in carried]
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    joined = b.join(carry, [*keys, "_bucket"], "left")
    first_in_bucket = F.row_number().over(w) == 1
    out = joined.select(
        *[F.col(c) for c in b.columns],
        *[
            F.when(first_in_bucket, F.col(f"_carry_{c}")).otherwise(F.lag(c).over(w)).alias(f"{prefix}{c}")
            for c in carried
        ],
    )
    return out.drop("_bucket")


def run_start(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    is_start: Column,
    bucket: Column,
    name: str = "run_start",
) -> DataFrame:
    """Add ``name``: the latest ``order`` value at or before each row whose ``is_start`` holds.

    This numbers gaps-and-islands runs (trips, episodes) by their first row.
    Rows before the key's first start get NULL.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket).withColumn("_start_at", F.when(is_start, F.col(order)))
    summary = b.groupBy(*keys, "_bucket").agg(F.max("_start_at").alias("_bucket_last_start"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_bucket", F.max("_bucket_last_start").over(before).alias("_carried_start"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(carry, [*keys, "_bucket"], "left").withColumn(
        name, F.coalesce(F.max("_start_at").over(w), F.col("_carried_start"))
    )
    return out.drop("_bucket", "_start_at", "_carried_start")


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    gap_micros: int,
    bucket: Column,
    name: str = "session_start",
) -> DataFrame:
    """Add ``name``: the start of each row's session, a new session beginning after a gap above ``gap_micros``.

    One pass: rows are shuffled once on ``(keys, bucket)``; inside a bucket
    the gap to the previous row comes from a window, and each bucket's first
    row is judged against the previous non-empty bucket's last row through a
    summary row per bucket, which also carries the latest session start into
    later buckets.  ``order`` is a timestamp column, unique within a key.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket).withColumn("_us", F.unix_micros(F.col(order)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_us")
    b = b.withColumn("_gap", F.col("_us") - F.lag("_us").over(inside))
    summary = b.groupBy(*keys, "_bucket").agg(
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.max(F.when(F.col("_gap") > gap_micros, F.col("_us"))).alias("_inner_start"),
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(across)
    summary = summary.withColumn("_first_starts", prev_last.isNull() | (F.col("_first") - prev_last > gap_micros))
    bucket_start = F.coalesce(F.col("_inner_start"), F.when(F.col("_first_starts"), F.col("_first")))
    summary = summary.withColumn("_bucket_start", bucket_start).select(
        *keys,
        "_bucket",
        "_first_starts",
        F.max("_bucket_start").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
    )
    joined = b.join(summary, [*keys, "_bucket"])
    is_start = F.when(F.col("_gap").isNull(), F.col("_first_starts")).otherwise(F.col("_gap") > gap_micros)
    latest = F.max(F.when(is_start, F.col("_us"))).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return joined.withColumn(name, F.timestamp_micros(F.coalesce(latest, F.col("_carried")))).drop(
        "_bucket", "_us", "_gap", "_first_starts", "_carried"
    )
