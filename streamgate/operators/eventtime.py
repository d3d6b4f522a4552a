"""Event-time operators: first-wins deduplication and windowed device metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgate.functions.numeric import rounded_mean


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that comes first by ``order`` (batch form of deduplication).

    Implemented as a grouped ``min`` over a struct led by the order columns, so
    Spark aggregates partially on the map side before the shuffle: a key with
    very many copies (or the group of rows whose key is NULL) never lands in
    one task as a whole.  NULL key values form their own group.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


# Spark starts every watermark at the Unix epoch, so in the first micro-batch a
# reading stamped at or before 1970-01-01 (a device clock fault) would count as
# late.  Watermarks are therefore tracked on event time shifted forward by a
# whole number of days (a century: shifted times stay within the range pandas
# can hold); lateness and window boundaries are unchanged.
WATERMARK_SHIFT_DAYS = 36_525


#: Setting that must be false while a query with a sort inside its micro-batches starts.
SORTED_STREAMS = "spark.sql.streaming.unsupportedOperationCheck"


def shifted(ts: Column) -> Column:
    return ts + F.make_interval(days=F.lit(WATERMARK_SHIFT_DAYS))


def unshifted(ts: Column) -> Column:
    return ts - F.make_interval(days=F.lit(WATERMARK_SHIFT_DAYS))


def deduplicate_stream(df: DataFrame, keys: Sequence[str], time_col: str, delay: str, order: Sequence[str]) -> DataFrame:
    """Streaming deduplication with an event-time watermark bounding the state.

    Rows at or behind the watermark are dropped as late; the first row of a key
    wins: that of the earliest micro-batch, and within one the first by
    ``order``.  The key includes the event time, so state is evicted once the
    watermark passes it.

    Rows are dealt by key as the deduplication needs them and sorted inside
    each partition, so no further shuffle mixes them.  Spark refuses any sort
    of a stream by default, although one within the partitions of a micro-batch
    is well defined: start the query with ``SORTED_STREAMS`` set to false.
    """
    marked = df.withColumn("_event_time", shifted(F.col(time_col))).withWatermark("_event_time", delay)
    by = [*keys, "_event_time"]
    return marked.repartition(*by).sortWithinPartitions(*by, *order).dropDuplicates(by).drop("_event_time")


def window_health(
    readings: DataFrame,
    size: str = "10 minutes",
    slide: str | None = None,
    keys: Sequence[str] = ("device_id",),
    time_col: str = "ts",
) -> DataFrame:
    """Engine and speed health per event-time window and key.

    Windows are aligned to the Unix epoch and cover ``start <= ts < end``; a
    window with no reading gives no row.  Means are exact and rounded to one
    decimal half away from zero; maxima are rounded the same way.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        readings.groupBy(w.alias("window"), *keys)
        .agg(
            rounded_mean(F.col("engine_temp")).alias("avg_engine_temp"),
            F.round(F.max("engine_temp"), 1).alias("max_engine_temp"),
            rounded_mean(F.col("speed")).alias("avg_speed"),
            F.round(F.max("speed"), 1).alias("max_speed"),
            F.count(F.lit(1)).alias("reading_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            "avg_engine_temp",
            "max_engine_temp",
            "avg_speed",
            "max_speed",
            "reading_count",
        )
    )


def window_health_stream(
    readings: DataFrame, delay: str, size: str = "10 minutes", slide: str | None = None, time_col: str = "ts"
) -> DataFrame:
    """``window_health`` as a stream: each window is emitted once the watermark closes it."""
    marked = readings.withColumn(time_col, shifted(F.col(time_col))).withWatermark(time_col, delay)
    health = window_health(marked, size, slide, time_col=time_col)
    return health.withColumn("window_start", unshifted(F.col("window_start"))).withColumn(
        "window_end", unshifted(F.col("window_end"))
    )


def window_start(ts: Column, size_micros: int) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size_micros)) * F.lit(size_micros))


def behind_watermark(
    rows: DataFrame, delivery: str, time_col: str, delay_seconds: int, source: DataFrame | None = None
) -> DataFrame:
    """Mark rows that a streaming watermark would treat as late, delivery by delivery.

    Deliveries are ordered by ``delivery``.  Before delivery n the watermark is
    the latest ``time_col`` of ``source`` rows (default: ``rows``) in earlier
    deliveries, cut to milliseconds, minus ``delay_seconds``; a row at or
    before it is late.  Adds ``watermark`` (NULL before the first delivery)
    and ``late``.  Only one row per delivery is windowed, not the rows themselves.
    """
    source = rows if source is None else source
    latest = source.where(F.col(time_col).isNotNull()).groupBy(delivery).agg(
        F.max(F.floor(F.unix_micros(time_col) / 1000)).alias("_max_ms")
    )
    earlier = Window.orderBy(delivery).rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select(
        delivery,
        F.timestamp_micros((F.max("_max_ms").over(earlier) * 1000) - F.lit(delay_seconds * 1_000_000)).alias("watermark"),
    )
    # One row per delivery: joining it back is cheap whatever the data volume.
    marked = rows.join(F.broadcast(marks), delivery, "left")
    return marked.withColumn("late", F.coalesce(F.col(time_col) <= F.col("watermark"), F.lit(False)))
