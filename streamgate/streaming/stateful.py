"""Per-device state carried across micro-batches with ``applyInPandasWithState``.

Two stateful operators over a stream of clean readings that arrives in time
order per device: debounced overheat alerts and an exponentially weighted
temperature.  State holds one small row per device (last breach flag, last
smoothed value, last time) and expires by event-time timeout once the
watermark passes a device's last reading plus ``idle``.  Each call handles
one device's rows of one micro-batch, sorted by time, so its size is bounded
by the batch, not by the device's history.  Expiry is the only departure from
the batch results: a device idle longer than ``IDLE_MS`` starts afresh.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamgate.operators.eventtime import shifted
from streamgate.session import settings
from streamgate.streaming.sinks import start_append

# A device silent this long (in event time) loses its state; the next reading
# then starts afresh.  Long enough that ordinary gaps never reset anything.
IDLE_MS = 30 * 86_400_000

ALERT_SCHEMA = "ts timestamp, device_id string, engine_temp double, max_safe_temp int"
ALERT_STATE = "breaching boolean, last_us long"
EWMA_SCHEMA = "device_id string, ts timestamp, engine_temp double, ewma double"
EWMA_STATE = "ewma double, last_us long"


def _first_breaches(idle_ms: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches)).sort_values("ts")
        breaching = bool(state.get[0]) if state.exists else False
        emitted = []
        for row in pdf.itertuples(index=False):
            now = row.engine_temp is not None and row.max_safe_temp is not None and row.engine_temp > row.max_safe_temp
            if now and not breaching:
                emitted.append((row.ts, key[0], row.engine_temp, row.max_safe_temp))
            breaching = bool(now)
        # Expire on the watermark column's time (helpers stay inside the closure
        # so that executors need nothing but pandas to run it).
        last_us = int(pd.Timestamp(pdf["_event_time"].max()).value // 1000)
        state.update((breaching, last_us))
        state.setTimeoutTimestamp(last_us // 1000 + idle_ms)
        yield pd.DataFrame(emitted, columns=["ts", "device_id", "engine_temp", "max_safe_temp"])

    return run


def _smoothed(alpha: float, idle_ms: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches)).sort_values("ts")
        level = float(state.get[0]) if state.exists else None
        out = []
        for t, x in zip(pdf["ts"], pdf["engine_temp"]):
            level = float(x) if level is None else alpha * float(x) + (1 - alpha) * level
            out.append((key[0], t, float(x), level))
        last_us = int(pd.Timestamp(pdf["_event_time"].max()).value // 1000)
        state.update((level, last_us))
        state.setTimeoutTimestamp(last_us // 1000 + idle_ms)
        yield pd.DataFrame(out, columns=["device_id", "ts", "engine_temp", "ewma"])

    return run


def debounced_alerts(readings: DataFrame, delay: str = "10 minutes", idle_ms: int = IDLE_MS) -> DataFrame:
    """Alert once when a device starts breaching its limit; stay quiet until it stops.

    ``readings`` carries ``device_id, ts, engine_temp, max_safe_temp``.
    """
    return (
        _watermarked(readings, delay)
        .groupBy("device_id")
        .applyInPandasWithState(_first_breaches(idle_ms), ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )


def smoothed_temperature(readings: DataFrame, alpha: float = 0.2, delay: str = "10 minutes", idle_ms: int = IDLE_MS) -> DataFrame:
    """Exponentially weighted engine temperature per device, carried as state between batches."""
    return (
        _watermarked(readings, delay)
        .groupBy("device_id")
        .applyInPandasWithState(_smoothed(alpha, idle_ms), EWMA_SCHEMA, EWMA_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )


def start_stateful(results: DataFrame, table_path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Start a triggered query of one of the operators above, appending its results to a table.

    Every micro-batch opens, passes through Python and commits each partition of
    the state, even those without rows.  There are therefore at most two for
    each core; the number is fixed when the checkpoint is first created.
    """
    spark = results.sparkSession
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        return start_append(results, table_path, checkpoint, name)


def _watermarked(readings: DataFrame, delay: str) -> DataFrame:
    # Watermark on shifted event time, so readings stamped at the epoch are not late in the first batch.
    return readings.withColumn("_event_time", shifted(F.col("ts"))).withWatermark("_event_time", delay)
