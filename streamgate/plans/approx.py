"""Approximate and sampled reports: mergeable sketches that keep memory bounded at any scale."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.functions.timefmt import seconds_between, utc_date
from streamgate.operators.messages import parse_records
from streamgate.plans import core
from streamgate.plans.reports import _clean_with_vehicle
from streamgate.sources import inputs

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
HEAVY_SHARE = 0.01
HEAVY_COUNTERS = 4000


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active devices per depot and day from HyperLogLog sketches (mergeable across days)."""
    rows = _clean_with_vehicle(spark, data_dir, ("depot",))
    sketches = rows.groupBy(utc_date(F.col("ts")).alias("date"), "depot").agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("device_id", HLL_LG_K).alias("_sketch")
    )
    return sketches.select("date", "depot", "readings", F.hll_sketch_estimate("_sketch").alias("approx_devices"))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delivery lag per broker day."""
    rows = parse_records(inputs.messages(spark, data_dir)).where(F.col("device_id").isNotNull() & F.col("ts").isNotNull())
    lag = seconds_between(F.col("timestamp"), F.col("ts"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    per_day = rows.groupBy(utc_date(F.col("timestamp")).alias("broker_date")).agg(
        F.count(F.lit(1)).alias("records"), q.alias("_q")
    )
    return per_day.select(
        "broker_date", "records", F.col("_q")[0].alias("p50_lag"), F.col("_q")[1].alias("p95_lag"), F.col("_q")[2].alias("p99_lag")
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily speed median and 95th percentile per depot."""
    rows = _clean_with_vehicle(spark, data_dir, ("depot",))
    q = F.percentile_approx("speed", [0.5, 0.95], QUANTILE_ACCURACY)
    per_group = rows.groupBy(utc_date(F.col("ts")).alias("date"), "depot").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return per_group.select("date", "depot", "readings", F.col("_q")[0].alias("p50_speed"), F.col("_q")[1].alias("p95_speed"))


def sampled_depot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings per depot estimated from a 10% sample of clean readings.

    Each row enters the sample by a seeded hash of its key, so the sample is the
    same on every rerun whatever the partitioning.
    """
    rows = _clean_with_vehicle(spark, data_dir, ("depot",))
    draw = F.abs(F.xxhash64(F.lit(SAMPLE_SEED), "device_id", "ts")) / F.lit(float(2**63))
    sampled = rows.where(draw < SAMPLE_FRACTION)
    scale = int(round(1 / SAMPLE_FRACTION))
    return sampled.groupBy(utc_date(F.col("ts")).alias("date"), "depot").agg(F.count(F.lit(1)).alias("sampled")).withColumn(
        "est_readings", F.col("sampled") * F.lit(scale)
    )


def _misra_gries(key: str, counters: int):
    """Per-partition heavy-hitter summary with at most ``counters`` entries (Misra-Gries)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            summary = summary.add(pdf[key].value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({key: summary.index.astype(str), "_count": summary.to_numpy(dtype="int64")})

    return run


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices with at least 1% of clean readings, from bounded-memory Misra-Gries summaries.

    Each partition keeps at most ``HEAVY_COUNTERS`` counters; summaries are
    summed per device (undercount at most N / (counters + 1) per level), and
    devices whose estimate reaches the share minus that bound are reported.
    """
    clean = core.clean_table(spark, data_dir).select("device_id")
    total = clean.agg(F.count(F.lit(1))).scalar()
    summaries = clean.mapInPandas(_misra_gries("device_id", HEAVY_COUNTERS), "device_id string, _count long")
    merged = summaries.groupBy("device_id").agg(F.sum("_count").alias("approx_readings"))
    slack = F.lit(2.0 / (HEAVY_COUNTERS + 1))
    return merged.where(F.col("approx_readings") >= (F.lit(HEAVY_SHARE) - slack) * total).select(
        "device_id", "approx_readings", (F.col("approx_readings") / total).alias("share")
    )
