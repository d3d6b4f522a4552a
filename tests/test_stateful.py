"""Stateful streams over time-ordered deliveries equal their batch counterparts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamgate.operators.sequences import time_bucket, with_previous
from streamgate.operators.smoothing import ewma
from streamgate.plans import layers
from streamgate.session import settings
from streamgate.sources import inputs
from streamgate.streaming.stateful import debounced_alerts, smoothed_temperature, start_stateful

SCHEMA = "device_id string, ts timestamp, engine_temp double, max_safe_temp int"


def _run(spark, readings, build, days):
    root = tempfile.mkdtemp(prefix="stateful-")
    results = []
    for i, day in enumerate(days):
        readings.where(F.to_date("ts") == F.lit(day)).write.parquet(f"{root}/in/{i:03d}")
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/in")
        q = (
            build(stream).writeStream.option("checkpointLocation", f"{root}/cp")
            .foreachBatch(lambda b, bid: b.write.mode("overwrite").parquet(f"{root}/out/{bid:06d}"))
            .trigger(availableNow=True).start()
        )
        q.awaitTermination()
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/out")


def _readings(spark, small_dir):
    clean = layers.telemetry(inputs.messages(spark, small_dir)).where(F.year("ts") == 2025)
    limits = layers.vehicles(inputs.vehicle_landing(spark, small_dir)).groupBy("device_id").agg(F.max("max_safe_temp").alias("max_safe_temp"))
    return clean.join(limits, "device_id").select("device_id", "ts", "engine_temp", "max_safe_temp")


def test_debounced_alert_stream_equals_batch(spark, small_dir):
    readings = _readings(spark, small_dir)
    days = sorted(r[0] for r in readings.select(F.to_date("ts")).distinct().collect())
    streamed = _run(spark, readings, debounced_alerts, days)
    flagged = readings.withColumn("breach", F.col("engine_temp") > F.col("max_safe_temp"))
    paired = with_previous(flagged, ("device_id",), "ts", ("breach",), time_bucket("ts"))
    batch = paired.where(F.col("breach") & (F.col("prev_ts").isNull() | ~F.col("prev_breach"))).select(
        "ts", "device_id", "engine_temp", "max_safe_temp"
    )
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_smoothed_temperature_stream_equals_batch(spark, small_dir):
    readings = _readings(spark, small_dir)
    days = sorted(r[0] for r in readings.select(F.to_date("ts")).distinct().collect())
    streamed = _run(spark, readings, smoothed_temperature, days)
    batch = ewma(readings, "device_id", "ts", "engine_temp", 0.2, time_bucket("ts"))
    joined = streamed.alias("s").join(batch.alias("b"), ["device_id", "ts"])
    assert joined.count() == batch.count() == streamed.count()
    assert joined.where(F.abs(F.col("s.ewma") - F.col("b.ewma")) > 1e-9).count() == 0


@pytest.mark.parametrize("build", [debounced_alerts, smoothed_temperature])
def test_state_has_at_most_two_partitions_for_each_core(spark, build):
    root = tempfile.mkdtemp(prefix="stateful-")
    spark.sql("SELECT 'a' AS device_id, timestamp'2025-03-03 10:00:00' AS ts, 120.0D AS engine_temp, 100 AS max_safe_temp").write.parquet(f"{root}/in")
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        start_stateful(build(spark.readStream.schema(SCHEMA).parquet(f"{root}/in")), f"{root}/out", f"{root}/cp", "few_partitions").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    partitions = [name for name in os.listdir(f"{root}/cp/state/0") if name.isdigit()]
    assert 0 < len(partitions) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/out").count() == 1
