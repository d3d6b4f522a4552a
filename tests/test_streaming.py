"""Streaming scenarios: deliveries against one checkpoint, watermarks, windows and restarts."""

import tempfile

from pyspark.sql import functions as F

from helpers import records
from streamgate.plans import layers
from streamgate.streaming.lakehouse import Lakehouse


def _lake(spark):
    return Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"))


def _deliver(spark, lake, n, payloads, start):
    records(spark, payloads, start=start).withColumn("offset", F.col("offset") + F.lit(n * 1000)).write.parquet(
        f"{lake.landing('topic')}/{n:03d}"
    )


def test_stream_health_equals_closed_batch_windows(spark, small_dir):
    from streamgate.sources import inputs
    from streamgate.streaming import jobs

    streamed = jobs.stream_device_health(spark, small_dir)
    clean = layers.telemetry(inputs.messages(spark, small_dir))
    latest = clean.agg(F.max("ts")).first()[0]
    batch = layers.device_health(clean).where(F.col("window_end") <= F.lit(latest) - F.expr("INTERVAL 15 MINUTES"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_refresh_twice_adds_nothing(spark, small_dir):
    from streamgate.streaming import jobs

    report = {r["table_name"]: r["rows_added"] for r in jobs.restart_no_new_input(spark, small_dir).collect()}
    assert len(report) == 8 and set(report.values()) == {0}


def test_full_refresh_matches_batch_tables(spark, small_dir):
    from streamgate.plans import core
    from streamgate.streaming import jobs

    counts = {r["table_name"]: (r["layer"], r["row_count"], r["quality"]) for r in jobs.full_refresh(spark, small_dir).collect()}
    assert counts["telemetry_raw"] == ("bronze", core.parse_readings(spark, small_dir).count(), "bronze")
    assert counts["telemetry"][1] == core.clean_readings(spark, small_dir).count()
    assert counts["telemetry_quarantine"][1] == core.quarantine(spark, small_dir).count()
    assert counts["vehicles"] == ("silver", core.vehicles_ingest(spark, small_dir).count(), None)
    assert counts["overheat_alerts"][1] == core.overheat_alerts(spark, small_dir).count()
    assert counts["fleet_daily_summary"][1] == core.fleet_daily_summary(spark, small_dir).count()


def test_refresh_reports_rule_metrics_like_the_batch_job(spark, small_dir):
    from streamgate.plans import core
    from streamgate.streaming import jobs

    lake = jobs.new_lake(spark, "rules")
    refresh = jobs.refresh_once(spark, small_dir, lake)
    streamed = {r["rule_name"]: (r["passed"], r["failed"]) for r in refresh.rule_report().collect()}
    batch = {r["rule_name"]: (r["passed"], r["failed"]) for r in core.rule_metrics(spark, small_dir).collect()}
    assert streamed == batch


def test_table_catalog_lists_the_published_tables(spark, small_dir):
    from streamgate.streaming import jobs

    rows = {r["table_name"]: r for r in jobs.table_catalog(spark, small_dir).collect()}
    counts = {"telemetry_raw": 5, "telemetry": 8, "telemetry_quarantine": 9, "vehicles": 8, "drivers": 4,
              "device_health": 8, "overheat_alerts": 12, "fleet_daily_summary": 6}
    assert {name: r["column_count"] for name, r in rows.items()} == counts
    for name, r in rows.items():
        assert r["comment"]
        expected = None if name in ("vehicles", "drivers") else r["namespace"]
        assert r["quality"] == expected
    assert rows["telemetry_raw"]["namespace"] == "bronze" and rows["overheat_alerts"]["namespace"] == "gold"
