"""Continuous refresh, stored rule counts, and upkeep of the stored tables.  Readings and drivers are made up for the test."""

import tempfile

from pyspark.sql import functions as F
from streamgate.operators import dimensions
from streamgate.plans import dims
from streamgate.session import new_run_dir
from streamgate.streaming import jobs, maintenance
from streamgate.streaming.keyed import KeyedTable
from streamgate.streaming.lakehouse import TABLES, Lakehouse


def _contents(refresh):
    return {spec.name: sorted(map(str, refresh.table(spec.name).drop("ingested_at").collect())) for spec in TABLES}


def test_merges_in_any_order_give_the_newest_row_of_each_key(spark):
    rows = [(f"k{i % 40}", i * 7 % 100, i) for i in range(100)] + [("k1", None, -1), ("only", None, -2)]
    df = spark.createDataFrame(rows, "key string, at int, value int")
    path = new_run_dir(spark, "keyed")
    for part in (2, 0, 1, 0, 2):
        KeyedTable(spark, path, "key", ["at"], buckets=5).merge(df.where(F.col("value") % 3 == part).union(df.where("value < 0")))
    newest = {}
    for key, at, value in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        newest[key] = (key, at, value)
    assert sorted(map(tuple, KeyedTable(spark, path, "key", ["at"]).read(df.schema).collect())) == sorted(newest.values())


def test_misfits_keep_their_text(spark):
    lines = spark.createDataFrame([("a", "0x1", " 7 ", "f"), ("a", " ", None, "f"), (None, "z", "z", "f"), ("b", "2020", "99999999999", "f")], "id string, year string, top string, source_file string")
    found = dimensions.misfits(lines, "id", {"id": "string", "year": "int", "top": "int"}, ["source_file"]).collect()
    assert sorted(map(tuple, found)) == [("f", "a", "year", "0x1"), ("f", "b", "top", "99999999999")]


def test_compaction_and_erasure_survive_later_refreshes(spark, small_dir):
    lake = jobs.new_lake(spark, "upkeep")
    refresh = jobs.refresh_once(spark, small_dir, lake)
    before = _contents(refresh)
    for spec in TABLES:
        maintenance.compact(refresh, spec.name)
        assert maintenance.small_files(refresh, spec.name)[0] <= 1
    assert _contents(refresh) == before
    again = jobs.refresh_once(spark, small_dir, Lakehouse(spark, lake.root))
    assert _contents(again) == before

    driving = dims.vehicle_current(spark, small_dir).orderBy("device_id").limit(2)
    kept = {r["driver_id"] for r in driving.collect()}
    gone = {r["driver_id"] for name in ("vehicles", "drivers") for r in again.table(name).collect()} - kept - {None}
    expected = {name: again.table(name).where(F.col("driver_id").isin(list(gone))).count() for name in ("drivers", "vehicles", "overheat_alerts")}
    report = {r["table_name"]: r["erased_rows"] for r in maintenance.erase_drivers(again, driving).collect()}
    assert report == expected and sum(report.values()) > 0
    assert not any(r["erased_rows"] for r in maintenance.erase_drivers(again, driving).collect())
    # The dimensions are read again from the files that landed, which still name the drivers.
    for name in ("vehicles", "drivers"):
        again.lake.new_version(name, "rebuilt")
        again.dimension(name)
        assert not {r["driver_id"] for r in again.table(name).collect()} & gone
