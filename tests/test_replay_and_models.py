"""Round trips, approximation bounds and held-out accuracy for jobs without reference SQL."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamgate.operators.geo import geometric_median, grid_density_clusters
from streamgate.operators.messages import parse
from streamgate.plans import approx, core


def test_approximate_reports_meet_their_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    from streamgate.plans.reports import _clean_with_vehicle
    from streamgate.functions.timefmt import utc_date

    exact = _clean_with_vehicle(spark, folder, ("depot",)).groupBy(utc_date(F.col("ts")).alias("date"), "depot").agg(
        F.count_distinct("device_id").alias("exact")
    )
    got = approx.approx_distinct_devices(spark, folder).join(exact, ["date", "depot"], "full")
    assert got.where(F.col("approx_devices").isNull() | F.col("exact").isNull()).count() == 0
    assert got.where(F.abs(F.col("approx_devices") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0

    clean = core.clean_readings(spark, folder)
    n = clean.count()
    counts = {r["device_id"]: r["count"] for r in clean.groupBy("device_id").count().collect()}
    heavy = {r["device_id"]: r["approx_readings"] for r in approx.approx_heavy_devices(spark, folder).collect()}
    for device, c in counts.items():
        if c >= 0.01 * n:
            assert device in heavy
        if c < 0.009 * n:
            assert device not in heavy
    for device, a in heavy.items():
        assert abs(a - counts[device]) <= 0.001 * n

    speeds = _clean_with_vehicle(spark, folder, ("depot",)).groupBy(utc_date(F.col("ts")).alias("date"), "depot").agg(
        F.collect_list("speed").alias("xs")
    )
    q = {(r["date"], r["depot"]): r for r in approx.approx_speed_quantiles(spark, folder).collect()}
    for r in speeds.collect():
        xs = sorted(r["xs"])
        got_row = q[(r["date"], r["depot"])]
        for p, name in ((0.5, "p50_speed"), (0.95, "p95_speed")):
            lo = xs[max(0, math.ceil((p - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, math.ceil((p + 0.01) * len(xs)) - 1)]
            assert lo <= got_row[name] <= hi and got_row[name] in xs


def test_sampled_depot_readings_is_repeatable(spark, small_dir):
    a = approx.sampled_depot_readings(spark, small_dir)
    b = approx.sampled_depot_readings(spark, small_dir)
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()
    assert a.where(F.col("est_readings") != F.col("sampled") * 10).count() == 0


def test_geometric_median_minimises_distance(spark):
    rng = np.random.default_rng(1)
    pts = [("a", float(x), float(y)) for x, y in rng.normal([0.0, 0.0], [1.0, 3.0], size=(300, 2))]
    pts += [("a", 40.0, 40.0)] * 5 + [("b", 1.0, 1.0), ("b", 1.0, 1.0), ("b", 3.0, 1.0)]
    df = spark.createDataFrame(pts, "g string, x double, y double")
    est = {r["g"]: r for r in geometric_median(df, "g", "x", "y").collect()}

    def cost(g, x, y):
        return sum(math.hypot(px - x, py - y) for gg, px, py in pts if gg == g)

    for g in ("a", "b"):
        ex, ey = est[g]["est_x"], est[g]["est_y"]
        best = cost(g, ex, ey)
        for dx, dy in ((1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3)):
            assert best <= cost(g, ex + dx, ey + dy) + 1e-9
    assert est["b"]["points"] == 3 and est["b"]["est_x"] == pytest.approx(1.0, abs=1e-4)


def test_grid_clusters_join_touching_cells(spark):
    # Two dense blobs far apart and a scattering of noise, all made up for the test.
    pts = [(0.0001 * i, 0.0) for i in range(30)] + [(0.5 + 0.0001 * i, 0.5) for i in range(30)] + [(0.2, 0.9), (0.7, 0.1)]
    df = spark.createDataFrame(pts, "x double, y double")
    cells = grid_density_clusters(df, "x", "y", 0.001, 5)
    assert cells.select("cluster_id").distinct().count() == 2
