"""Rounding, percentiles, numbering and dimension versions against brute force."""

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamgate.functions.numeric import rounded_mean
from streamgate.operators import dimensions
from streamgate.operators.numbering import number_rows
from streamgate.operators.percentiles import exact_percentiles


def test_rounded_mean_is_exact(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(60):
        n = rnd.randint(1, 9)
        for _ in range(n):
            # One- and two-decimal values, negatives included, to hit ties.
            rows.append((g, rnd.choice([-1, 1]) * rnd.randint(0, 4000) / rnd.choice([10, 100])))
    rows.append((999, None))
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(rounded_mean(F.col("x")).alias("m")).collect()}
    for g in range(60):
        xs = [Decimal(str(x)) for gg, x in rows if gg == g]
        mean = sum(xs) / len(xs)
        want = float(abs(mean).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) * (1 if mean >= 0 else -1)
        assert got[g] == pytest.approx(want, abs=1e-12), (g, xs)
    assert got[999] is None


def test_exact_percentiles(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.randint(0, 2200) / 10) for g in range(8) for _ in range(rnd.randint(1, 300))]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r for r in exact_percentiles(df, ("g",), "x", {"p50": 0.5, "p95": 0.95}).collect()}
    for g in range(8):
        xs = np.array([x for gg, x in rows if gg == g])
        assert got[g]["readings"] == len(xs)
        assert got[g]["p50"] == pytest.approx(np.percentile(xs, 50), abs=1e-9)
        assert got[g]["p95"] == pytest.approx(np.percentile(xs, 95), abs=1e-9)


def test_number_rows_is_dense_and_ordered(spark):
    rnd = random.Random(11)
    keys = [(rnd.choice("abcde"), rnd.randint(0, 10**6)) for _ in range(2000)]
    keys = list(dict.fromkeys(keys))
    df = spark.createDataFrame(keys, "k string, t long").repartition(7)
    got = number_rows(df, ("k", "t")).orderBy("row_number").collect()
    assert [r["row_number"] for r in got] == list(range(len(keys)))
    assert [(r["k"], r["t"]) for r in got] == sorted(keys)


def test_current_and_history(spark):
    from datetime import datetime

    d1, d2, d3 = datetime(2025, 3, 2), datetime(2025, 3, 6), datetime(2025, 3, 8)
    lines = [
        ("V1", "M", "X", "van", 2020, "D0", "OPR-1", 105, "f1", d1),
        ("V1", "M", "X", "van", 2020, "D1", "OPR-1", 105, "f2", d2),
        ("V1", "M", "X", "van", 2020, "D1", "OPR-1", 105, "f3", d3),
        ("V2", "M", "Y", "truck", None, "D0", None, 110, "f1", d1),
        ("V2", "M", "Y", "truck", None, "D0", None, 110, "f1", d1),
        ("V3", "M", "Z", "truck", 2019, "D2", "OPR-3", None, "f2", d2),
    ]
    schema = "device_id string, make string, model string, vehicle_class string, year int, depot string, driver_id string, max_safe_temp int, source_file string, landed_at timestamp"
    df = spark.createDataFrame(lines, schema)
    cur = {r["device_id"]: r for r in dimensions.current(df, "device_id", dimensions.VEHICLE_ATTRS).collect()}
    assert cur["V1"]["depot"] == "D1" and cur["V1"]["updated_at"] == d3
    assert len(cur) == 3
    hist = dimensions.history(df, "device_id", dimensions.VEHICLE_ATTRS).orderBy("device_id", "valid_from").collect()
    v1 = [r for r in hist if r["device_id"] == "V1"]
    assert [(r["valid_from"], r["valid_to"], r["is_current"]) for r in v1] == [(d1, d2, False), (d2, None, True)]
    changes = dimensions.changes(dimensions.history(df, "device_id", dimensions.VEHICLE_ATTRS), "device_id", dimensions.VEHICLE_ATTRS).collect()
    assert [(c["device_id"], c["column_name"], c["old_value"], c["new_value"]) for c in changes] == [("V1", "depot", "D0", "D1")]


def test_geometric_median_of_two_places_and_of_rows_without_a_group(spark):
    from streamgate.operators.geo import geometric_median

    rows = [("a", 0.0, 0.0)] * 2 + [("a", 1.0, 1.0)] * 3 + [(None, 0.0, 0.0), (None, 2.0, 0.0), (None, 1.0, 1.0), (None, 1.0, -1.0), (None, 1.0, -1.0)]
    found = {r["g"]: (r["points"], r["est_x"], r["est_y"]) for r in geometric_median(spark.createDataFrame(rows, "g string, x double, y double"), "g", "x", "y").collect()}
    assert found["a"][0] == 5 and abs(found["a"][1] - 1) < 1e-6 and abs(found["a"][2] - 1) < 1e-6
    # By symmetry x is 1; of the sum 2*sqrt(1+y*y) + (1-y) + 2*(1+y), y = -1/sqrt(3) is the minimum.
    assert found[None][0] == 5 and abs(found[None][1] - 1) < 1e-6 and abs(found[None][2] + 3**-0.5) < 1e-6
