"""Bucketed sequence operators against brute-force pandas versions.

Buckets are made tiny (one minute) so that keys cross many bucket boundaries,
including empty buckets, and one hot key holds most rows.
"""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamgate.operators.sequences import run_start, sessionize, time_bucket, with_previous
from streamgate.operators.smoothing import ewma
from streamgate.operators.windows import forward_max
from streamgate.plans import sequences

MINUTE = 60_000_000


@pytest.fixture(scope="module")
def series(spark):
    rnd = random.Random(7)
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for device, n in (("hot", 400), ("a", 40), ("b", 3), ("c", 1)):
        t = base
        for _ in range(n):
            # Gaps from a second to twenty minutes; some long gaps leave buckets empty.
            t = t + timedelta(seconds=rnd.choice([1, 7, 30, 90, 299, 300, 301, 1200]), microseconds=rnd.randint(0, 999_999))
            rows.append((device, t, float(rnd.randint(600, 1300)) / 10, rnd.random() > 0.3))
    df = spark.createDataFrame(rows, "device_id string, ts timestamp, temp double, flag boolean")
    pdf = pd.DataFrame(rows, columns=["device_id", "ts", "temp", "flag"])
    pdf["ts"] = pd.to_datetime(pdf["ts"], utc=True).dt.tz_localize(None)
    return df, pdf.sort_values(["device_id", "ts"]).reset_index(drop=True)


def test_with_previous(series):
    df, pdf = series
    got = with_previous(df, ("device_id",), "ts", ("temp",), time_bucket("ts", MINUTE)).toPandas()
    want = pdf.assign(prev_temp=pdf.groupby("device_id")["temp"].shift(1), prev_ts=pdf.groupby("device_id")["ts"].shift(1))
    merged = want.merge(got, on=["device_id", "ts"], suffixes=("_w", "_g"))
    assert len(merged) == len(pdf) == len(got)
    assert ((merged.prev_temp_w.isna() & merged.prev_temp_g.isna()) | (merged.prev_temp_w == merged.prev_temp_g)).all()


def test_run_start_sessions(series):
    df, pdf = series
    paired = with_previous(df, ("device_id",), "ts", (), time_bucket("ts", MINUTE))
    gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
    starts = F.col("prev_ts").isNull() | (gap > 300_000_000)
    got = run_start(paired, ("device_id",), "ts", starts, time_bucket("ts", MINUTE), name="trip_start").toPandas()
    expect = []
    for _, g in pdf.groupby("device_id"):
        current = None
        prev = None
        for t in g.ts:
            if prev is None or (t - prev) > timedelta(minutes=5):
                current = t
            expect.append((g.device_id.iloc[0], t, current))
            prev = t
    want = pd.DataFrame(expect, columns=["device_id", "ts", "want"])
    merged = want.merge(got, on=["device_id", "ts"])
    assert len(merged) == len(pdf)
    assert (pd.to_datetime(merged.want) == pd.to_datetime(merged.trip_start)).all()


def test_sessionize_matches_brute_force(series):
    df, pdf = series
    got = sessionize(df, ("device_id",), "ts", 300_000_000, time_bucket("ts", MINUTE), name="trip_start").toPandas()
    expect = []
    for device, g in pdf.groupby("device_id"):
        current, prev = None, None
        for t in g.ts:
            if prev is None or (t - prev) > timedelta(minutes=5):
                current = t
            expect.append((device, t, current))
            prev = t
    want = pd.DataFrame(expect, columns=["device_id", "ts", "want"])
    merged = want.merge(got, on=["device_id", "ts"])
    assert len(merged) == len(pdf) == len(got)
    assert (pd.to_datetime(merged.want) == pd.to_datetime(merged.trip_start)).all()


def test_ewma_matches_recurrence(series):
    df, pdf = series
    got = ewma(df, "device_id", "ts", "temp", 0.2, time_bucket("ts", MINUTE)).toPandas()
    expect = []
    for device, g in pdf.groupby("device_id"):
        e = None
        for t, x in zip(g.ts, g.temp):
            e = x if e is None else 0.2 * x + 0.8 * e
            expect.append((device, t, e))
    want = pd.DataFrame(expect, columns=["device_id", "ts", "want"])
    merged = want.merge(got, on=["device_id", "ts"])
    assert len(merged) == len(pdf)
    assert np.allclose(merged.want, merged.ewma, rtol=1e-12, atol=1e-9)


def test_forward_max_with_halo(series):
    df, pdf = series
    got = forward_max(df, "device_id", "ts", "temp", 600, "ahead", width_micros=MINUTE * 15).toPandas()
    expect = []
    for device, g in pdf.groupby("device_id"):
        ts, xs = list(g.ts), list(g.temp)
        for i, t in enumerate(ts):
            window = [x for u, x in zip(ts, xs) if t < u <= t + timedelta(seconds=600)]
            expect.append((device, t, max(window) if window else None))
    want = pd.DataFrame(expect, columns=["device_id", "ts", "want"])
    merged = want.merge(got, on=["device_id", "ts"])
    assert len(merged) == len(pdf)
    both_null = merged.want.isna() & merged.ahead.isna()
    assert (both_null | (merged.want == merged.ahead)).all()


def test_trips_are_summed_up_without_sorting_for_it(spark, small_dir):
    plan = sequences.trip_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
