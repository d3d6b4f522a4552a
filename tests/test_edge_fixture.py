"""Fifteen hand-written readings with known outcomes (one delivery on 2024-01-01 UTC)."""

from datetime import datetime

import pytest

from helpers import records
from streamgate.plans import layers

# Made-up readings for the test: device, time, speed, engine_temp, latitude.
ROWS = [
    ("VEH-0000", "2024-01-01T10:00:00Z", 0, 40, -23.5),
    ("VEH-0000", "2024-01-01T10:09:59.999999Z", 220, 200, -23.5),
    ("VEH-0000", "2024-01-01T10:10:00Z", 50, 105, -23.5),
    ("VEH-0000", "2024-01-01T10:10:00Z", 50, 105, -23.5),
    ("VEH-0001", "2024-01-01T10:01:00Z", 60, 110.1, 123),
    ("VEH-0099", "2024-01-01T10:02:00Z", 70, 130, -23.5),
    (None, "2024-01-01T10:03:00Z", 50, 90, -23.5),
    ("VEH-0000", "junk", 50, 90, -23.5),
    ("VEH-0000", "2024-01-01T10:04:00Z", -1, 90, -23.5),
    ("VEH-0000", "2024-01-01T10:05:00Z", 50, 999, -23.5),
    ("VEH-0000", "2024-01-01T10:06:00Z", 50, None, -23.5),
    ("VEH-0000", "2024-01-01T10:07:00Z", None, 90, -23.5),
    ("VEH-0000", "2024-01-01T10:08:00Z", None, 999, -23.5),
    (None, "junk", -1, 999, -23.5),
]


def _payload(device, ts, speed, temp, lat):
    import json

    return json.dumps({"device_id": device, "ts": ts, "speed": speed, "engine_temp": temp, "fuel_pct": 50.0,
                       "latitude": lat, "longitude": -46.6})


@pytest.fixture(scope="module")
def frames(spark):
    msgs = records(spark, [_payload(*r) for r in ROWS] + ["{bad"], start="2024-01-01 12:00:00")
    vehicles = spark.createDataFrame(
        [("VEH-0000", "M", "X", "truck", 2020, "D0", "DRV-0000", 105), ("VEH-0001", "M", "Y", "van", 2021, "D0", "DRV-0001", 110)],
        "device_id string, make string, model string, vehicle_class string, year int, depot string, driver_id string, max_safe_temp int",
    )
    drivers = spark.createDataFrame([("DRV-0000", "Ana", "C", None)], "driver_id string, name string, license_category string, hired_date date")
    return msgs, vehicles, drivers


def test_outcomes(frames):
    msgs, _, _ = frames
    clean = layers.telemetry(msgs)
    assert clean.count() == 5
    got = sorted(r["reject_reason"] for r in layers.telemetry_quarantine(msgs).collect())
    assert got == sorted(["null_device_id", "bad_timestamp", "speed_out_of_range", "temp_out_of_range", "temp_out_of_range",
                          "null_device_id", "null_device_id"])
    complete = sorted(r["reject_reason"] for r in layers.telemetry_quarantine(msgs, include_unknown=True).collect())
    assert complete.count("missing_temp") == 1 and complete.count("missing_speed") == 1
    assert layers.location_warnings(clean).select("device_id").collect()[0][0] == "VEH-0001"


def test_batch_health(frames):
    msgs, _, _ = frames
    health = {(r["window_start"], r["device_id"]): r for r in layers.device_health(layers.telemetry(msgs)).collect()}
    w10, w1010 = datetime(2024, 1, 1, 10, 0), datetime(2024, 1, 1, 10, 10)
    expect = {
        (w10, "VEH-0000"): (120.0, 200.0, 110.0, 220.0, 2),
        (w10, "VEH-0001"): (110.1, 110.1, 60.0, 60.0, 1),
        (w10, "VEH-0099"): (130.0, 130.0, 70.0, 70.0, 1),
        (w1010, "VEH-0000"): (105.0, 105.0, 50.0, 50.0, 1),
    }
    assert set(health) == set(expect)
    for key, values in expect.items():
        r = health[key]
        assert (r["avg_engine_temp"], r["max_engine_temp"], r["avg_speed"], r["max_speed"], r["reading_count"]) == values


def test_alerts_and_summary(frames):
    msgs, vehicles, drivers = frames
    clean = layers.telemetry(msgs)
    alerts = layers.overheat_alerts(clean, vehicles, drivers).orderBy("ts").collect()
    assert sorted((a["device_id"], a["engine_temp"], a["driver_name"]) for a in alerts) == [
        ("VEH-0000", 200.0, "Ana"),
        ("VEH-0001", 110.1, None),
    ]
    summary = layers.fleet_daily_summary(clean, vehicles).collect()
    assert len(summary) == 1
    s = summary[0]
    assert (str(s["date"]), s["depot"], s["readings"], s["avg_speed"], s["avg_engine_temp"], s["avg_fuel_pct"]) == (
        "2024-01-01", "D0", 4, 82.5, 113.8, 50.0)
