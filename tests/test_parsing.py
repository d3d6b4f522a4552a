"""Payload decoding, validity and quarantine reasons on hand-built records."""

import math

from pyspark.sql import functions as F

from helpers import reading, records
from streamgate.functions import timefmt
from streamgate.operators import messages, quality
from streamgate.operators.messages import parse_records
from streamgate.plans import layers


def _parsed(spark, payloads):
    return parse_records(records(spark, payloads)).orderBy("offset").collect()


def test_timestamp_styles(spark):
    styles = [
        "2025-03-03T00:39:50.988846+00:00",
        "2025-03-03T00:40:05.590Z",
        "2025-03-02T21:39:36-03:00",
        "2025-03-03 00:45:51",
        "03/05/2025 14:22",
        "1741234567",
        "",
        "ts-unavailable",
        "0000-00-00T00:00:00",
        "2025",
        "2025-03-03",
    ]
    rows = _parsed(spark, [reading("A", s) for s in styles])
    got = [r["ts"] for r in rows]
    assert got[0].isoformat().startswith("2025-03-03T00:39:50.988846")
    assert got[1].isoformat().startswith("2025-03-03T00:40:05.590")
    assert got[2].isoformat().startswith("2025-03-03T00:39:36")
    assert got[3].isoformat().startswith("2025-03-03T00:45:51")
    assert got[4:] == [None] * 7


def test_bad_payloads_give_nulls(spark):
    payloads = [
        "{bad",
        "",
        None,
        '[{"device_id": "A"}]',
        '{"device_id": "A", "ts": "2025-03-03T00:00:00Z", "speed": 0.0, "e',
    ]
    for r in _parsed(spark, payloads):
        assert all(r[c] is None for c in ("device_id", "ts", "speed", "engine_temp", "fuel_pct", "latitude", "longitude"))


def test_field_types(spark):
    rows = _parsed(
        spark,
        [
            '{"device_id": 17, "ts": "2025-03-03T00:00:00Z", "speed": "45.2", "engine_temp": 90.1}',
            '{"device_id": "A", "ts": "2025-03-03T00:00:00Z", "speed": NaN, "Engine_Temp": 90.1, "fw": "1.2"}',
        ],
    )
    assert rows[0]["device_id"] == "17" and rows[0]["speed"] is None and rows[0]["engine_temp"] == 90.1
    assert math.isnan(rows[1]["speed"]) and rows[1]["engine_temp"] is None


def test_reasons_and_three_valued_validity(spark):
    ts = "2024-01-01T10:00:00Z"
    cases = [
        (reading("V", ts, 0.0, 40.0), None),
        (reading("V", "2024-01-01T10:01:00Z", 220.0, 200.0), None),
        (reading(None, ts), "null_device_id"),
        (reading("V", "junk"), "bad_timestamp"),
        (reading("V", "2024-01-01T10:02:00Z", -1.0), "speed_out_of_range"),
        (reading("V", "2024-01-01T10:03:00Z", 50.0, 999.0), "temp_out_of_range"),
        (reading("V", "2024-01-01T10:04:00Z", 50.0, None), "missing_temp"),
        (reading("V", "2024-01-01T10:05:00Z", None, 90.0), "missing_speed"),
        (reading("V", "2024-01-01T10:06:00Z", None, 999.0), "temp_out_of_range"),
        (reading(None, "junk", -1.0, 999.0), "null_device_id"),
        ('{"device_id": "V", "ts": "2024-01-01T10:07:00Z", "speed": NaN, "engine_temp": 90}', "speed_out_of_range"),
    ]
    msgs = records(spark, [c[0] for c in cases])
    default = {r["offset"]: r["reject_reason"] for r in quality.quarantine(parse_records(msgs)).collect()}
    complete = {r["offset"]: r["reject_reason"] for r in quality.quarantine(parse_records(msgs), include_unknown=True).collect()}
    clean = layers.telemetry(msgs).count()
    for i, (_, reason) in enumerate(cases):
        assert complete.get(i) == reason
        if reason in ("missing_temp", "missing_speed"):
            assert i not in default
        else:
            assert default.get(i) == reason
    assert clean == 2


def test_dedup_before_gate_and_gate_first(spark):
    # An invalid first copy claims the key; a valid copy sent later is lost unless the gate runs first.
    ts = "2024-01-01T10:00:00Z"
    msgs = records(spark, [reading("V", ts, 50.0, 999.0), reading("V", ts, 50.0, 90.0), reading("W", ts), reading("W", ts)])
    assert sorted(r["device_id"] for r in layers.telemetry(msgs).collect()) == ["W"]
    assert sorted(r["device_id"] for r in layers.telemetry(msgs, gate_first=True).collect()) == ["V", "W"]


def test_first_copy_wins_by_broker_order(spark):
    ts = "2024-01-01T10:00:00Z"
    msgs = records(spark, [reading("V", ts, 10.0), reading("V", ts, 20.0), reading("V", ts, 30.0)])
    shuffled = msgs.withColumn("timestamp", F.when(F.col("offset") == 2, F.col("timestamp") - F.expr("INTERVAL 1 HOUR")).otherwise(F.col("timestamp")))
    assert layers.telemetry(shuffled).first()["speed"] == 30.0


def test_conservation_law(spark, small_dir):
    # Every parsed row is quarantined (include-unknown), clean, or a dropped duplicate.
    from streamgate.sources import inputs

    m = inputs.messages(spark, small_dir)
    parsed = layers.parsed_readings(m).count()
    qc = layers.telemetry_quarantine(m, include_unknown=True).count()
    kept_valid = layers.telemetry(m, gate_first=True).count()
    valid_rows = quality.keep_valid(layers.parsed_readings(m)).count()
    assert parsed == qc + valid_rows
    assert kept_valid <= valid_rows


def test_mistyped_fields_and_trailing_text(spark):
    rest = '"ts": "2024-01-01T10:00:00Z", "speed": 5'
    rows = _parsed(
        spark,
        [
            '{"device_id": true, ' + rest + "}",
            '{"device_id": {"a": 1}, ' + rest + "}",
            '{"device_id": "true", ' + rest + "}",
            '{"device_id": "a", "speed": "NaN"}',
            '{"device_id": "a", "speed": NaN}',
            '{"device_id": "a", ' + rest + "} junk",
            '{"device_id": "a", ' + rest + '}{"device_id": "b"}',
            '[{"device_id": "a", ' + rest + "}]",
            '{"device_id": "a", ' + rest + '},"x":1',
            '{"device_id": "a", ' + rest + '},{"device_id": "b"}',
            "",
        ],
    )
    assert [r["device_id"] for r in rows] == [None, None, "true", "a", "a", *[None] * 6]
    assert [r["speed"] for r in rows[:4]] == [5.0, 5.0, 5.0, None]
    assert str(rows[4]["speed"]) == "nan"
    assert [r["speed"] for r in rows[5:]] == [None] * 6


def test_lost_readings_come_back_repaired(spark, tmp_path):
    from streamgate.plans.recovery import recovered_readings

    plain = '"engine_temp": 90, "fuel_pct": 1, "latitude": 1, "longitude": 1}'
    payloads = [
        '{"device_id": "quoted", "ts": "2024-01-01T10:00:00Z", "speed": "12.5", ' + plain,
        '{"device_id": "unix", "ts": "1704103200", "speed": 1, ' + plain,
        '{"device_id": "number", "ts": 1704103200, "speed": 1, ' + plain,
        '{"device_id": "days", "ts": "31/01/2024 10:00", "speed": 1, ' + plain,
        '{"device_id": "no day", "ts": "31/02/2024 10:00", "speed": 1, ' + plain,
        reading("behind", "2024-01-01T10:00:00Z", speed=-1.0),
        reading("behind", "2024-01-01T10:00:00Z", speed=7.0),
        reading("clean", "2024-01-01T10:00:00Z"),
        '{"device_id": "clean", "ts": "1704103200", "speed": 1, ' + plain,
    ]
    records(spark, payloads).write.parquet(f"{tmp_path}/telemetry_messages.parquet")
    found = {r["device_id"]: (r["ts"].strftime("%m-%d %H:%M"), r["speed"]) for r in recovered_readings(spark, str(tmp_path)).collect()}
    assert found == {"quoted": ("01-01 10:00", 12.5), "unix": ("01-01 10:00", 1.0), "days": ("01-31 10:00", 1.0), "behind": ("01-01 10:00", 7.0)}


def test_a_filter_on_the_fields_types_them_once(spark):
    raw = spark.range(1).selectExpr("CAST(id AS STRING) AS raw_payload", "current_timestamp() AS ingested_at")
    plan = quality.keep_valid(messages.parse(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(timefmt.ISO_DATETIME) == 1
