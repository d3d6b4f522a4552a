"""Helpers that build small broker-record tables for the tests."""

from datetime import datetime, timezone

from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def records(spark, payloads, start="2024-01-01 12:00:00"):
    """Broker records with the given payload texts, one second apart, offsets 0, 1, 2, ..."""
    base = utc(start).timestamp()
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else p.encode("utf-8")
        rows.append((None, value, "readings", 0, i, datetime.fromtimestamp(base + i, tz=timezone.utc), 1))
    return spark.createDataFrame(rows, ENVELOPE)


def reading(device, ts, speed=50.0, temp=90.0, fuel=50.0, lat=-23.5, lon=-46.6):
    import json

    return json.dumps(
        {"device_id": device, "ts": ts, "speed": speed, "engine_temp": temp, "fuel_pct": fuel, "latitude": lat, "longitude": lon}
    )
