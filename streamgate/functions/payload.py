"""The reading payload: its declared schema and a tolerant JSON decoder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamgate.functions.timefmt import parse_iso_timestamp

# The seven declared payload fields, in their published order.
READING_FIELDS = ("device_id", "ts", "speed", "engine_temp", "fuel_pct", "latitude", "longitude")
MEASURES = ("speed", "engine_temp", "fuel_pct", "latitude", "longitude")

WIRE_SCHEMA = T.StructType(
    [T.StructField("device_id", T.StringType()), T.StructField("ts", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in MEASURES]
)


def wire_fields(payload_text: Column) -> Column:
    """Payload text decoded once into a struct of the wire fields (``ts`` still text).

    Text that is not one JSON object gives NULL in every field, also when an
    object comes first and something else follows; the decoder stops after the
    first value, so the text is decoded as the one member of a list.

    Decoding is the dominant cost of every job, so the struct is produced by
    a generator (a one-element ``explode``).  Filters on decoded fields then
    stay above it instead of being copied below the decoder (which would
    decode each record twice, once in the filter and once in the
    projection), while the plan stays deterministic, so Spark can still reuse
    a shuffle of the decoded rows when a job reads them twice.
    """
    values = F.from_json(F.concat(F.lit("["), payload_text, F.lit("]")), T.ArrayType(WIRE_SCHEMA), {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    # The lambda names the decoded list, so that it is decoded once.
    return F.explode(F.transform(F.array(values), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0)))))


def sent_as(payload_text: Column, name: str, start: str) -> Column:
    """Whether the value of a field begins with ``start``, a pattern, in the payload text."""
    return payload_text.rlike(f'"{name}"\\s*:\\s*{start}')


def typed_fields(wire: Column, payload_text: Column) -> list[Column]:
    """The seven typed reading fields from a ``wire_fields`` struct and the text it was decoded from.

    An absent, null or mistyped field is NULL on its own; a JSON number for
    ``device_id`` becomes its text; NaN stays NaN; ``ts`` is NULL unless
    ISO-8601 date-time text.  The decoder also turns a true, false, list or
    object into text and a quoted "NaN" into a number.  Only values that look
    like that are checked against the payload text.
    """
    device = wire["device_id"]
    # Patterns are dear: they are tried only where a plain comparison is true, not where it is NULL.
    unlike_text = device.isin("true", "false") | device.startswith("{") | device.startswith("[")
    not_text = F.coalesce(unlike_text, F.lit(False)) & sent_as(payload_text, "device_id", r"[tf\{\[]")

    def measure(name: str) -> Column:
        value = wire[name]
        special = F.coalesce(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(False))
        return F.when(~(special & sent_as(payload_text, name, '"')), value)

    return [
        F.when(~not_text, device).alias("device_id"),
        parse_iso_timestamp(wire["ts"]).alias("ts"),
        *[measure(name).alias(name) for name in MEASURES],
    ]
