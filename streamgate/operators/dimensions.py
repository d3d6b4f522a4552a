"""Dimension maintenance: typed ingest, current rows, versions and change capture.

The landing tables hold every CSV line as text with its ``source_file`` and
``landed_at``.  ``current`` and ``history`` turn the append-only lines into a
keyed dimension and a slowly changing one; both are grouped aggregations or
per-key windows over one row per key and file, never over raw fact volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VEHICLE_ATTRS = ("make", "model", "vehicle_class", "year", "depot", "driver_id", "max_safe_temp")
VEHICLE_COLUMNS = ("device_id", *VEHICLE_ATTRS)
DRIVER_ATTRS = ("name", "license_category", "hired_date")
DRIVER_COLUMNS = ("driver_id", *DRIVER_ATTRS)
#: Column types of the landed files, in file order.
VEHICLE_TYPES = {c: "int" if c in ("year", "max_safe_temp") else "string" for c in VEHICLE_COLUMNS}
DRIVER_TYPES = {c: "date" if c == "hired_date" else "string" for c in DRIVER_COLUMNS}
INT_TEXT = r"^\s*[+-]?\d+\s*$"
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def int_from_text(text: Column) -> Column:
    """Integer value of text after trimming white space; NULL when blank or not an integer."""
    return F.when(text.rlike(INT_TEXT), F.trim(text).try_cast("int"))


def date_from_text(text: Column) -> Column:
    """Date of ``YYYY-MM-DD`` text; NULL for any other form (day-first dates, blanks)."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def _converted(column: str, kind: str) -> Column:
    return {"int": int_from_text, "date": date_from_text, "string": lambda text: text}[kind](F.col(column))


def typed(lines: DataFrame, key: str, types: dict[str, str], extra: Sequence[str] = ()) -> DataFrame:
    """Lines with a key, each column converted to its type (``int``, ``date`` or ``string``); what does not fit becomes NULL."""
    return lines.where(F.col(key).isNotNull()).select(*(_converted(c, kind).alias(c) for c, kind in types.items()), *extra)


def misfits(lines: DataFrame, key: str, types: dict[str, str], lineage: Sequence[str] = ("source_file", "landed_at")) -> DataFrame:
    """Values that ``typed`` turns into NULL although they are not blank, one row each, with their text as written.

    Returns the ``lineage`` columns, ``record_id, column_name, raw_value``.
    Repeated lines give their values again.
    """
    values = [
        F.struct(F.lit(c).alias("column_name"), F.when(_converted(c, kind).isNull() & F.col(c).rlike(r"\S"), F.col(c)).alias("raw_value"))
        for c, kind in types.items() if kind != "string"
    ]
    each = lines.where(F.col(key).isNotNull()).select(*lineage, F.col(key).alias("record_id"), F.explode(F.array(*values)).alias("value"))
    return each.select(*lineage, "record_id", "value.*").where(F.col("raw_value").isNotNull())


def typed_vehicles(landing: DataFrame, lineage: bool = False) -> DataFrame:
    """Vehicle lines typed to the published schema, lines without a device id dropped."""
    return typed(landing, "device_id", VEHICLE_TYPES, ["source_file", "landed_at"] if lineage else [])


def typed_drivers(landing: DataFrame, lineage: bool = False) -> DataFrame:
    """Driver lines typed to the published schema, lines without a driver id dropped."""
    return typed(landing, "driver_id", DRIVER_TYPES, ["source_file", "landed_at"] if lineage else [])


def _latest(attrs: Sequence[str]) -> Column:
    # Newest file first, then the greatest file name, then the greatest
    # attribute tuple (NULL lowest) so that exact ties resolve the same way.
    return F.max(F.struct(F.col("landed_at"), F.col("source_file"), *[F.col(a) for a in attrs])).alias("_best")


def current(lines: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per key from the latest line; ``updated_at`` is that line's ``landed_at``.

    Equivalent to merging the files one by one, oldest first, into a keyed
    table; re-applying a file changes nothing.
    """
    return lines.groupBy(key).agg(_latest(attrs)).select(
        key, *[F.col(f"_best.{a}").alias(a) for a in attrs], F.col("_best.landed_at").alias("updated_at")
    )


def history(lines: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Slowly changing dimension: every distinct version of a key with its validity interval.

    Per key and ``landed_at`` the line chosen as in ``current`` is a candidate
    version; a candidate equal to the previous one (NULL equal to NULL) is not
    a new version.  ``valid_to`` is the next version's ``valid_from``.
    """
    per_file = lines.groupBy(key, "landed_at").agg(
        F.max(F.struct(F.col("source_file"), *[F.col(a) for a in attrs])).alias("_best")
    )
    candidates = per_file.select(key, F.col("landed_at").alias("valid_from"), *[F.col(f"_best.{a}").alias(a) for a in attrs])
    by_time = Window.partitionBy(key).orderBy("valid_from")
    same_as_prev = F.lit(True)
    for a in attrs:
        same_as_prev = same_as_prev & F.lag(F.col(a)).over(by_time).eqNullSafe(F.col(a))
    is_first = F.lag(F.col("valid_from")).over(by_time).isNull()
    versions = candidates.withColumn("_keep", is_first | ~same_as_prev).where("_keep").drop("_keep")
    nxt = F.lead(F.col("valid_from")).over(Window.partitionBy(key).orderBy("valid_from"))
    return versions.select(
        key,
        "valid_from",
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        *attrs,
    )


def changes(versions: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Change capture: one row per attribute that differs between consecutive versions."""
    by_time = Window.partitionBy(key).orderBy("valid_from")
    prev = versions.select(
        key,
        "valid_from",
        *[F.col(a).cast("string").alias(f"new_{a}") for a in attrs],
        *[F.lag(F.col(a)).over(by_time).cast("string").alias(f"old_{a}") for a in attrs],
        F.lag("valid_from").over(by_time).alias("_prev_from"),
    ).where(F.col("_prev_from").isNotNull())
    exploded = prev.select(
        key,
        F.col("valid_from").alias("changed_at"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("column_name"), F.col(f"old_{a}").alias("old_value"), F.col(f"new_{a}").alias("new_value"))
                    for a in attrs
                ]
            )
        ).alias("c"),
    )
    return exploded.select(key, "changed_at", "c.column_name", "c.old_value", "c.new_value").where(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )


def as_of(facts: DataFrame, versions: DataFrame, key: str, time_col: str, how: str = "inner") -> DataFrame:
    """Pair each fact with the version of its key in force at the fact's time.

    The version is the one with ``valid_from <= time < valid_to`` (open-ended
    for the current one).  Facts before the first version, or of keys with no
    version, drop out (or keep NULLs with ``how="left"``).  Versions per key are few, so the range condition is a
    residual filter on an equi-join by key.
    """
    v = versions.withColumnRenamed(key, "_vkey")
    cond = (
        (F.col(key) == F.col("_vkey"))
        & (F.col("valid_from") <= F.col(time_col))
        & (F.col("valid_to").isNull() | (F.col(time_col) < F.col("valid_to")))
    )
    return facts.join(v, cond, how).drop("_vkey")
