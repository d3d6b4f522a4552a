"""Named data-quality rules: validity, drop and warn actions, quarantine and metrics.

Rule predicates keep SQL's three values apart until routing: a row is *valid*
when the predicate is TRUE, *rejected* when it is FALSE and *undetermined*
when it is NULL (a missing measurement that no other check condemns).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgate.functions.numeric import on_globe

# Inclusive bounds of the validity rule.
SPEED_RANGE = (0.0, 220.0)
TEMP_RANGE = (40.0, 200.0)
LAT_RANGE = (-90.0, 90.0)
LON_RANGE = (-180.0, 180.0)


@dataclass(frozen=True)
class Rule:
    """A named predicate on one table with an action: ``drop`` removes failing rows, ``warn`` counts them."""

    name: str
    table: str
    action: str
    predicate: Column


def valid_reading() -> Column:
    """Validity V of a reading: TRUE, FALSE or NULL.

    ``device_id`` and ``ts`` present, ``speed`` in [0, 220] and ``engine_temp``
    in [40, 200].  NaN compares above every number, so it fails.  A NULL speed
    or temperature leaves V NULL unless another term is FALSE.
    """
    return (
        F.col("device_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("speed").between(*SPEED_RANGE)
        & F.col("engine_temp").between(*TEMP_RANGE)
    )


def plausible_location() -> Column:
    return on_globe(F.col("latitude"), F.col("longitude"))


def reading_rules() -> list[Rule]:
    return [
        Rule("valid_record", "telemetry", "drop", valid_reading()),
        Rule("plausible_location", "telemetry", "warn", plausible_location()),
    ]


def has_key(key: str) -> Column:
    return F.col(key).isNotNull()


def reject_reason(include_unknown: bool = False) -> Column:
    """The first failing check of a rejected reading, in rule order.

    The last branch is a catch-all: a NULL speed with temperature 999 is
    ``temp_out_of_range``.  With ``include_unknown`` the undetermined rows get
    ``missing_speed`` or ``missing_temp`` instead.
    """
    speed, temp = F.col("speed"), F.col("engine_temp")
    reason = (
        F.when(F.col("device_id").isNull(), "null_device_id")
        .when(F.col("ts").isNull(), "bad_timestamp")
        .when((speed < SPEED_RANGE[0]) | (speed > SPEED_RANGE[1]) | F.isnan(speed), "speed_out_of_range")
    )
    if not include_unknown:
        return reason.otherwise("temp_out_of_range")
    return (
        reason.when((temp < TEMP_RANGE[0]) | (temp > TEMP_RANGE[1]) | F.isnan(temp), "temp_out_of_range")
        .when(speed.isNull(), "missing_speed")
        .otherwise("missing_temp")
    )


def keep_valid(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Drop action: keep rows whose predicate is TRUE (FALSE and NULL both go)."""
    predicate = valid_reading() if predicate is None else predicate
    return df.where(F.coalesce(predicate, F.lit(False)))


def quarantine(df: DataFrame, include_unknown: bool = False) -> DataFrame:
    """Rejected readings with ``reject_reason``.

    By default only rows whose validity is FALSE are quarantined; rows with
    NULL validity appear neither here nor in the clean table.  With
    ``include_unknown`` those are quarantined too.
    """
    v = valid_reading()
    condition = ~F.coalesce(v, F.lit(False)) if include_unknown else ~v
    return df.where(condition).withColumn("reject_reason", reject_reason(include_unknown))


def validity_state(predicate: Column | None = None) -> Column:
    """'valid', 'rejected' or 'undetermined' for each row."""
    predicate = valid_reading() if predicate is None else predicate
    return F.when(predicate, "valid").when(~predicate, "rejected").otherwise("undetermined")


def rule_counts(df: DataFrame, rules: Sequence[Rule], scopes: Sequence[Column | None] | None = None) -> DataFrame:
    """Pass and fail counts of each rule over ``df`` in one aggregate pass.

    ``passed`` counts rows whose predicate is TRUE; ``failed`` the rest (FALSE
    or NULL).  ``scopes`` optionally restricts, per rule, the rows it is judged on.
    """
    scopes = list(scopes) if scopes is not None else [None] * len(rules)
    aggs = []
    for i, (rule, scope) in enumerate(zip(rules, scopes)):
        in_scope = F.lit(True) if scope is None else F.coalesce(scope, F.lit(False))
        ok = F.coalesce(rule.predicate, F.lit(False))
        aggs.append(F.count_if(in_scope & ok).alias(f"p{i}"))
        aggs.append(F.count_if(in_scope & ~ok).alias(f"f{i}"))
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{r.name}', '{r.table}', '{r.action}', p{i}, f{i}" for i, r in enumerate(rules))
    return counted.selectExpr(f"stack({len(rules)}, {stack}) as (rule_name, table_name, action, passed, failed)")
