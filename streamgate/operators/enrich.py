"""Joins of readings to dimension tables.

No broadcast hint is forced: dimensions grow with the fleet, so Spark picks
the strategy from their measured size.  Adaptive execution turns a shuffled
join into a broadcast hash join at run time when the dimension side turns out
below ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and keeps the
sort-merge join (with skew splitting) beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(facts: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Add ``columns`` of ``dim`` to ``facts`` by equality on ``key``.

    Every matching dimension row pairs with the fact (repeated keys repeat the
    fact); with ``how="left"`` an unmatched fact is kept once with NULLs.
    """
    right = dim.select(key, *[c for c in columns if c != key])
    return facts.join(right, on=key, how=how)


def breaches(df: DataFrame, value: str, limit: str) -> DataFrame:
    """Rows whose ``value`` is strictly above ``limit``; a NULL limit never breaches."""
    return df.where(F.col(value) > F.col(limit))


def over(value: str, limit: str) -> Column:
    return F.coalesce(F.col(value) > F.col(limit), F.lit(False))
