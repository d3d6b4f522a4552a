"""Exact percentiles that scale with rows, through a per-group value histogram.

``percentile`` buffers every value of a group in one task.  Here rows are
first counted per (group, value) with partial aggregation, so a group costs
one row per distinct value (readings carry one decimal, so a speed group has
at most a few thousand), and the ranks are found with a running count over
that histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _holds_rank(k):
    """The histogram row whose value occupies sorted rank ``k``."""
    return (F.col("_cum") - F.col("_c") < k) & (k <= F.col("_cum"))


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, probabilities: dict[str, float], count_name: str = "readings"
) -> DataFrame:
    """Per group: row count and, for each ``name -> p``, the p-quantile of ``value``.

    The quantile interpolates linearly between the sorted values at ranks
    ``floor(h)`` and ``ceil(h)``, where ``h = 1 + p (n - 1)``, with the
    fraction taken from ``p (n - 1)`` so the result is bit-for-bit the usual
    0-based formula.  NULL values are not counted towards the quantiles.
    """
    groups = list(groups)
    counted = df.groupBy(*groups).agg(F.count(F.lit(1)).alias(count_name))
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    aggs = []
    for name, p in probabilities.items():
        h = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(h) + 1, F.ceil(h) + 1
        hist = hist.withColumn(f"_{name}_h", h)
        aggs += [
            F.max(F.when(_holds_rank(lo), F.col(value))).alias(f"_{name}_lo"),
            F.max(F.when(_holds_rank(hi), F.col(value))).alias(f"_{name}_hi"),
            F.max(f"_{name}_h").alias(f"_{name}_h"),
        ]
    picked = hist.groupBy(*groups).agg(*aggs)
    out = picked.select(
        *groups,
        *[
            (F.col(f"_{n}_lo") + (F.col(f"_{n}_h") - F.floor(F.col(f"_{n}_h"))) * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
            for n in probabilities
        ],
    )
    same_group = [counted[g].eqNullSafe(out[g]) for g in groups]
    return counted.join(out, same_group, "left").select(*(counted[g] for g in groups), count_name, *probabilities.keys())
