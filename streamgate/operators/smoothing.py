"""Exponentially weighted moving average per key, split by time bucket.

The recurrence ``e_n = a x_n + (1 - a) e_(n-1)`` (with ``e_1 = x_1``) is
sequential, so it runs in two Arrow-batched passes instead of one window over
a whole key:

1. inside each (key, bucket), in order, the local average ``L_j`` started from
   zero and the decay ``(1 - a)^j``;
2. per key, over one summary row per bucket (computed by Spark from the rows),
   the average carried into each bucket; then ``e_j = (1 - a)^j * carry + L_j``.

The first pass is bounded by the bucket width; the second touches one row per
bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _local_pass(key: str, value: str, alpha: float):
    decay = 1.0 - alpha

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        level, power = 0.0, 1.0
        for pdf in batches:
            keys = list(zip(pdf[key].tolist(), pdf["_bucket"].tolist()))
            xs = pdf[value].to_numpy(dtype=float)
            local = np.empty(len(pdf))
            powers = np.empty(len(pdf))
            for i, k in enumerate(keys):
                if k != current:
                    current, level, power = k, 0.0, 1.0
                level = decay * level + alpha * xs[i]
                power *= decay
                local[i] = level
                powers[i] = power
            yield pdf.assign(_local=local, _pow=powers)

    return run


def _carry_pass(alpha: float):
    decay = 1.0 - alpha

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bucket")
        carries = np.empty(len(pdf))
        carry = None
        for i, (m, last, first) in enumerate(zip(pdf["_m"], pdf["_last_local"], pdf["_first_x"])):
            if carry is None:
                carry = float(first)
            carries[i] = carry
            carry = decay**m * carry + last
        return pdf[["_key", "_bucket"]].assign(_carry=carries)

    return run


def ewma(df: DataFrame, key: str, order: str, value: str, alpha: float, bucket: Column, name: str = "ewma") -> DataFrame:
    """Add ``name``, the exponentially weighted average of ``value`` per ``key`` in ``order``.

    ``order`` must be unique within a key and ``value`` non-NULL.
    """
    b = df.withColumn("_bucket", bucket.cast("long"))
    schema = T.StructType(b.schema.fields + [T.StructField("_local", T.DoubleType()), T.StructField("_pow", T.DoubleType())])
    local = (
        b.repartition(key, "_bucket")
        .sortWithinPartitions(key, "_bucket", order)
        .mapInPandas(_local_pass(key, value, alpha), schema)
    )
    # Per-bucket summary from the rows themselves (not from the Python pass,
    # which then runs once): its size, first value and final local average,
    # L_m = a * sum_k x_k (1 - a)^(m - k), whose weights never exceed one.
    in_bucket = Window.partitionBy(key, "_bucket")
    ranked = b.withColumn("_k", F.row_number().over(in_bucket.orderBy(order))).withColumn(
        "_m", F.count(F.lit(1)).over(in_bucket)
    )
    summary = ranked.groupBy(key, "_bucket").agg(
        F.max("_m").alias("_m"),
        (F.lit(alpha) * F.sum(F.col(value) * F.pow(F.lit(1.0 - alpha), F.col("_m") - F.col("_k")))).alias("_last_local"),
        F.min(F.struct(F.col(order), F.col(value)))[value].cast("double").alias("_first_x"),
    ).withColumnRenamed(key, "_key")
    carry_schema = "_key string, _bucket long, _carry double"
    carries = summary.groupBy("_key").applyInPandas(_carry_pass(alpha), carry_schema).withColumnRenamed("_key", key)
    return (
        local.join(carries, [key, "_bucket"])
        .withColumn(name, F.col("_pow") * F.col("_carry") + F.col("_local"))
        .drop("_bucket", "_local", "_pow", "_carry")
    )
