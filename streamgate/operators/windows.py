"""Forward-looking time-range aggregates per key, split by time bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgate.operators.sequences import HOUR_MICROS


def forward_max(df: DataFrame, key: str, ts: str, value: str, horizon_seconds: int, name: str, width_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``name``: the largest ``value`` of the key's rows with time in ``(ts, ts + horizon]``.

    Rows are grouped by (key, time bucket); each row is also copied, as a
    look-ahead halo, into the previous bucket when it lies within ``horizon``
    of its bucket's start, so a range window inside the bucket sees every row
    it needs.  Requires ``horizon`` no longer than the bucket width.
    """
    horizon = horizon_seconds * 1_000_000
    us = F.unix_micros(F.col(ts))
    base = df.withColumn("_us", us).withColumn("_bucket", F.floor(F.col("_us") / F.lit(width_micros)))
    halo = base.where(F.col("_us") - F.col("_bucket") * F.lit(width_micros) < F.lit(horizon)).withColumn(
        "_bucket", F.col("_bucket") - 1
    ).withColumn("_halo", F.lit(True))
    both = base.withColumn("_halo", F.lit(False)).unionByName(halo)
    w = Window.partitionBy(key, "_bucket").orderBy("_us").rangeBetween(1, horizon)
    return both.withColumn(name, F.max(value).over(w)).where(~F.col("_halo")).drop("_us", "_bucket", "_halo")
