"""Consecutive row numbers in a global sort order, without funnelling rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgate.session import storage_root

ID_SHIFT = 33


def number_rows(df: DataFrame, order: Sequence[str], name: str = "row_number") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the order of ``order`` (which must be unique).

    Rows are range-partitioned and sorted on ``order``, so partition ``i``
    holds a contiguous run of the global order.  ``monotonically_increasing_id``
    gives each row its partition and position; partition sizes (one row per
    partition, a bound known in advance) give the offsets.  The numbered rows
    are checkpointed so that both uses see the same partitioning, and the job
    survives lost executors.
    """
    order = list(order)
    storage_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftright("_mid", ID_SHIFT)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), ID_SHIFT)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_mid", "_part", "_pos", "_offset")
    )
