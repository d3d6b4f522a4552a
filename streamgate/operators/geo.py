"""Spatial operators: geometric median by distributed Weiszfeld steps and grid density clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgate.operators.components import connected_components
from streamgate.session import storage_root


def geometric_median(
    points: DataFrame,
    group: str,
    x: str,
    y: str,
    max_steps: int = 1000,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Per group, the point minimising the sum of Euclidean distances to the group's points.

    Repeated points are first collapsed into weights.  Each Weiszfeld step is
    one aggregation over all points against the current estimates (one row per
    group), so no group's points are ever gathered in one place; steps stop
    when no estimate moves more than ``tolerance``.  Points that lie on the
    estimate hold it there with their weight: it stays if the others pull less
    than that, and moves by the rest of their pull otherwise.  Rows whose group
    is NULL form a group.  Estimates that still move after ``max_steps`` raise
    an error.  Returns ``group, points, est_<x>, est_<y>``.
    """
    storage_root(points.sparkSession)
    weighted = points.groupBy(group, x, y).agg(F.count(F.lit(1)).alias("_w")).checkpoint()
    est = weighted.groupBy(F.col(group).alias("_group")).agg(
        F.sum("_w").alias("points"),
        F.percentile_approx(x, 0.5, 10_000).cast("double").alias("_ex"),
        F.percentile_approx(y, 0.5, 10_000).cast("double").alias("_ey"),
    ).checkpoint()
    dx, dy = F.col(x) - F.col("_ex"), F.col(y) - F.col("_ey")
    distance = F.sqrt(dx * dx + dy * dy)
    inverse = F.when(distance > 1e-15, F.col("_w") / distance)
    pull = F.sqrt(F.col("_px") * F.col("_px") + F.col("_py") * F.col("_py"))
    free = F.greatest(F.lit(0.0), 1 - F.col("_held") / pull)
    for _ in range(max_steps):
        joined = weighted.join(est, F.col(group).eqNullSafe(F.col("_group")))
        step = joined.groupBy("_group", "points", "_ex", "_ey").agg(
            F.sum(inverse * dx).alias("_px"),
            F.sum(inverse * dy).alias("_py"),
            F.sum(inverse).alias("_all"),
            F.sum(F.when(distance <= 1e-15, F.col("_w")).otherwise(0)).alias("_held"),
        )
        move = lambda p: F.when(pull > 0, free * F.col(p) / F.col("_all")).otherwise(0.0)
        moved = step.select(
            "_group",
            "points",
            (F.col("_ex") + move("_px")).alias("_ex"),
            (F.col("_ey") + move("_py")).alias("_ey"),
            F.greatest(F.abs(move("_px")), F.abs(move("_py"))).alias("_move"),
        ).checkpoint()
        est = moved.drop("_move")
        largest = moved.agg(F.max("_move")).first()[0]
        if largest is None or largest <= tolerance:
            return est.select(F.col("_group").alias(group), "points", F.col("_ex").alias(f"est_{x}"), F.col("_ey").alias(f"est_{y}"))
    raise RuntimeError(f"some estimates still move by {largest} after {max_steps} steps")


def grid_density_clusters(
    points: DataFrame,
    x: str,
    y: str,
    cell: float,
    min_points: int,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Grid-based density clustering: dense cells joined with their dense neighbours.

    Points fall into square cells of side ``cell``; a cell with at least
    ``min_points`` points is dense; dense cells that touch (8 neighbours) form
    one cluster, whatever its extent.
    Returns one row per dense cell with ``cluster_id`` and its point count;
    points in sparse cells are noise.
    """
    storage_root(points.sparkSession)
    cells = points.select(
        F.floor(F.col(x) / F.lit(cell)).cast("long").alias("cx"),
        F.floor(F.col(y) / F.lit(cell)).cast("long").alias("cy"),
        *extra,
    )
    dense = cells.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_points)
    dense = dense.withColumn("label", F.col("cx") * F.lit(1 << 31) + F.col("cy")).checkpoint()
    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    touching = (
        dense.select("label", (F.col("cx")).alias("x"), F.col("cy").alias("y"), F.explode(around).alias("o"))
        .select("label", (F.col("x") + F.col("o.dx")).alias("cx"), (F.col("y") + F.col("o.dy")).alias("cy"))
        .join(dense.select("cx", "cy", F.col("label").alias("next")).hint("merge"), ["cx", "cy"])
    )
    clusters = connected_components(touching.select("label", "next")).withColumnRenamed("node", "label")
    return dense.join(clusters.hint("merge"), "label", "left").select("cx", "cy", "n", F.coalesce("component", "label").alias("cluster_id"))
