"""Exact search for the vectors with the largest inner product, in an M-tree of pages.

Each vector belongs to the nearest of a few pivots, and rows in order of pivot
and distance to it are cut into pages.  A page keeps a centre with a covering
radius and the range of its distances to the pivot.  Pages are visited best
bound first; the stored distances rule most of them out before any distance to
their centre, and the triangle inequality rules out more before their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgate.llm.tables import read_table
from streamgate.session import stored

_FOUND = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that is null, empty or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    usable = (F.size(doubles) > 0) & F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * scale)))


def _matrix(column) -> np.ndarray:
    """The rows of a list column whose lists are equally long."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float64), b.astype(np.float64)
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _nearest_pivot(pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                far = _distances(_matrix(part.column(1)), pivots)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(far.argmin(1).astype(np.int32)), pa.array(far.min(1))], names=["vec_id", "vector", "pivot", "distance"]
                )

    return assign


class Page:
    """A leaf of the tree: some vectors of one pivot, with what bounds their inner products."""

    def __init__(self, pivot: int, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.pivot, self.ids, self.vectors = pivot, ids, vectors
        self.nearest, self.farthest = distances.min(), distances.max()
        self.centre = vectors.mean(0)
        self.radius = _distances(vectors, self.centre[None])[:, 0].max()
        self.longest = np.sqrt((vectors.astype(np.float64) ** 2).sum(1).max())


def _search(pivots: np.ndarray, shared, k: int, page_rows: int):
    """Search the pages of one partition for every query of a block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, floors = shared.value
        pages = []
        for batch in batches:
            ids, vectors, owners, far = batch.column(0).to_numpy(), _matrix(batch.column(1)), batch.column(2).to_numpy(), batch.column(3).to_numpy()
            for pivot in np.unique(owners):
                mine = np.flatnonzero(owners == pivot)
                pages += [Page(pivot, ids[x], vectors[x], far[x]) for x in np.split(mine, range(page_rows, len(mine), page_rows))]
        if not pages or not len(query_ids):
            return
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
        to_pivot = _distances(queries, pivots)[:, [p.pivot for p in pages]]
        # No vector of a page is nearer to the query than this, whatever the centre.
        gap = np.maximum(0, np.maximum(to_pivot - [p.farthest for p in pages], np.array([p.nearest for p in pages]) - to_pivot))
        longest = np.array([p.longest for p in pages])
        bounds = np.minimum((lengths[:, None] ** 2 + longest**2 - gap**2) / 2, lengths[:, None] * longest)
        centres, radii = np.array([p.centre for p in pages]), np.array([p.radius for p in pages])
        slack = 1 + 1e-9 * lengths * longest.max()
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for q, query in enumerate(queries):
            best_ids, best, floor = np.empty(0, np.int64), np.empty(0, np.int64), floors[q]
            open_pages = np.flatnonzero(bounds[q] + slack[q] >= floor)
            by_centre = np.minimum(bounds[q, open_pages], centres[open_pages] @ query + lengths[q] * radii[open_pages])
            for at in np.argsort(-by_centre, kind="stable"):
                if by_centre[at] + slack[q] < floor:
                    break
                page = pages[open_pages[at]]
                scores = page.vectors @ query
                good = (scores >= floor) & (page.ids != query_ids[q])
                best_ids, best = np.concatenate([best_ids, page.ids[good]]), np.concatenate([best, scores[good]])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
                if len(best) == k:
                    floor = max(floor, best[-1])
            out.append((np.full(len(best), query_ids[q]), best_ids, best))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return search


def largest_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 64, sample_rows: int = 2_000, query_block: int = 10_000, page_rows: int = 256
) -> DataFrame:
    """The ``k`` largest inner products of every query with the vectors of other ids, exactly.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; rows
    with a null in either take no part, and vectors meet only those of the same
    length.  Returns ``query_id, rank, vec_id, score``, ties to the smaller id,
    fewer rows where there are fewer candidates.  Rows that repeat an id are all
    candidates; of queries that repeat one, the smallest vector is searched.
    Scores must fit into a long.

    Pivots and a first lower limit for each query come from a sample of at most
    ``sample_rows`` vectors; every vector is indexed.  Queries go to the pages in
    blocks of about ``query_block``, which bounds what is sent to a task.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    vectors, queries = vectors.where(usable).select("vec_id", "vector"), queries.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = stored(queries, "queries")
    results = spark.createDataFrame([], _FOUND)
    for width, count in ((row[0], row[1]) for row in queries.groupBy(F.size("vector")).count().collect()):
        alike = vectors.where(F.size("vector") == width)
        sample = alike.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
        sample_ids, sampled = sample["vec_id"].to_numpy(), _matrix(sample["vector"])
        chosen = sampled[:pivots]
        placed = alike.mapInArrow(_nearest_pivot(chosen), "vec_id long, vector array<long>, pivot int, distance double")
        placed = stored(placed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance"), "pages")
        blocks = -(-count // query_block)
        for block in range(blocks):
            some = queries.where((F.size("vector") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
            if not some.num_rows:
                continue
            ids, asked = some["vec_id"].to_numpy(), _matrix(some["vector"])
            scores = [np.sort((sampled @ query)[sample_ids != i])[::-1] for i, query in zip(ids, asked)]
            floors = np.array([s[k - 1] if len(s) >= k else np.iinfo(np.int64).min for s in scores], np.int64)
            shared = spark.sparkContext.broadcast((ids, asked, floors))
            results = results.unionByName(placed.mapInArrow(_search(chosen, shared, k, page_rows), _FOUND))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    return largest_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
