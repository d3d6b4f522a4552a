"""Hard negatives for contrastive training: rows of another label that score close to an anchor's best matches.

Every vector keeps its angles to a few reference directions.  By the triangle
inequality on the sphere, the angle between two vectors lies between the
difference and the sum of their angles to any direction.  The cosines of these
limits, times the lengths, bound the score of an anchor with a whole page of
vectors, and only pages that reach into a window of wanted scores are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgate.llm.vector_search import whole_components
from streamgate.session import stored

_FOUND = "anchor_id long, slot int, vec_id long, score long"
_NO_LIMIT = np.iinfo(np.int64).max // 4


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """List columns as rows of equal width, shorter ones filled with zeros."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < ends[:, None]] = values
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(1))


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles to each direction; a vector without length counts as upright to all."""
    cosines = vectors @ directions.T / np.maximum(_lengths(vectors), 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where all sums fit, which is faster."""
    if np.abs(anchors).max() * np.abs(vectors).max() * float(vectors.shape[1]) < 2**53:
        return (anchors.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return anchors @ vectors.T


def spread_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` directions of a sample, each as far as possible from those before it."""
    unit = sample[_lengths(sample) > 0].astype(np.float64)
    if not len(unit):
        return np.zeros((0, sample.shape[1]))
    unit /= _lengths(unit)[:, None]
    chosen = [0]
    nearest = unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


@dataclass
class Pages:
    """The vectors of one slice in pages of similar direction, with the range of their lengths and of each angle."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    angles: tuple[np.ndarray, np.ndarray]
    lengths: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, directions: np.ndarray, page_rows: int) -> Pages:
        angles, lengths = _angles(vectors, directions), _lengths(vectors)
        if angles.shape[1]:
            home = angles.argmin(1)
            order = np.lexsort((angles[np.arange(len(home)), home], home))
            ids, labels, vectors, angles, lengths = (x[order] for x in (ids, labels, vectors, angles, lengths))
        starts = np.arange(0, len(ids), page_rows)
        low, high = ((f.reduceat(angles, starts, axis=0), f.reduceat(lengths, starts)) for f in (np.minimum, np.maximum))
        return cls(ids, labels, vectors, starts, (low[0], high[0]), (low[1], high[1]))

    def bounds(self, anchors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each anchor can have with each page."""
        own, size = _angles(anchors, directions)[:, None, :], _lengths(anchors)[:, None]
        (low, high), (short, long) = self.angles, self.lengths
        near = np.maximum(low - own, own - high).max(2, initial=0)
        far = np.minimum(own + high, 2 * np.pi - own - low).min(2, initial=np.pi)
        least, most = np.cos(far), np.cos(near)
        least, most = size * np.where(least > 0, short, long) * least, size * np.where(most > 0, long, short) * most
        slack = 1 + 1e-6 * size * long  # covers the rounding of angles and cosines
        return least - slack, most + slack


def _best(found: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of rows (window, id, score), the first ``k`` of each window by score and id, and which of them is a window's last place."""
    window, ids, scores = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((ids, -scores, window))
    window = window[order]
    first = np.concatenate([[0], np.flatnonzero(window[1:] != window[:-1]) + 1]) if len(window) else np.empty(0, np.int64)
    rank = np.arange(len(window)) - np.repeat(first, np.diff(np.append(first, len(window))))
    kept = rank < k
    return np.array([window[kept], ids[order][kept], scores[order][kept]]), rank[kept] == k - 1


def _search_pages(pages: Pages, directions: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
    """The best ``k`` rows for each anchor and window of scores; ``low`` rises as better rows are found."""
    low, slots = low.copy(), low.shape[1]
    least, most = pages.bounds(anchors, directions)
    best = np.empty((3, 0), np.int64)
    for page in np.argsort(-most.max(0), kind="stable"):
        reached = ((most[:, page, None] >= low) & (least[:, page, None] <= high)).any(1)
        asked = np.flatnonzero(reached)
        if not len(asked):
            continue
        rows = slice(pages.starts[page], pages.starts[page + 1] if page + 1 < len(pages.starts) else None)
        scores = _scores(anchors[asked], pages.vectors[rows])
        wanted = (pages.labels[rows] == anchor_labels[asked, None]) == same_label
        wanted &= pages.ids[rows] != anchor_ids[asked, None]
        found = [best]
        for slot in range(slots):
            a, v = np.nonzero(wanted & (scores >= low[asked, slot, None]) & (scores <= high[asked, slot, None]))
            if len(a):
                found.append(np.array([asked[a] * slots + slot, pages.ids[rows][v], scores[a, v]]))
        if len(found) > 1:
            best, last = _best(found, k)
            low.ravel()[best[0][last]] = best[2][last]
    return best


def _search_slices(directions: np.ndarray, width: int, page_rows: int, anchor_rows: int, k: int, same_label: bool):
    """Search the slices of one partition: a slice's vectors come first, then the anchors, which only pass through."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, current, held = None, None, []
        for batch in batches:
            slices, is_anchor = batch.column("slice").to_numpy(), batch.column("is_anchor").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((slices[1:] != slices[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, batch.num_rows]):
                if end == start:
                    continue
                if slices[start] != current:
                    pages, current, held = None, slices[start], []
                part = batch.slice(start, end - start)
                ids, labels, vectors = part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), width)
                if not is_anchor[start]:
                    held.append((ids, labels, vectors))
                    continue
                if pages is None and held:
                    pages, held = Pages.of(*(np.concatenate(c) for c in zip(*held)), directions, page_rows), []
                if pages is None:
                    continue
                slots = max(1, int(part.column("low").value_lengths().to_numpy().max()))
                # Anchors with fewer windows get empty ones.
                low, high = (_matrix(part.column(c), slots) for c in ("low", "high"))
                missing = np.arange(slots) >= part.column("low").value_lengths().to_numpy()[:, None]
                low[missing], high[missing] = _NO_LIMIT, -_NO_LIMIT
                for i in range(0, len(ids), anchor_rows):
                    some = slice(i, i + anchor_rows)
                    window, found, scores = _search_pages(pages, directions, ids[some], labels[some], vectors[some], low[some], high[some], k, same_label)
                    columns = [ids[some][window // slots], (window % slots).astype(np.int32), found, scores]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "slot", "vec_id", "score"])

    return search


def _top_rows(vectors: DataFrame, anchors: DataFrame, directions: np.ndarray, width: int, slices: int, k: int, same_label: bool, page_rows: int = 256, anchor_rows: int = 256) -> DataFrame:
    """For each anchor and each of its windows ``low`` to ``high``, the first ``k`` rows with the same label or with others.

    Vectors are dealt to slices once; all anchors visit every slice.  A slice gives at most ``k`` rows for a window.
    """
    none = F.lit(None).cast("array<long>")
    candidates = vectors.select(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(slices)).cast("int").alias("slice"), F.lit(False).alias("is_anchor"), "vec_id", "label", "vector", none.alias("low"), none.alias("high"))
    visits = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(True).alias("is_anchor"), "vec_id", "label", "vector", "low", "high")
    dealt = candidates.unionByName(visits).repartition(slices, "slice").sortWithinPartitions("slice", "is_anchor")
    found = dealt.mapInArrow(_search_slices(directions, width, page_rows, anchor_rows, k, same_label), _FOUND)
    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
    vector_col: str = "embedding", slice_rows: int = 250_000, sample_rows: int = 1_000, directions: int = 16,
) -> DataFrame:
    """Negatives for each anchor and positive, as scored against each other: hard ones, but not as close as the positive.

    ``rows`` has ``vec_id``, ``label`` and a vector.  Components are multiplied
    by 256 and rounded down, and the score of two rows is the inner product.
    An anchor, for which the condition ``is_anchor`` holds, has as positives its
    ``positives`` best rows of the same label.  For each of these, its negatives
    are the ``negatives`` best rows of other labels whose score is between
    ``least_percent`` and ``most_percent`` of the positive's.  Ties go to the
    smaller id.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; there are fewer rows where fewer qualify.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part.  Shorter vectors count as filled up with zeros.
    Of anchors that repeat an id one is searched, and all rows of other ids are candidates.
    Scores must fit into a long.  Other columns are ignored.

    Reference directions come from ``sample_rows`` vectors; they only change how
    much can be skipped.  One task holds about ``slice_rows`` vectors.
    """
    usable = rows.select("vec_id", F.col("label").cast("long").alias("label"), whole_components(F.col(vector_col)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    usable = stored(usable.dropna(subset=["vec_id", "label", "vector"]), "vectors")
    count, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()["vector"].combine_chunks()
    chosen = spread_directions(_matrix(sample, width), directions)
    slices = max(usable.sparkSession.sparkContext.defaultParallelism, -(-count // slice_rows))

    anchors = usable.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    all_scores = [F.array(F.lit(limit).cast("long")).alias(name) for name, limit in (("low", -_NO_LIMIT), ("high", _NO_LIMIT))]
    best = _top_rows(usable, anchors.select("*", *all_scores), chosen, width, slices, positives, True)
    best = stored(best.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score")
    low, high = F.ceil(score * least_percent / F.lit(100).cast("decimal(3,0)")), F.floor(score * most_percent / F.lit(100).cast("decimal(3,0)"))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("place", low.cast("long").alias("low"), high.cast("long").alias("high")))).alias("windows"))
    asked = anchors.join(windows, "vec_id").select("vec_id", "label", "vector", F.col("windows.low").alias("low"), F.col("windows.high").alias("high"))
    found = _top_rows(usable, asked, chosen, width, slices, negatives, False)
    found = found.select("anchor_id", (F.col("slot") + 1).alias("place"), F.col("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(best, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
