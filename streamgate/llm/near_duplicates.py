"""Similarity join on word n-gram sets, with trees over count vectors.

Every document is a set of word n-grams, hashed.  Hashing the n-grams into a
few groups and counting them makes the document a point; two sets cannot share
more n-grams than the sum of the smaller count in each group.  Trees of such
points, whose nodes keep the largest count of each group below them, find the
pairs that could be similar enough, and those are verified on the full sets.

Which documents meet in one tree follows from the number of n-grams in which two
similar sets can differ.  Every set is dealt by hash into more blocks than that,
so two similar sets have at least one block whose n-grams are all the same.
Passages that many documents share make no whole block equal as long as the
rest differs, so documents that are not similar hardly ever meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.llm.tables import read_table
from streamgate.operators.components import connected_components
from streamgate.session import stored

#: Groups that n-grams are counted in, and how many of them count as one in the first, cheaper comparison.
GROUPS, FOLD = 512, 4
_MOST = 255
#: Blocks are compared in so many passes, each over its share of them, so that only one share is shuffled at a time.
BLOCK_PASSES = 4
_SETS = "doc_id long, node long, n long, counts binary, blocks array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct runs of ``width`` words.

    Words are what lies between ASCII white space, with A-Z in lower case.  A
    text with fewer words is one run; one without words has none.
    """
    from pandas.util import hash_array

    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - width + 1 + i])
    return np.unique(runs)


def _node(grams: np.ndarray) -> int:
    """One 64-bit name for a set: equal sets have equal names."""
    return int(_mixed(np.array([_mixed(grams ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


@cache
def _size_classes(percent: int, largest: int) -> np.ndarray:
    """Where classes of set sizes begin; similar enough sets are of one class or of two neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(int(starts[-1] * max(100 / percent, 1.1)) + 1)
    return np.array(starts)


def equal_blocks(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """For each sorted n-gram set the codes of its blocks, of which every other set that is similar enough shares at least one.

    A set of a class and one at least as large differ in at most ``most``
    n-grams if they are similar enough, so more blocks than that leave one
    equal in both.  A few blocks more make up for those without n-grams, which
    tell nothing; only a set with too many of these has codes for them too.
    Each set is dealt out as its class asks for and as the one below does.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = _size_classes(percent, 1 << int(sizes.max(initial=1)).bit_length())
    own = np.searchsorted(starts, sizes, "right") - 1
    grams, owner = np.concatenate([*sets, np.empty(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    codes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for size_class in (own, own - 1):
        most = np.where(size_class < 0, 0, (starts[size_class + 1] - 1) * (100 - percent) // percent)
        spare = 1 + most // 8
        count, name = (most + 1 + spare).astype(np.uint64), size_class.astype(np.uint64) << np.uint64(32)
        used = (most > 0)[owner]  # of the others, only equal sets are similar
        values, of = grams[used], owner[used]
        if not len(values):
            continue
        blocks = ((values >> np.uint64(32)) * count[of]) >> np.uint64(32)
        first = np.concatenate([[0], np.flatnonzero((blocks[1:] != blocks[:-1]) | (of[1:] != of[:-1])) + 1])
        codes.append(_mixed(np.add.reduceat(values, first) + _mixed(blocks[first] + name[of[first]])))
        owners.append(of[first])
        filled = np.bincount(of[first], minlength=len(sets))
        for one in np.flatnonzero((filled > 0) & (count.astype(np.int64) - filled > spare)):
            empty = np.setdiff1d(np.arange(count[one], dtype=np.uint64), blocks[first[of[first] == one]])
            codes.append(_mixed(_mixed(empty + name[one])))
            owners.append(np.full(len(empty), one))
    codes, owners = np.concatenate(codes), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.split(codes[order], np.cumsum(np.bincount(owners, minlength=len(sets)))[:-1]) if len(sets) else []


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)))


def _describe(width: int, percent: int, what: str):
    """Turn texts into the rows of _SETS, or into whole n-gram sets."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [shingles(value.as_py(), width) for value in part.column(1)]
                nodes = pa.array([_node(s) for s in sets], pa.int64())
                if what == "grams":
                    yield pa.RecordBatch.from_arrays([nodes, _lists(sets)], names=["node", "grams"])
                    continue
                counts = [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets]
                counts = [np.minimum(c, _MOST).astype(np.uint8).tobytes() for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), nodes, pa.array([len(s) for s in sets], pa.int64()), pa.array(counts, pa.binary()), _lists(equal_blocks(sets, percent))],
                    names=["doc_id", "node", "n", "counts", "blocks"],
                )

    return describe


class CountTree:
    """A packed R-tree over count vectors: nodes of 32 neighbours in order of size, with their largest count in each group."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, fanout: int = 32):
        self.counts, self.sizes, self.fanout = counts, sizes, fanout
        self.folded = counts.reshape(len(counts), -1, FOLD).sum(2)
        self.order = np.lexsort((self.folded.argmax(1), sizes))
        self.levels = [(self.folded[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > fanout:
            tops, least = self.levels[-1]
            starts = np.arange(0, len(least), fanout)
            self.levels.append((np.maximum.reduceat(tops, starts), np.minimum.reduceat(least, starts)))

    def search(self, one: int, percent: int) -> np.ndarray:
        """Points that could share enough with a given one, those with the largest bound first."""
        size = self.sizes[one]
        at = np.arange(len(self.levels[-1][1]))
        for level in range(len(self.levels) - 1, -1, -1):
            tops, least = self.levels[level]
            at = at[np.minimum(tops[at], self.folded[one]).sum(1) * (100 + percent) >= percent * (size + least[at])]
            if level:
                at = (at[:, None] * self.fanout + np.arange(self.fanout)).ravel()
                at = at[at < len(self.levels[level - 1][1])]
        found = self.order[at]
        bound = np.minimum(self.counts[found], self.counts[one]).sum(1)
        near = np.flatnonzero(bound * (100 + percent) >= percent * (size + self.sizes[found]))
        return found[near[np.argsort(-bound[near], kind="stable")]]


def _tree(table: pa.Table) -> CountTree:
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8).reshape(-1, GROUPS).astype(np.int32)
    counts[counts == _MOST] = 2**31 // GROUPS - 1  # a full counter bounds nothing
    return CountTree(counts, table["n"].to_numpy())


def _across(sides: np.ndarray, one: int, near: np.ndarray) -> np.ndarray:
    """Within one page (side 0) all pairs count; between two pages only those of different sides."""
    return near[near != one] if sides[one] == 0 else near[sides[near] != sides[one]]


def _with_neighbours(percent: int):
    """Keep the points of a tree that have a possible partner in it."""

    def keep(table: pa.Table) -> pa.Table:
        tree, sides = _tree(table), table["side"].to_numpy()
        kept = np.zeros(len(sides), bool)
        for one in range(len(sides)):
            if not kept[one]:
                near = _across(sides, one, tree.search(one, percent))
                kept[near] = True
                kept[one] = len(near) > 0
        return table.filter(pa.array(kept))

    return keep


def _links(percent: int):
    """Links that join the sets of one tree into groups; pairs that others already connect need no check."""

    def links(table: pa.Table) -> pa.Table:
        tree, nodes, sides = _tree(table), table["node"].to_numpy(), table["side"].to_numpy()
        grams = table["grams"].combine_chunks()
        values, ends = grams.values.to_numpy(), grams.offsets.to_numpy()
        group, found = np.arange(len(nodes)), []
        for one in tree.order.tolist():
            near = _across(sides, one, tree.search(one, percent))
            near = near[group[near] != group[one]]
            own = values[ends[one] : ends[one + 1]]
            while len(near):
                other, near = near[0], near[1:]
                shared = len(np.intersect1d(own, values[ends[other] : ends[other + 1]], assume_unique=True))
                if 100 * shared >= percent * (tree.sizes[one] + tree.sizes[other] - shared):
                    found.append((nodes[one], nodes[other]))
                    group[group == group[other]] = group[one]
                    near = near[group[near] != group[one]]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return links


def _small_or_merged(rows: DataFrame, most_rows: int) -> DataFrame:
    """Broadcast written rows if their number allows it; more are merged with the other side."""
    return F.broadcast(rows) if rows.count() <= most_rows else rows.hint("merge")


def _meetings(sets: DataFrame, broadcast_rows: int) -> DataFrame:
    """``tree, node`` of all nodes with a block that another node has too; a tree has the name of its smallest node."""
    passes = []
    for number in range(BLOCK_PASSES):
        keys = sets.select("node", F.explode("blocks").alias("key")).where(F.pmod("key", F.lit(BLOCK_PASSES)) == number)
        shared = keys.groupBy("key").agg(F.min("node").alias("tree"), F.max("node").alias("last")).where("tree != last").select("key", "tree")
        met = keys.join(_small_or_merged(stored(shared, "shared-blocks"), broadcast_rows), "key").select("tree", "node").distinct()
        passes.append(stored(met, "meetings"))
    return reduce(DataFrame.unionAll, passes).distinct()


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90,
    tree_grams: int = 3_000_000, tree_points: int = 2_000, broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Group documents that links of similar word n-gram sets connect.

    Two documents link when their sets of ``width``-word runs have a Jaccard
    similarity of at least ``percent`` hundredths; a document with fewer words
    is one run.  Returns one row per input row: ``doc_id, n_shingles,
    component_id``, the smallest id reachable by links, itself included.  A null
    text, or one without words, has 0 n-grams, links with nothing and is its own
    group.  Rows without an id take part and get the group's smallest id, if it
    has one.  Other columns are ignored.

    Documents with equal sets are one node from the start.  A node meets others
    in the tree of the smallest node with which it shares a block of
    n-grams.  Trees with more than ``tree_points`` points or ``tree_grams`` n-grams are cut
    into pages, and every pair of pages is searched on its own.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(rows.mapInArrow(_describe(width, percent, "sets"), _SETS), "sets")
    points = sets.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n", "counts")))
    points = stored(points, "points")
    trees = stored(_meetings(sets, broadcast_rows), "trees")

    members = trees.join(points.select("node", "n", "counts"), "node")
    sizes = trees.join(points.select("node", "n"), "node").groupBy("tree").agg(F.sum("n").alias("n"), F.count("*").alias("points"))
    pages = sizes.select("tree", F.ceil(F.greatest(F.col("n") / tree_grams, F.col("points") / tree_points)).cast("int").alias("pages"))
    page = F.pmod(F.xxhash64("node"), F.col("pages")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("pages") - 1), lambda i: F.struct(F.least(i, F.col("page")).alias("p"), F.greatest(i, F.col("page")).alias("q")))
    side = F.when(F.col("pair.p") == F.col("pair.q"), 0).when(F.col("page") == F.col("pair.p"), 1).otherwise(2)
    dealt = members.join(pages, "tree").withColumn("page", page).withColumn("pair", F.explode(others))
    dealt = dealt.select("tree", "pair.p", "pair.q", side.alias("side"), "node", "n", "counts")
    near = stored(dealt.repartition("tree", "p", "q").groupBy("tree", "p", "q").applyInArrow(_with_neighbours(percent), dealt.schema), "near")

    # Whole sets are made again from the texts, for the nodes with a possible partner only.
    met = stored(near.select("node").distinct().join(points.select("node", "first_id"), "node"), "met")
    wanted = met.select(F.col("first_id").alias("doc_id")).distinct()
    if met.count() <= broadcast_rows:
        wanted = F.broadcast(wanted)
    texts = rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    grams = texts.mapInArrow(_describe(width, percent, "grams"), "node long, grams array<long>")
    whole = grams.join(met.select("node"), "node", "left_semi").dropDuplicates(["node"])
    links = near.join(whole, "node").repartition("tree", "p", "q").groupBy("tree", "p", "q").applyInArrow(_links(percent), "a long, b long")
    groups = connected_components(links)

    named = groups.join(points.select("node", "first_id"), "node")
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = stored(named.join(firsts, "component").select("node", "component_id"), "groups")
    alone = points.select("node", "first_id")
    found = alone.join(linked, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    return sets.join(found, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each similar group, with all its columns.

    Documents without words are groups of their own, and rows without an id stay.
    """
    groups = similar_groups(docs, id_col, text_col, width, percent)
    extra = groups.where("doc_id != component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that share 90% of their three-word runs."""
    return similar_groups(read_table(spark, data_dir, "documents"))
