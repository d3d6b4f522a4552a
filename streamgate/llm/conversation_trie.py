"""The prefix trie of conversations: which ones start with the same turns, and what sharing those would save.

Every prefix of a conversation gets a digest.  A count-min sketch of all digests
proves most prefixes to belong to one conversation alone, because its estimates
are never too low; their nodes are written where they are.  Only prefixes that
may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgate.llm.running import running
from streamgate.session import stored

#: Rows of the sketch; a digest is counted in one cell of each.
_SKETCH_ROWS = 4
_CHUNK = 1 << 16
_CHUNK_IDS_BITS = 16


def _cells(x: np.ndarray, y: np.ndarray, width: int) -> np.ndarray:
    """The cells of digests: one in each row of a sketch whose rows lie one after the other."""
    x, y, rows = x.view(np.uint64), y.view(np.uint64) | np.uint64(1), np.arange(_SKETCH_ROWS, dtype=np.uint64)[:, None]
    return ((x + (rows + np.uint64(1)) * y) >> np.uint64(20)) % np.uint64(width) + rows * np.uint64(width)


def _counted(width: int):
    """Count the digests of one partition, up to 2 in a cell, and return the cells in chunks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            cells, n = np.unique(_cells(*(c.to_numpy() for c in batch.columns), width), return_counts=True)
            counts[cells] = np.minimum(2, counts[cells] + n)
        for i in range(0, len(counts), _CHUNK):
            if (chunk := counts[i : i + _CHUNK]).any():
                yield pa.RecordBatch.from_arrays([pa.array([i // _CHUNK]), pa.array([chunk.tobytes()])], names=["chunk", "counts"])

    return count


def _merged(table: pa.Table) -> pa.Table:
    """Add up one chunk of all partitions and keep a bit for each cell: whether it counts 2 or more."""
    total = np.zeros(_CHUNK, np.uint8)
    for counts in table["counts"]:
        part = np.frombuffer(counts.as_buffer(), np.uint8)
        total[: len(part)] = np.minimum(2, total[: len(part)] + part)
    return pa.table({"chunk": table["chunk"][:1], "shared": [np.packbits(total >= 2).tobytes()]})


def _alone(prefixes: DataFrame, widest: int):
    """A function of two digest columns that is true where the sketch proves that only one conversation has that prefix."""
    width = 1 << max(4, min(widest, prefixes.count() * 8).bit_length())
    parts = prefixes.select("x", "y").mapInArrow(_counted(width), "chunk long, counts binary")
    shared = np.zeros(_SKETCH_ROWS * width, bool)
    for row in parts.groupBy("chunk").applyInArrow(_merged, "chunk long, shared binary").toLocalIterator():
        at = row["chunk"] * _CHUNK
        shared[at : at + _CHUNK] = np.unpackbits(np.frombuffer(row["shared"], np.uint8)).view(bool)[: len(shared) - at]
    bits = prefixes.sparkSession.sparkContext.broadcast(np.packbits(shared))

    @F.pandas_udf("boolean")
    def alone(x: pd.Series, y: pd.Series) -> pd.Series:
        cells = _cells(x.to_numpy(), y.to_numpy(), width).astype(np.int64)
        return pd.Series(((bits.value[cells >> 3] >> (7 - (cells & 7))) & 1 == 0).any(axis=0))

    return alone


def _listed_ids(ends: DataFrame) -> DataFrame:
    """``x, y, ends_sha256``: the digest of the ascending, comma-joined ids of the conversations that end at a node.

    Ids are first joined within ranges of ids, which bounds each list; one task
    then reads a node's lists one by one, as its digest can only grow in order.
    """
    lists = ends.groupBy("x", "y", F.shiftright("conv_id", _CHUNK_IDS_BITS).alias("part"))
    lists = lists.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        node, found = None, None
        done: list[tuple] = []
        for batch in batches:
            for x, y, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (x, y) == node:
                    found.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, found.hexdigest()))
                node, found = (x, y), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["x", "y", "ends_sha256"])
                done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, found.hexdigest())], names=["x", "y", "ends_sha256"])

    dealt = lists.repartition("x", "y").sortWithinPartitions("x", "y", "part").select("x", "y", "ids")
    return dealt.mapInArrow(digest, "x long, y long, ends_sha256 string")


def _long(digest: Column, part: int) -> Column:
    """One of the four 64-bit parts of a hexadecimal SHA-256 digest."""
    return F.conv(F.substring(digest, 16 * part + 1, 16), 16, -10).cast("long")


def prefix_digests(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns and name its prefixes: ``conv_id, depth, size, x, y, x_before, y_before``.

    ``x`` and ``y`` name the prefix that ends with a turn and ``x_before,
    y_before`` the one before it; ``size`` is the turn's length in bytes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    parts = [_long(F.col("digest"), i).alias(name) for i, name in enumerate(("x_factor_in", "x_in", "y_factor_in", "y_in"))]
    rows = rows.select("conv_id", "turn", "size", *parts, F.lit(1).cast("long").alias("one"))
    lanes = {"x": ("x_factor_in", "x_in"), "y": ("y_factor_in", "y_in"), "depth": (None, "one")}
    named = running(rows, "conv_id", ["turn", "x_in", "y_in"], lanes)
    return named.select("conv_id", "depth", "size", "x", "y", "x_before", "y_before")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, widest_sketch: int = 1 << 24) -> DataFrame:
    """One row for each node of the trie: each distinct sequence of first turns, from the root without turns.

    ``turns`` has ``conv_id, turn, role, text``.  A conversation's turns are
    taken in the order of ``turn``, null first, and equal numbers in an order
    that depends on the contents only.  Turns are the same if role and text are,
    where null counts as empty.  Rows without ``conv_id`` are left out, and
    other columns are ignored.  ``conversations`` may add ids, in its one
    column, of conversations without turns, which are at the root alone.  Without any conversation there is no node.

    A node's members are the conversations that start with its turns.  Returns
    ``conv_id``, its smallest member, and ``depth``, which name it; the
    ``parent_conv_id`` of its parent; ``n_convs, n_children, n_leaves``, the last
    for the childless nodes in its subtree; ``saved_tokens``, the bytes that
    storing each shared turn of the subtree once would save; and
    ``ends_sha256``, a digest of the ids of the members that end here.

    A sketch has at most ``widest_sketch`` cells in a row, which bounds what
    each executor holds.  A smaller one sends more prefixes to exact grouping.
    """
    prefixes = prefix_digests(turns)
    lengths = prefixes.groupBy("conv_id").agg(F.max("depth").alias("length"))
    if conversations is not None:
        others = conversations.select(F.col(conversations.columns[0]).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("length"))
        lengths = lengths.unionByName(others.where(F.col("conv_id").isNotNull())).groupBy("conv_id").agg(F.max("length").alias("length"))
    lengths = stored(lengths, "conversations")
    alone = _alone(prefixes, widest_sketch)
    screened = prefixes.withColumn("alone", alone("x", "y")).withColumn("parent_alone", (F.col("depth") > 1) & alone("x_before", "y_before"))
    screened = stored(screened.join(lengths, "conv_id"), "prefixes")

    none = F.lit(None).cast("long")
    root = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), none.alias("x_before"), none.alias("y_before"), "length")
    shared = screened.where("NOT alone").drop("alone", "parent_alone").unionByName(root)
    # The smallest member owns a node; it then owns all deeper nodes on its way too.
    nodes = shared.groupBy("x", "y").agg(
        F.min(F.struct("conv_id", "length")).alias("owner"),
        *(F.min(c).alias(c) for c in ("depth", "size", "x_before", "y_before")),
        F.count("*").alias("n_convs"), F.count_if(F.col("depth") == F.col("length")).alias("n_ends"),
    )
    ends_here = F.col("depth") == F.col("owner.length")
    nodes = nodes.select(
        "x", "y", F.col("x_before").alias("parent_x"), F.col("y_before").alias("parent_y"), F.col("owner.conv_id").alias("conv_id"), "depth", "n_convs", "n_ends",
        ((F.col("n_convs") - 1) * F.col("size")).alias("saving"), (ends_here & (F.col("n_convs") == F.col("n_ends"))).alias("leaf"),
    )
    nodes = stored(running(nodes, "conv_id", ["depth"], {"saved": (None, "saving")}), "nodes")

    tails = screened.where("alone")
    owned = nodes.select("conv_id", "depth", "saving", "leaf").unionByName(tails.select("conv_id", "depth", F.lit(0).cast("long").alias("saving"), (F.col("depth") == F.col("length")).alias("leaf")))
    owned = owned.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saving").alias("owned_saving"), F.max("leaf").cast("long").alias("leaf"))
    child = (F.col("depth") + 1 >= F.col("top")) & (F.col("depth") < F.col("length"))
    below = shared.join(owned, "conv_id").groupBy("x", "y").agg(
        F.sum("leaf").alias("n_leaves"), F.count_if(child).alias("n_children"), F.sum("owned_saving").alias("members_saving")
    )
    ends = _listed_ids(shared.where(F.col("depth") == F.col("length")).select("x", "y", "conv_id"))
    no_ids = F.sha2(F.lit("").cast("binary"), 256)
    parents = nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id"))
    own_parent = F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))).alias("parent_conv_id")
    grouped = nodes.join(below, ["x", "y"]).join(ends, ["x", "y"], "left").join(parents, ["parent_x", "parent_y"], "left").select(
        "conv_id", "depth", own_parent, "n_convs", "n_children", "n_leaves",
        # Members count all that they own, the node's owner also what lies above the node.
        (F.col("members_saving") - F.col("saved_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", no_ids).alias("ends_sha256"),
    )
    ends_alone = F.when(F.col("depth") == F.col("length"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(no_ids)

    def lone(rows: DataFrame, parent: Column) -> DataFrame:
        one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
        children = (F.col("depth") < F.col("length")).cast("long")
        return rows.select("conv_id", "depth", parent.alias("parent_conv_id"), one.alias("n_convs"), children.alias("n_children"), one.alias("n_leaves"), zero.alias("saved_tokens"), ends_alone.alias("ends_sha256"))

    first = tails.where("NOT parent_alone").withColumnsRenamed({"x_before": "parent_x", "y_before": "parent_y"}).join(parents, ["parent_x", "parent_y"])
    return grouped.unionByName(lone(first, F.col("parent_conv_id"))).unionByName(lone(tails.where("parent_alone"), F.col("conv_id")))
