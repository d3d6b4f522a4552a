"""Best-fit packing of documents into fixed-length training sequences, in a hierarchy of rounds.

Each partition packs its own pieces best-fit.  Sequences that come out nearly
full are final; the underfull ones go up as single items to fewer partitions,
which pack them best-fit again, until nothing is left to merge.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.llm.byte_bpe import encoding
from streamgate.llm.tables import read_table
from streamgate.session import stored

_PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, offset long"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items, longest first, each into the fullest bin that still has room: bin number and offset of every item.

    Bins are kept by their free space, and the free spaces in use are the set
    bits of one integer, so finding the best bin takes no search.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use = made = 0
    for item, length in zip(order := np.argsort(-lengths, kind="stable").tolist(), lengths[order].tolist()):
        roomy = in_use >> length
        if roomy:
            free = length + (roomy & -roomy).bit_length() - 1
            chosen = by_free[free].pop()
            if not by_free[free]:
                in_use ^= 1 << free
        else:
            free, chosen, made = capacity, made, made + 1
        bins[item], offsets[item] = chosen, capacity - free
        if left := free - length:
            by_free[left].append(chosen)
            in_use |= 1 << left
    return bins, offsets


def _pieces_packed(shared, capacity: int, ending: tuple[int, ...], most: int):
    """Tokenise texts, cut them and pack the pieces of one partition, ``most`` at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        encoder, tail = encoding(shared.value), np.array(ending, np.uint32)
        first_bin = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first_bin
            columns = list(zip(*pieces))
            bins, offsets = best_fit(np.array(columns[3]), capacity)
            arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(bins + first_bin), pa.array(offsets)], names=[f.split()[0] for f in _PACKED.split(", ")])
            first_bin += int(bins.max()) + 1
            pieces.clear()

        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encoder.encode_to_numpy(value.as_py() or "", allowed_special="all")
                ids = np.concatenate([found, tail]).astype("<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for n, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    if end > start:
                        pieces.append((doc_id, n, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                if len(pieces) >= most:
                    yield from packed()
        if pieces:
            yield from packed()

    return pack


def _merged(capacity: int):
    """Pack the underfull sequences of one partition as items; the first item of each new sequence lends it its number."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("bin", pa.int64()), ("fill", pa.int64())]))
        if not table.num_rows:
            return
        ids, fills = table["bin"].to_numpy(), table["fill"].to_numpy()
        bins, shifts = best_fit(fills, capacity)
        names, totals = np.zeros(bins.max() + 1, np.int64), np.bincount(bins, fills).astype(np.int64)
        names[bins[shifts == 0]] = ids[shifts == 0]
        counts = np.bincount(bins)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ids, names[bins], shifts, totals[bins], counts[bins])], names=["bin", "into", "shift", "fill", "items"]
        )

    return merge


def pack_documents(
    docs: DataFrame, vocabulary: bytes, capacity: int = 2048, ending: tuple[int, ...] = (0,), id_col: str = "doc_id", text_col: str = "text",
    nearly_full: float = 0.995, most: int = 200_000,
) -> DataFrame:
    """Pack every whole document, followed by the ``ending`` ids, into as few sequences of ``capacity`` tokens as it can.

    Only documents longer than a sequence are cut: into full pieces, of which
    the first may be shorter.  Returns one row per piece: ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``; the pieces of a sequence lie one
    after the other from offset 0.  A null text counts as empty and consists of
    its ending alone.  Repeated rows are packed as often as they occur.  Other
    columns are ignored.

    ``most`` bounds the items that one task packs together.  After each round
    only sequences that are still underfull and either grew or are at most half
    full go on: a task leaves at most one of the latter, as two would have
    fitted together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(rows.mapInArrow(_pieces_packed(shared, capacity, ending, most), _PACKED), "pieces")
    full = int(capacity * nearly_full)
    underfull = stored(pieces.groupBy("bin").agg(F.sum("length").alias("fill")).where(F.col("fill") < full), "underfull")
    count, partitions = underfull.count(), 0
    while count > 1 and partitions != 1:
        partitions = -(-count // most)
        merged = stored(
            underfull.repartition(partitions, F.xxhash64("bin", F.lit(count))).mapInArrow(_merged(capacity), "bin long, into long, shift long, fill long, items long"),
            "merged",
        )
        moved = merged.where(F.col("bin") != F.col("into")).select("bin", "into", "shift")
        pieces = pieces.join(moved, "bin", "left").select(
            *(c for c in pieces.columns if c not in ("bin", "offset")),
            F.coalesce("into", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
        on = (F.col("bin") == F.col("into")) & (F.col("fill") < full) & ((F.col("items") > 1) | (F.col("fill") <= capacity // 2))
        underfull = merged.where(on).select("bin", "fill")
        count = underfull.count()
    return pieces.withColumnRenamed("bin", "sequence_id")


def vocabulary_file(folder: str | None = None) -> bytes:
    """The JSON vocabulary of the 50k byte-level tokeniser; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of at most 2048 tokens made from all documents: where each piece of each document lies."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_file(tokenizer_dir))
