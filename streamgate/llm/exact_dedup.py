"""Exact deduplication by Grace hashing: hash-partitioned spill tables, then a table of whole texts per bucket.

Texts are equal when they are identical after lower-casing A-Z.  A hash only
decides which bucket a text goes to; equality is always decided by comparing
complete contents in a Python ``dict``, an open-addressing hash table keyed by
the text itself.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.llm.tables import read_table
from streamgate.session import stored

_FOLDED = "doc_id long, row long, class long, text_sha256 string, text binary, best_id long, best_row long, copies long"
_MATCHED = "class long, text binary, best_id long, best_row long, copies long"


def _newer(a: tuple, b: tuple) -> tuple:
    """The larger (id, row); a null id is smaller than any other."""
    return max(a, b, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))


def _lines_up(schema: str, **columns) -> pa.RecordBatch:
    """A batch with every column of the schema, null where no values are given."""
    n = len(next(iter(columns.values())))
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns.get(name, [None] * n), kinds[kind]) for name, kind in fields], names=[name for name, _ in fields]
    )


def _fold_copies(table_bytes: int):
    """Collapse the copies inside each input partition, so that a text with any number of copies is shuffled once per task."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        row = TaskContext.get().partitionId() << 40
        table: dict[bytes, list] = {}
        used = 0

        def classes() -> Iterator[pa.RecordBatch]:
            texts, found = list(table), list(table.values())
            for i in range(0, len(texts), 1000):
                some = found[i : i + 1000]
                yield _lines_up(
                    _FOLDED, **{"class": [x[0] for x in some]}, text=texts[i : i + 1000],
                    best_id=[x[1][0] for x in some], best_row=[x[1][1] for x in some], copies=[x[2] for x in some],
                )

        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column(1), "")).cast(pa.binary())
            rows, kinds, hashes = [], [], []
            ids = batch.column(0).to_pylist()
            for doc_id, value in zip(ids, texts):
                text = value.as_py()
                entry = table.get(text)
                if entry is None:
                    if used >= table_bytes:
                        yield from classes()
                        table.clear()
                        used = 0
                    entry = table[text] = [row, (doc_id, row), 0, hashlib.sha256(text).hexdigest()]
                    used += len(text) + 300
                entry[1] = _newer(entry[1], (doc_id, row))
                entry[2] += 1
                rows.append(row)
                kinds.append(entry[0])
                hashes.append(entry[3])
                row += 1
            if rows:
                yield _lines_up(_FOLDED, doc_id=ids, row=rows, text_sha256=hashes, **{"class": kinds})
        if table:
            yield from classes()

    return fold


def _match_bucket(table_bytes: int):
    """Join equal texts of one bucket; texts that no longer fit into the table come back for the next level."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        used = 0
        for batch in batches:
            over = []
            columns = [batch.column(i) for i in range(5)]
            for i, value in enumerate(columns[1]):
                text = value.as_py()
                entry = table.get(text)
                if entry is None:
                    if used >= table_bytes:
                        over.append(i)
                        continue
                    entry = table[text] = [array("q"), (None, -1), 0]
                    used += len(text) + 300
                entry[0].append(columns[0][i].as_py())
                entry[1] = _newer(entry[1], (columns[2][i].as_py(), columns[3][i].as_py()))
                entry[2] += columns[4][i].as_py()
                used += 8
            if over:
                yield pa.RecordBatch.from_arrays([c.take(pa.array(over)) for c in columns], names=[f.split()[0] for f in _MATCHED.split(", ")])
        for members, best, copies in table.values():
            n = len(members)
            yield _lines_up(_MATCHED, best_id=[best[0]] * n, best_row=[best[1]] * n, copies=[copies] * n, **{"class": members})

    return match


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = 96 << 20) -> DataFrame:
    """Group equal texts; of each group the row with the largest id stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  A null text counts as empty.  A null id is smaller than any
    other, and of rows that repeat both id and text exactly one is kept.  Other
    columns are ignored.  An empty table gives an empty result.

    ``table_bytes`` bounds the texts that one task holds.  Each level deals the
    texts that are still open to buckets by a new hash; a bucket's task joins
    what fits into its table and leaves the rest, whole groups at a time, to the
    next level, so any amount of text is finished in bounded memory.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    folded = stored(rows.mapInArrow(_fold_copies(table_bytes), _FOLDED), "texts")
    open_texts = folded.where(F.col("text").isNotNull()).select("class", "text", "best_id", "best_row", "copies")
    groups, level = None, 0
    while True:
        buckets = open_texts.repartition(F.xxhash64("text", F.lit(level)))
        level_rows = stored(buckets.mapInArrow(_match_bucket(table_bytes), _MATCHED), "buckets")
        done = level_rows.where(F.col("text").isNull()).drop("text")
        groups = done if groups is None else groups.unionByName(done)
        open_texts = level_rows.where(F.col("text").isNotNull())
        if open_texts.isEmpty():
            break
        level += 1
    members = folded.where(F.col("row").isNotNull()).select("doc_id", "row", "class", "text_sha256")
    return members.join(groups, "class").select(
        "doc_id",
        F.col("best_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best_row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to and whether it is the one that stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))
