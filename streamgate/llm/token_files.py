"""Token ids in compact files: patched frame-of-reference blocks in pages that Spark writes and reads as Parquet.

A block holds up to 4096 ids.  Their minimum is subtracted, and what is left is
packed at the width that a given share of the ids fits into.  The few larger
ones keep their high bits in a list of exceptions.  A page is one row: whole
documents one after the other, with the place where each block starts, so that
a reader can unpack any part of it alone.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgate.llm.byte_bpe import byte_letters
from streamgate.llm.tables import read_table
from streamgate.session import new_run_dir

BLOCK_IDS = 4096
#: What the vocabulary takes as a word: English endings, letters, a single digit, other signs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: The same for lower-case texts of these signs, without properties of letters, which the standard library matches faster.
_PLAIN_SIGNS = r"[\t\n\r -~À-ÖØ-öø-ÿ]*"
_PLAIN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\s0-9a-zß-öø-ÿ]+"
#: Minimum, number of ids, number of exceptions, bits per packed id.
_HEADER = struct.Struct("<IHHB")
_BITS = np.uint32(1) << np.arange(32, dtype=np.uint32)
_PAGE = "shard int, first long, n long, doc_ids array<long>, n_tokens array<int>, block_starts array<int>, blocks binary"
_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int32())), ("block_starts", pa.list_(pa.int32())), ("blocks", pa.binary()),
])


def pack_block(ids: np.ndarray, share: float = 0.95) -> bytes:
    """One block of 1 to 65535 unsigned 32-bit ids; ``share`` of them fit into the packed width.

    The packed part lists the lowest bit of all ids, then the next one, and so on.
    """
    least = ids.min()
    over = (ids - least).astype(np.uint32)
    width = int(np.partition(over, at := int(share * (len(over) - 1)))[at]).bit_length()
    odd = np.flatnonzero(over > (1 << width) - 1)
    high = over[odd].astype(np.uint64) >> np.uint64(width)
    packed = np.packbits((over & _BITS[:width, None]).astype(bool), axis=1)
    return _HEADER.pack(least, len(ids), len(odd), width) + odd.astype("<u2").tobytes() + high.astype("<u4").tobytes() + packed.tobytes()


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at a place in a page."""
    least, n, exceptions, width = _HEADER.unpack_from(data, start)
    start += _HEADER.size
    odd = np.frombuffer(data, "<u2", exceptions, start)
    high = np.frombuffer(data, "<u4", exceptions, start + 2 * exceptions).astype(np.uint64)
    packed = np.frombuffer(data, np.uint8, width * -(-n // 8), start + 6 * exceptions).reshape(width, -(-n // 8))
    ids = np.einsum("b,bi->i", _BITS[:width], np.unpackbits(packed, axis=1, count=n))
    ids[odd] |= (high << np.uint64(width)).astype(np.uint32)
    return ids + np.uint32(least)


class WordEncoder:
    """Encodes texts by a BPE vocabulary whose tokens carry word ends, as the tokenizers library would.

    Words get a zero byte as their end.  A letter with the end of its word then
    is a token that merges first, and the vocabulary works as plain ranks of
    byte strings, which is several times faster.  Texts with a zero byte, a
    special token or signs so new that libraries may class them differently go
    through the library itself.
    """

    def __init__(self, vocabulary: bytes):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary.decode())
        parts = json.loads(vocabulary)
        special = [token["content"] for token in parts["added_tokens"]]
        self.unusual = re.compile("|".join(map(re.escape, ["\0", *special])))
        self.plain, self.plain_word, self.word = re.compile(_PLAIN_SIGNS), re.compile(_PLAIN_PATTERN), regex.compile(WORD_PATTERN)
        known = unicodedata.ucd_3_2_0.category
        self.settled = frozenset(sign for sign in map(chr, range(1, 0x30000)) if known(sign) not in ("Cn", "Co", "Cs"))
        written, end = byte_letters(), parts["model"]["end_of_word_suffix"]
        ranks = {}
        for token, rank in parts["model"]["vocab"].items():
            if token not in special:
                letters = token.removesuffix(end)
                ranks[bytes(written[c] for c in letters) + (b"\0" if letters != token else b"")] = rank
        self.ranked = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        plain = self.plain.fullmatch(text)
        if self.unusual.search(text) or not (plain or self.settled.issuperset(text)):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        if plain:
            words = self.plain_word.findall(text.lower())
        else:
            # A sigma at the end of a word has a lower case of its own, which the vocabulary does not use.
            words = self.word.findall(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())
        return self.ranked.encode_to_numpy("\0".join([*words, ""]), disallowed_special=())


@lru_cache(maxsize=2)
def word_encoder(vocabulary: bytes) -> WordEncoder:
    """The encoder of a JSON vocabulary, made once per process."""
    return WordEncoder(vocabulary)


def _page(shard: int, first: int, documents: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    ids = np.concatenate([own for _, own in documents])
    blocks = [pack_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    row = {
        "shard": shard, "first": first, "n": len(ids), "doc_ids": [doc_id for doc_id, _ in documents], "n_tokens": [len(own) for _, own in documents],
        "block_starts": np.cumsum([0, *map(len, blocks[:-1])]).tolist(), "blocks": b"".join(blocks),
    }
    return pa.RecordBatch.from_pylist([row], _SCHEMA)


def _pages(shared, end_id: int, page_ids: int):
    """Encode the documents of one shard in their order and put them into pages of at least ``page_ids`` ids."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = word_encoder(shared.value), TaskContext.get().partitionId(), 0
        documents, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                documents.append((doc_id, np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id))))
                held += len(documents[-1][1])
                if held >= page_ids:
                    yield _page(shard, first, documents)
                    documents, first, held = [], first + held, 0
        if documents:
            yield _page(shard, first, documents)

    return write


def write_token_files(
    docs: DataFrame, vocabulary: bytes, path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = 48 << 20, page_ids: int = 1 << 17
) -> None:
    """Encode every whole text, each followed by ``end_id``, and write the ids to a new folder in ascending order of document ids.

    A null text counts as empty and has its end id alone.  Documents without an
    id come first, and rows that repeat an id are all written, in an order that
    depends on their texts only.  Other columns are ignored.  An empty table
    gives a folder without pages.

    Each shard, one file, holds a range of documents with about ``shard_bytes``
    of text, which one task sorts.  Texts are shuffled once and encoded where they arrive.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, -(-total // shard_bytes))
    order = ["doc_id", F.xxhash64("text")]
    ranged = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ranged.mapInArrow(_pages(shared, end_id, page_ids), _PAGE).write.parquet(path)


def _placed_pages(spark: SparkSession, path: str) -> DataFrame:
    """All pages, with ``first`` as a position among the ids of all shards.  There is one offset for each shard, so they are few."""
    pages = spark.read.schema(_PAGE).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pages.groupBy("shard").agg(F.sum("n").alias("size")).select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return pages.join(F.broadcast(offsets), "shard").withColumn("first", F.col("first") + F.col("offset")).drop("offset", "shard")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit numbers, as ``numpy.frombuffer`` reads them.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in zip(*batch.columns):
                first, doc_ids, sizes, starts, blocks = (value.as_py() for value in page)
                ids, ends = np.concatenate([unpack_block(blocks, start) for start in starts]), np.cumsum(sizes)
                parts = [part.tobytes() for part in np.split(ids, ends[:-1])]
                arrays = [pa.array(doc_ids, pa.int64()), pa.array(first + ends - sizes), pa.array(sizes, pa.int64()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "n_tokens", "ids"])

    pages = _placed_pages(spark, path).select("first", "doc_ids", "n_tokens", "block_starts", "blocks")
    return pages.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def read_positions(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """The ids at positions ``start`` to ``end`` (exclusive) of all shards, for a reader that takes one sequence at a time.

    Only the blocks that hold them are unpacked.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, starts, blocks in zip(*(column.to_pylist() for column in batch.columns)):
                low, high = max(0, start - first), end - first
                wanted = range(low // BLOCK_IDS, min(len(starts), -(-high // BLOCK_IDS)))
                ids = np.concatenate([unpack_block(blocks, starts[i]) for i in wanted])[low % BLOCK_IDS :][: high - low]
                yield pa.RecordBatch.from_arrays([pa.array([first + low]), pa.array([ids.tobytes()])], names=["at", "ids"])

    pages = _placed_pages(spark, path).where((F.col("first") < end) & (F.col("first") + F.col("n") > start)) if end > start else None
    parts = pages.select("first", "block_starts", "blocks").mapInArrow(unpack, "at long, ids binary").orderBy("at").collect() if pages else []
    return np.frombuffer(b"".join(bytes(part["ids"]) for part in parts), "<u4")


def word_vocabulary(folder: str | None = None) -> bytes:
    """The JSON vocabulary of the 49k word tokeniser; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report from them where each one starts, its length and a checksum of its ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), word_vocabulary(tokenizer_dir), path)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
