"""Byte-level BPE encoding and decoding as a tree reduction over halves of a text.

Token sequences form a monoid: two neighbouring halves join by encoding a
window around their boundary again and keeping every token outside it.  The
window grows on each side until it ends at a place where the split pattern
always starts a new match, whatever surrounds it; from there on the tokens of
either half are those of the whole text.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.llm.tables import read_table

#: The pattern that splits a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A lone space between two letters or digits: the piece before always ends there and the next begins with the space.
_ALWAYS_SPLIT = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


def rank_file(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte, and the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}


def vocabulary_ranks(vocabulary: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level BPE vocabulary file in its JSON form.

    That form writes bytes as printable characters and lists merges apart from
    ids; the ids can serve as ranks only if they follow the order of the merges.
    """
    written = byte_letters()
    special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
    ids = vocabulary["model"]["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in vocabulary["model"]["merges"]]
    order = [ids["".join(pair)] for pair in pairs]
    if order != sorted(order):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    return {bytes(written[c] for c in token): i for token, i in ids.items() if token not in special}, special


@lru_cache(maxsize=4)
def encoding(file: bytes):
    """The encoder of a rank file or of a JSON vocabulary, made once per process."""
    import tiktoken

    if file[:1] == b"{":
        ranks, special = vocabulary_ranks(json.loads(file))
    else:
        ranks, special = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}, {}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _encode(encoder, text: str) -> np.ndarray:
    return encoder.encode_to_numpy(text, disallowed_special=())


def _last_split(text: str) -> int:
    """The last certain split of a text, found in a growing window at its end; 0 if there is none."""
    width = 64
    while True:
        start = max(0, len(text) - width)
        found = [m.start() for m in _ALWAYS_SPLIT.finditer(text, start)]
        if found or not start:
            return found[-1] if found else 0
        width *= 4


def encode_tree(encoder, text: str, leaf: int = 1 << 14) -> np.ndarray:
    """Token ids of the whole text, encoded by halves down to ``leaf`` characters and joined up the tree."""
    if len(text) <= leaf:
        return _encode(encoder, text)
    half = len(text) // 2
    return _join(encoder, text[:half], encode_tree(encoder, text[:half], leaf), text[half:], encode_tree(encoder, text[half:], leaf))


def _join(encoder, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
    cut = _last_split(left)
    match = _ALWAYS_SPLIT.search(right)
    end = match.start() if match else len(right)
    kept = len(left_ids) - len(_encode(encoder, left[cut:]))
    dropped = len(_encode(encoder, right[:end]))
    return np.concatenate([left_ids[:kept], _encode(encoder, left[cut:] + right[:end]), right_ids[dropped:]])


def decode_tree(encoder, ids: np.ndarray, leaf: int = 1 << 14) -> bytes:
    """The bytes of a token sequence, decoded by halves and concatenated up the tree."""
    if len(ids) <= leaf:
        return encoder.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode_tree(encoder, ids[:half], leaf) + decode_tree(encoder, ids[half:], leaf)


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: one row per input row with ``doc_id`` and ``ids``, an array of token ids.

    Strings that look like special tokens are ordinary text for a rank file.  A
    null or empty text has no ids.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        for batch in batches:
            for part in _slices(batch):
                found = [encode_tree(encoder, value.as_py() or "") for value in part.column(1)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = np.concatenate([*found, np.empty(0, np.uint32)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """Decode ``ids``: the same rows with the decoded bytes as ``decoded`` in its place; null ids stay null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(ids):
        encoder = encoding(shared.value)
        return ids.map(lambda one: None if one is None else decode_tree(encoder, one))

    return encoded.withColumn("decoded", decoded(F.col(ids_col))).drop(ids_col)


def _slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = rank_file(tokenizer_dir)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"), "ids"
    )
    return decode_ids(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
