"""Language identification by compression: the language whose sample text helps a compressor most wins.

For each language a Zstandard raw-content dictionary is cut from a bounded
sample of labelled text.  A text is compressed once with each dictionary; the
smallest result names the language, and the relative gap to the runner-up says
how sure that is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgate.llm.tables import read_table

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_PREDICTED = "doc_id long, lang_pred string, score double, accepted boolean"


def language_samples(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id", rows: int = 160, chars: int = 1600
) -> dict[str, bytes]:
    """Sample text for each language: the start of at most ``rows`` texts, ``chars`` characters of each.

    Rows are drawn by a hash of their key, so the same table always gives the
    same sample, and a text with many copies fills no more of it than its share
    of the rows.  Only this sample reaches the driver.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key", "text")
    sample = (
        labelled.select(F.col(lang_col).alias("lang"), F.col(key_col).alias("key"), F.substring(text_col, 1, chars).alias("text"))
        .where(F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0))
        .withColumn("rank", F.row_number().over(drawn))
        .where(F.col("rank") <= rows)
        .groupBy("lang")
        .agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text"))
    )
    return {row["lang"]: _letters(row["text"]) for row in sample.collect()}


def _letters(text: str) -> bytes:
    """Lower-case words with single spaces between them: case, digits and symbols say little about a language."""
    return _NOT_LETTERS.sub(" ", text.lower()).encode()


@lru_cache(maxsize=4)
def _compressors(samples: tuple[tuple[str, bytes], ...], level: int) -> list:
    import zstandard

    made = []
    for lang, text in samples:
        dictionary = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        made.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)))
    return made


def _classify(samples: tuple[tuple[str, bytes], ...], level: int, margin: float):
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(samples, level)
        for batch in batches:
            langs, scores = [], []
            for value in batch.column(1):
                text = value.as_py()
                if not compressors or text is None or not any(map(str.isalpha, text)):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                data = _letters(text)
                sizes = sorted((len(c.compress(data)), lang) for lang, c in compressors)
                langs.append(sizes[0][1])
                scores.append(1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array([s >= margin for s in scores], pa.bool_())],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return classify


def identify_languages(
    docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text", level: int = 3, margin: float = 0.002
) -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: ``doc_id, lang_pred, score, accepted``.
    ``score`` (0 to 1) is how much smaller the best compressed size is than the
    second best, as a share of it; below ``margin`` the prediction is kept but
    ``accepted`` is false.  A text that is null or has no letter gets ``und``
    with score 0, as does every text when there are no samples.  On equal sizes
    the first language in alphabetical order wins.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_classify(tuple(sorted(samples.items())), level, margin), _PREDICTED)


def is_held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a row belongs to the fold that is never learned from; rows without an id do not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    samples = language_samples(docs.where(~is_held_out()))
    found = identify_languages(docs, samples)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted")
