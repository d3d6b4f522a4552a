"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamgate.llm import line_dedup, near_duplicates, packing, personal_data, quality_model
from streamgate.llm.tables import read_table
from streamgate.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality_model.keep_good_documents(spark, docs, sf_dir)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that ten or more sites share."""
    return line_dedup.drop_widespread_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs."""
    return near_duplicates.drop_similar(docs, width=5, percent=80)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, addresses, numbers and accounts by their kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.vocabulary_file())


STAGES = [
    ("quality", keep_good),
    ("lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
