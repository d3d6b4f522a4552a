"""Removal of boilerplate lines by the number of distinct sites that they appear on.

Each line's sites are gathered in a HyperLogLog sketch; sketches of one line
merge by aggregation, so a line with any number of copies costs one small sketch
per task.  Lines whose estimate lies near the threshold are counted exactly.

A text that many sites copy spreads its lines as well.  Boilerplate differs from
those by what stands next to it: other lines in each text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.llm.tables import read_table
from streamgate.session import stored

_SKETCH_BITS = 10
#: Three standard errors of such a sketch, 1.04 / sqrt(2 ** bits) each.
_NEAR = 3 * 1.04 / 2 ** (_SKETCH_BITS / 2)


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), _line_hash)


def _line_hash(line: Column) -> Column:
    """The hash of a line without the white space around it; null for a blank line."""
    trimmed = F.trim(line)
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _lines_on_sites(docs: DataFrame, min_sites: int, text_col: str, site_col: str) -> DataFrame:
    """Hashes of the lines found on at least ``min_sites`` distinct sites, one row each.  Rows without a site do not count."""
    lines = docs.where(F.col(site_col).isNotNull()).select(F.col(site_col).cast("string").alias("site"), F.explode(_line_hashes(F.col(text_col))).alias("line"))
    lines = lines.where(F.col("line").isNotNull())
    # Most lines occur once; only lines with enough occurrences to qualify need a sketch.
    frequent = lines.groupBy("line").agg(F.count("*").alias("n"), F.hll_sketch_agg("site", _SKETCH_BITS).alias("sites"))
    estimated = stored(
        frequent.where(F.col("n") >= min_sites).select("line", F.hll_sketch_estimate("sites").alias("sites")).where(F.col("sites") >= min_sites * (1 - _NEAR)), "line-sites"
    )
    far = F.col("sites") > min_sites * (1 + _NEAR)
    near = estimated.where(~far).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return estimated.where(far).select("line").unionByName(exact.select("line"))


def _lines_by_text(texts: DataFrame, lines: DataFrame, column: str, name: str) -> DataFrame:
    """For each ``key``, those of the hashes in ``column`` that are in ``lines``, as an array."""
    each = texts.select("key", F.explode(F.array_distinct(column)).alias("line"))
    return each.join(lines, "line", "left_semi").groupBy("key").agg(F.collect_set("line").alias(name))


def widespread_lines(docs: DataFrame, min_sites: int, text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Hashes of the boilerplate lines, one row each.

    These are on at least ``min_sites`` distinct sites and have as many different
    lines before or after them, none of which is there in more than half of the
    texts.  In copies of one text, edited or not, a line mostly keeps its
    neighbours, however many copies there are.  Lines already found are skipped
    when neighbours are compared, which goes on until no more are found, so that
    a menu of several lines is found from its ends.  Equal texts count once.
    """
    spread = stored(_lines_on_sites(docs, min_sites, text_col, site_col), "lines-on-sites")
    texts = docs.select(F.array_compact(_line_hashes(F.col(text_col))).alias("lines")).where(F.size("lines") > 1).distinct()
    texts = texts.select(F.xxhash64("lines").alias("key"), "lines")
    texts = stored(texts.join(_lines_by_text(texts, spread, "lines", "open"), "key"), "texts-with-spread-lines")
    found = spread.where("false")
    while True:
        # One occurrence a text, so that a refrain does not count as many texts.
        at = lambda line: F.array_position("lines", line).cast("int")
        places = F.transform("open", lambda line: F.struct(line.alias("line"), F.array(F.get("lines", at(line) - 2), F.get("lines", at(line))).alias("next_to")))
        sides = texts.select(F.explode(places).alias("place")).select("place.line", F.posexplode("place.next_to").alias("side", "neighbour"))
        neighbours = sides.where(F.col("neighbour").isNotNull()).groupBy("line", "side", "neighbour").agg(F.count("*").alias("n"))
        varied = neighbours.groupBy("line", "side").agg(F.count("*").alias("different"), F.max("n").alias("most"), F.sum("n").alias("n"))
        new = stored(varied.where((F.col("different") >= min_sites) & (F.col("most") * 2 <= F.col("n"))).select("line").distinct(), "boilerplate-lines")
        if new.isEmpty():
            return found
        found = found.unionByName(new)
        rest = texts.join(_lines_by_text(texts, new, "open", "gone"), "key", "left").withColumn("gone", F.coalesce("gone", F.array().cast("array<long>")))
        rest = rest.select("key", F.filter("lines", lambda line: ~F.array_contains("gone", line)).alias("lines"), F.array_except("open", "gone").alias("open"))
        texts = stored(rest.where(F.size("open") > 0), "texts-with-spread-lines")


def drop_widespread_lines(
    docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """Remove the boilerplate lines of at least ``min_sites`` sites (see :func:`widespread_lines`).

    Returns the same rows and columns with shorter texts.  A document wholly made
    up of such lines stays as it is, for document-level deduplication to judge.
    Null texts, blank lines and rows without an id stay as they are.  Rows that repeat an id are all cleaned.
    """
    found = stored(widespread_lines(docs, min_sites, text_col, site_col), "widespread-lines")
    lines = docs.select(F.col(id_col).alias("_id"), F.explode(F.array_distinct(_line_hashes(F.col(text_col)))).alias("line"))
    drops = lines.join(found, "line", "left_semi").groupBy("_id").agg(F.collect_set("line").alias("_drops"))
    joined = docs.join(drops, docs[id_col] == drops["_id"], "left")
    text = docs[text_col]
    rest = F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(F.array_contains("_drops", _line_hash(line)), F.lit(False)))
    own = F.exists(rest, lambda line: F.trim(line) != "")
    cleaned = F.when(F.col("_drops").isNotNull() & own, F.array_join(rest, "\n")).otherwise(text)
    return joined.select(*(cleaned.alias(c) if c == text_col else docs[c] for c in docs.columns))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sites share, and the length of what is left."""
    docs = read_table(spark, data_dir, "documents").withColumn("chars_before", F.length("text"))
    return drop_widespread_lines(docs).select("doc_id", "source", "text", "chars_before", F.length("text").alias("chars_after"))
