"""Licence notices in text: a paragraph classifier on word n-grams, confirmed by comparison with known notices.

A multinomial logistic regression is fitted on the notices below, parts of them
and ordinary paragraphs.  Only word pairs and triples of the notices have a
weight, so scoring is a join of each paragraph's n-grams with a small table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.llm.tables import read_table
from streamgate.session import stored

#: Licence families and the wording of their usual notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Licensed under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC0", "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0 Universal"),
    ("All rights reserved", "All rights reserved."),
]
#: Invented sentences that use the same words without being a notice.
NOT_NOTICES = [
    "The driver was licensed under the old rules before the public transport act.",
    "A copy of the letter was released under the door to the general public.",
    "The table was reserved for all of the guests with rights to the terms of the work.",
    "You may not use this road with or without a permit in the general area.",
    "The new version 3 of the timetable is free of charge to any person.",
    "In source and in spirit this work is subject to the weather and the terms of the season.",
]
UNKNOWN = "unknown"


def words_of(text: Column) -> Column:
    """The words of a text in lower case and without signs."""
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda w: w != "")


def word_runs(words: Column) -> Column:
    """The distinct pairs and triples of neighbouring words."""
    joined = lambda a, b: F.concat(a, F.lit(" "), b)  # null where the shorter array has ended
    later = lambda start: F.slice(words, start, F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, later(2), joined)
    return F.array_distinct(F.array_compact(F.concat(pairs, F.zip_with(pairs, later(3), joined))))


def _long_words() -> list[str]:
    """The words of six or more letters in the notices; every notice has one."""
    return sorted({word for _, notice in NOTICES for word in re.split("[^a-z0-9]+", notice.lower()) if len(word) >= 6})


def _pieces(text: Column) -> Column:
    """Every line of a text, and every few lines without a blank one between them that can hold a wrapped notice.

    A notice that starts in one line ends before more words than the longest notice has.
    """
    longest = max(len(re.findall("[a-z0-9]+", notice.lower())) for _, notice in NOTICES)
    lines = F.split(text, "\n")
    each = F.transform(lines, lambda line: F.struct(line.alias("text"), words_of(line).alias("words")))

    def from_line(some: Column, start: Column) -> Column:
        def piece(n: Column) -> Column:
            part = F.slice(some, start + 1, n)
            return F.struct(start.alias("paragraph"), n.alias("lines"), F.array_join(part["text"], "\n").alias("text"), F.flatten(part["words"]).alias("words"))

        between = lambda n: F.flatten(F.slice(some, start + 2, F.greatest(n - 2, F.lit(0)))["words"])
        full = lambda n: ~F.exists(F.slice(some, start + 1, n), lambda line: F.size(line["words"]) == 0)
        lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.size(some) - start))
        return F.transform(F.filter(lengths, lambda n: (n == 1) | ((F.size(between(n)) < longest) & full(n))), piece)

    # The one element keeps the words of each line from being found again for every piece.
    return F.flatten(F.flatten(F.transform(F.array(each), lambda some: F.transform(F.sequence(F.lit(0), F.size(some) - 1), lambda start: from_line(some, start)))))


def _without_overlaps(hits: Column) -> Column:
    """The best matches of a text, each without the weaker ones that share lines with it.

    A confirmed notice of another family stays, as it can start in the line where one ends.
    """
    def add(taken: Column, hit: Column) -> Column:
        meets = lambda t: (t["paragraph"] < hit["paragraph"] + hit["lines"]) & (hit["paragraph"] < t["paragraph"] + t["lines"])
        return F.when(F.exists(taken, lambda t: meets(t) & ((t["family"] == hit["family"]) | ~hit["confirmed"])), taken).otherwise(F.concat(taken, F.array(hit)))

    return F.aggregate(F.array_sort(hits), F.slice(hits, 1, 0), add)


def _runs(text: Column) -> Column:
    return word_runs(words_of(text))


def _fitted(spark: SparkSession, ordinary: list[str]) -> tuple[DataFrame, list[str], list[float], float]:
    """Weights by n-gram, families, intercepts, and the least probability that tells a notice from an ordinary paragraph."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    examples = []
    for family, notice in NOTICES:
        words = notice.split()
        parts = [notice] if len(words) < 12 else [notice, " ".join(words[: len(words) * 2 // 3]), " ".join(words[len(words) // 3 :])]
        examples += [(family, part, 0) for part in parts for _ in range(4)]
    examples += [(UNKNOWN, text, 0) for text in NOT_NOTICES * 4]
    examples += [(UNKNOWN, text, i % 2) for i, text in enumerate(ordinary)]
    families = sorted({family for family, _ in NOTICES}) + [UNKNOWN]
    rows = spark.createDataFrame(examples, "family string, text string, held_out int").coalesce(1)
    rows = rows.withColumn("runs", _runs(F.col("text"))).withColumn("label", (F.array_position(F.lit(families), F.col("family")) - 1).cast("double"))
    vocabulary = spark.createDataFrame(NOTICES, "family string, text string").select(F.explode(_runs(F.col("text"))).alias("run")).distinct()
    names = sorted(row["run"] for row in vocabulary.collect())
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="runs", outputCol="features").setBinary(True).transform(rows)
    model = LogisticRegression(family="multinomial", regParam=0.002, maxIter=60).fit(vectors.where("held_out = 0"))
    weights = spark.createDataFrame([(run, w) for run, w in zip(names, model.coefficientMatrix.toArray().T.tolist())], "run string, weights array<double>")
    # Nothing that is as sure as the surest ordinary paragraph left out of the fit counts as a notice.
    from pyspark.ml.functions import vector_to_array

    left_out = model.transform(vectors.where("held_out = 1")).select(F.array_max(F.slice(vector_to_array("probability"), 1, len(families) - 1)).alias("p"))
    surest = left_out.agg(F.max("p")).first()[0] or 0.0
    return weights, families, list(model.interceptVector.toArray().tolist()), max(0.5, min(surest, 0.9))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 500, least_overlap: float = 0.7) -> DataFrame:
    """Licence notices in every whole text: ``doc_id, paragraph, family, probability, overlap, confirmed, text``.

    One row per paragraph that the classifier gives to a licence family rather
    than to the unknown class.  A paragraph is a line of the text, or the few
    lines over which a notice is wrapped; ``paragraph`` is its first line,
    counted from 0.
    ``overlap`` is the largest share of a known notice's n-grams that the
    paragraph has, and ``confirmed`` tells whether it reaches ``least_overlap``.
    A paragraph without any of the notices' longer words is unknown without being
    scored.  Null and empty texts and paragraphs of one word have no notice.  Repeated
    rows are reported as often as they occur.  Other columns are ignored.

    The ordinary paragraphs of the fit are the first lines of at most
    ``sample_rows`` texts; those that resemble a notice are left out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    notices = spark.createDataFrame(NOTICES, "family string, notice string").select("family", _runs(F.col("notice")).alias("notice"))
    known = spark.createDataFrame(NOTICES, "family string, notice string").select(F.explode(_runs(F.col("notice"))).alias("run")).distinct()
    first_lines = rows.where(F.length("text") > 0).select(F.substring(F.split("text", "\n")[0], 1, 500).alias("line")).limit(sample_rows)
    runs_of_notices = F.lit([row["run"] for row in known.collect()])
    ordinary = first_lines.where(F.size(F.array_intersect(_runs(F.col("line")), runs_of_notices)) < 2)
    weights, families, intercepts, least = _fitted(spark, sorted(row["line"] for row in ordinary.collect()))

    # Both joined tables are made from the notices above, so their size is fixed.
    paragraphs = rows.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    paragraphs = paragraphs.where(F.arrays_overlap(words_of(F.col("text")), F.lit(_long_words()))).select("doc_id", "row", F.explode(_pieces(F.col("text"))).alias("piece"))
    paragraphs = paragraphs.select("doc_id", "row", "piece.*").where(F.arrays_overlap("words", F.lit(_long_words())))
    matched = paragraphs.select("*", F.explode(word_runs(F.col("words"))).alias("run")).drop("words").join(F.broadcast(weights), "run")
    sums = [F.sum(F.col("weights")[i]) + intercepts[i] for i in range(len(families))]
    scored = matched.groupBy("row", "paragraph", "lines").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"), F.array(*sums).alias("logits"))
    top = F.array_max("logits")
    best = scored.select(
        "row", "doc_id", "paragraph", "lines", "text",
        F.element_at(F.lit(families), F.array_position("logits", top).cast("int")).alias("family"),
        (1 / F.aggregate("logits", F.lit(0.0), lambda total, x: total + F.exp(x - top))).alias("probability"),
    ).where((F.col("family") != UNKNOWN) & (F.col("probability") >= least))
    compared = best.join(F.broadcast(notices.groupBy("family").agg(F.collect_list("notice").alias("notices"))), "family")
    overlap = F.array_max(F.transform("notices", lambda notice: F.size(F.array_intersect(_runs(F.col("text")), notice)) / F.size(notice)))
    compared = compared.withColumn("overlap", overlap).withColumn("confirmed", F.col("overlap") >= least_overlap)
    hit = F.struct((-F.col("overlap")).alias("order"), "lines", "paragraph", "doc_id", "family", "probability", "overlap", "confirmed", "text")
    hits = compared.groupBy("row").agg(F.collect_list(hit).alias("hits")).select(F.explode(_without_overlaps(F.col("hits"))).alias("hit"))
    return hits.select(*(f"hit.{c}" for c in ("doc_id", "paragraph", "family", "probability", "overlap", "confirmed", "text")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family and whether it matches a known wording."""
    return find_licences(read_table(spark, data_dir, "documents"))
