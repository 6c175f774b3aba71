"""License scan by diagonal voting over word pairs.

Every pair of neighbouring words is looked up among the positions of known
license phrases and notices. A pair found at word ``i`` of a document and word
``j`` of a template votes for the diagonal ``i - j``. A whole phrase puts all its
votes on one diagonal. A notice with words added or left out spreads them over
neighbouring ones, which are merged. Each span is then verified: enough of the
template's pairs must follow each other in its order, over about its length.

All work is done by built-in functions. Pairs that occur in no template are
dropped before rows are made of them, and the templates are a short fixed list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.exprs import let, text_or_empty

#: Phrases that name a license, found word for word.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further names and the first words of standard notices, found with small changes too.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "mozilla public licence": "mpl",
    "general public licence": "gpl",
    "apache licence": "apache",
    "mit licence": "mit",
    "isc license": "isc",
    "bsd license": "bsd",
    "bsd licence": "bsd",
    "2 clause bsd": "bsd",
    "3 clause bsd": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "eclipse public license": "epl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited "
    "to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied "
    "warranties": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "the software is provided as is and the author disclaims all warranties with regard to this software": "isc",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license": "gpl",
}
#: Diagonals this close belong together in a template of more than ``SHORT`` words.
SLACK = 3
SHORT = 6
#: The share of a template's word pairs that a span must hold in order, and how much longer than them it may be.
COVERAGE = 0.8
STRETCH = 1.25

#: Everything but ASCII letters, digits and characters beyond ASCII separates words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row per word pair of each template: ``pair``, ``template``, ``at``, ``pairs`` and its label."""
    rows = [
        (f"{kind}:{text}", a, b, i, len(words) - 1, label, kind == "name")
        for kind, templates in (("name", NAMES), ("notice", NOTICES))
        for text, label in templates.items()
        for words in [text.split()]
        for i, (a, b) in enumerate(zip(words, words[1:], strict=False))
    ]
    table = spark.createDataFrame(
        rows, "template string, a string, b string, at int, pairs int, label string, is_name boolean"
    )
    return table.withColumn("pair", F.xxhash64(F.xxhash64("a"), F.xxhash64("b"))).drop("a", "b")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of licenses in each document.

    One row per document with ``n_words`` and ``spans``: template, label, first
    word, share of its pairs found, and whether it is a name. A NULL or empty
    text has no words. Repeated rows are returned once each.
    """
    templates = template_pairs(docs.sparkSession)
    known = [r["pair"] for r in templates.select("pair").distinct().collect()]

    def found_pairs(words):
        def pairs(hashes):
            votes = F.transform(
                hashes,
                lambda h, i: let(
                    F.xxhash64(h, F.get(hashes, i + 1)),
                    lambda pair: F.when(pair.isin(known), F.struct(i.alias("word"), pair.alias("pair"))),
                ),
            )
            return F.filter(votes, lambda v: v.isNotNull())

        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            let(F.transform(words, lambda w: F.xxhash64(w)), pairs).alias("found"),
        )

    # Full lower-casing changes neither where words end nor which of them equal a template's.
    words = F.array_remove(F.split(F.lower(text_or_empty(docs[text_col])), GAP), "")
    doc = ["row", "doc_id", "n_words"]
    votes = (
        docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("doc_id"), let(words, found_pairs).alias("w"))
        .select("row", "doc_id", "w.n_words", F.explode_outer("w.found").alias("vote"))
        .select(*doc, "vote.word", "vote.pair")
        .join(F.broadcast(templates), "pair", "left")  # as long as the templates above
    )
    diagonals = votes.groupBy(*doc, "template", "label", "is_name", "pairs", (F.col("word") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("ats")
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    slack = F.when(F.col("pairs") >= SHORT, SLACK).otherwise(0)
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(True))
    placed = F.transform("ats", lambda at: F.struct((F.col("diagonal") + at).alias("word"), at.alias("at")))
    in_order = F.filter("found", lambda pair, i: F.coalesce(pair["at"] > F.get("found", i - 1)["at"], F.lit(True)))
    spans = (
        diagonals.withColumn("starts", starts.cast("int"))
        .withColumn("span", F.sum("starts").over(along))
        .groupBy(*doc, "template", "label", "is_name", "pairs", "span")
        .agg(F.min("diagonal").cast("long").alias("first_word"), F.array_sort(F.flatten(F.collect_list(placed))).alias("found"))
        .withColumn("coverage", F.size(F.array_distinct(F.transform(in_order, lambda p: p["at"]))) / F.col("pairs"))
        .withColumn("length", F.try_element_at("found", F.lit(-1))["word"] - F.get("found", F.lit(0))["word"] + 1)
    )
    whole = (F.col("length") <= STRETCH * F.col("pairs") + slack) & (F.col("coverage") >= F.when(F.col("pairs") >= SHORT, COVERAGE).otherwise(1.0))
    kept = F.when(whole, F.struct("template", "label", "first_word", "coverage", "is_name"))
    return spans.groupBy(*doc).agg(F.collect_list(kept).alias("spans")).drop("row")


def summary(scanned: DataFrame) -> DataFrame:
    """Places and labels of license names, all labels, and the best share of a template found."""
    names = F.filter("spans", lambda s: s["is_name"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(F.transform(names, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(names, lambda s: s["first_word"])).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses named or quoted in every document."""
    return summary(scan(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")))
