"""From raw documents to packed training sequences, in four stages.

Each stage reads what the one before it wrote: poor text goes first, then toxic
text, then all but one of each group of near-duplicates, and what is left is
packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import packing, quality_rules, simhash, toxicity
from panelkit.runtime import materialize


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def civil_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a model fitted on the labels outside the held-out quarter."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    model = toxicity.fit_on(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.keep_civil(docs, model)


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def packed_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences of token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_text),
    ("toxicity", civil_text),
    ("near-duplicates", distinct_text),
    ("packing", packed_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
