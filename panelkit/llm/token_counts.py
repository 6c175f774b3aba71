"""Token totals of a corpus under every context limit, from one exact length histogram.

Documents are counted by their encoded length. Sums from the longest length
down then say, for any limit, how many documents exceed it and how many tokens
are left after truncation, without looking at the documents again.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm import bpe
from panelkit.runtime import materialize

#: Lengths summed together first, so that no task has to hold the whole histogram.
BLOCK = 1024
#: Context limits in common use, answered even if no document has just that length.
USUAL_LIMITS = tuple(2**n for n in range(9, 18))


def token_lengths(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """The encoded length of each document; 0 for a NULL or empty text."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = bpe.byte_bpe(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, bpe.ROWS_AT_ONCE):
                texts = batch.column(0).slice(at, bpe.ROWS_AT_ONCE).to_pylist()
                yield pa.record_batch([pa.array([len(encode(t)) // 4 for t in texts], pa.int64())], names=["n_tokens"])

    return docs.select(docs[text_col]).mapInArrow(lengths, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_docs`` for each length that occurs."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def limits_table(histogram: DataFrame, limits: Iterable[int] = ()) -> DataFrame:
    """What each length means as a context limit.

    One row for each length that occurs and each of ``limits``: documents of that length, documents
    and tokens at or above it, tokens left if every document is cut to it, and
    the share of documents that fit (the quantile of that length). An empty
    histogram gives no rows.
    """
    if asked := [(limit, 0) for limit in limits]:  # lengths of no document, so that they change no sum
        more = histogram.sparkSession.createDataFrame(asked, "n_tokens long, n_docs long")
        histogram = histogram.unionByName(more).groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    blocks = (
        histogram.groupBy(F.expr(f"n_tokens div {BLOCK}").alias("block"))
        .agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    )
    down = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    above = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(down), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(down), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("all_tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)

    def suffix(value: Column, start: str) -> Column:
        return F.sum(value).over(within) + F.col(start)

    sums = (
        histogram.withColumn("block", F.expr(f"n_tokens div {BLOCK}"))
        .join(above, "block")
        .withColumn("docs_at_least", suffix(F.col("n_docs"), "docs_above"))
        .withColumn("tokens_at_least", suffix(F.col("n_docs") * F.col("n_tokens"), "tokens_above"))
    )
    return sums.where("all_docs > 0").select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias("tokens_if_cut"),
        ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("all_docs")).alias("share_that_fits"),
    )


def token_budget(spark, folder: str) -> DataFrame:
    """Totals, quantiles and truncated totals of all documents for every context limit."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    histogram = length_histogram(token_lengths(docs, tokenizer))
    return limits_table(materialize(histogram, "token-lengths"), USUAL_LIMITS)


def context_limits(spark, folder: str, limits: Iterable[int] = tuple(2**n for n in range(9, 16))) -> DataFrame:
    """For each context limit, how many documents fit it, and the tokens kept and lost if longer ones are cut.

    Documents without a text do not count.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").where("text IS NOT NULL")
    histogram = length_histogram(token_lengths(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    return fitting(materialize(histogram, "token-lengths"), limits)


def fitting(histogram: DataFrame, limits: Iterable[int]) -> DataFrame:
    """``context_limit``, ``documents`` of at most that length, ``tokens`` kept and ``truncated_tokens``; a row for each limit."""
    limits = sorted(set(limits))
    table = limits_table(histogram, limits)
    total = F.coalesce(histogram.agg(F.sum(F.col("n_docs") * F.col("n_tokens"))).scalar(), F.lit(0))
    count = F.coalesce(histogram.agg(F.sum("n_docs")).scalar(), F.lit(0))
    asked = histogram.sparkSession.createDataFrame([(n,) for n in limits], "n_tokens long")
    kept = F.coalesce("tokens_if_cut", F.lit(0))
    above = F.coalesce(F.col("docs_at_least") - F.col("n_docs"), F.lit(0))
    return asked.join(table, "n_tokens", "left").select(
        F.col("n_tokens").cast("int").alias("context_limit"), (count - above).alias("documents"), kept.alias("tokens"), (total - kept).alias("truncated_tokens")
    )
