"""Encoding and decoding with a word-level BPE vocabulary, from a table of distinct words.

Such a vocabulary never merges across white space. Spark therefore splits and
counts the words of all documents, and each word of the table is encoded once.
Its pieces come from a join with the vocabulary, id by id. Every document then
takes the ids and pieces of its words by their position.

The table is sent to every task, so it is bounded: it holds the most frequent
words, as many as ``TABLE_WORDS`` allows. A task encodes the remaining rare
words where it meets them, so no document loses any.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from panelkit.llm import bpe
from panelkit.llm.exprs import text_or_empty, words_of
from panelkit.runtime import materialize

#: Words in the table that every task receives, and the longest of them (30 MB together).
TABLE_WORDS = 200_000
LONGEST_WORD = 40
#: Counts above this are alike when the table's least count is chosen.
COUNT_LEVELS = 1_000
#: Marks that often follow a word.
MARKS = (b".", b",")


@lru_cache(maxsize=2)
def library(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The most frequent words of all documents, ``TABLE_WORDS`` at most.

    Words of equal count stay or go together.
    """
    counts = materialize(
        docs.select(F.explode(words_of(F.lower(text_or_empty(docs[text_col])))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(f"n > 1 AND length(word) <= {LONGEST_WORD}"),
        "word-counts",
    )
    levels = counts.groupBy(F.least("n", F.lit(COUNT_LEVELS)).alias("level")).agg(F.count("*").alias("words")).collect()
    levels = sorted(levels, key=lambda r: -r["level"])
    fitting = [r["level"] for r, total in zip(levels, accumulate(r["words"] for r in levels), strict=True) if total <= TABLE_WORDS]
    return counts.where(F.col("n") >= (fitting[-1] if fitting else COUNT_LEVELS + 1)).select("word").limit(TABLE_WORDS)


def encoded_words(words: DataFrame, tokenizer: str) -> DataFrame:
    """``word`` with its ``ids`` and, through a join with the vocabulary, its ``pieces``, both joined by spaces."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = library(tokenizer).encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.record_batch(
                [batch.column(0), pa.array([e.ids for e in found], pa.list_(pa.int32()))], names=["word", "ids"]
            )

    vocabulary = words.sparkSession.createDataFrame(
        [(i, piece) for piece, i in library(tokenizer).get_vocab().items()], "id int, piece string"
    )
    each = words.mapInArrow(encode, "word string, ids array<int>").select("word", F.posexplode_outer("ids").alias("at", "id"))
    return (
        each.join(F.broadcast(vocabulary), "id", "left")  # as large as the vocabulary file
        .groupBy("word")
        .agg(F.sort_array(F.collect_list(F.struct("at", "id", "piece"))).alias("parts"))
        .select("word", F.array_join("parts.id", " ").alias("ids"), F.array_join("parts.piece", " ").alias("pieces"))
    )


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the ``decoded`` text; ids and pieces are joined by spaces.

    The same as the tokenizer file's own library returns for each whole text,
    without special tokens, truncation or padding. A NULL or empty text has no
    ids and decodes to an empty text. Repeated rows are returned once each.
    """
    table = encoded_words(frequent_words(docs, text_col), tokenizer).collect()
    shared = docs.sparkSession.sparkContext.broadcast({r["word"].encode(): (r["ids"].encode(), r["pieces"].encode()) for r in table})
    schema = T.StructType([
        bpe.id_field(docs, id_col),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.StringType()),
        T.StructField("decoded", T.StringType()),
    ])
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        table, rare = shared.value, {}
        for batch in batches:
            for at in range(0, batch.num_rows, bpe.ROWS_AT_ONCE):
                part = batch.slice(at, bpe.ROWS_AT_ONCE)
                texts = [_words(t or "") for t in part.column(1).to_pylist()]
                if len(rare) > TABLE_WORDS:
                    rare.clear()
                _encode_rare(set().union(*texts).difference(table), table, rare, tokenizer)
                for key, words in zip(part.column(0), texts, strict=True):
                    pairs = [table.get(w) or rare[w] for w in words]
                    ids = b" ".join([p[0] for p in pairs if p[0]])
                    decoded = b" ".join([p[1] for p in pairs if p[0]])
                    yield key.as_py(), ids.count(b" ") + bool(ids), ids.decode(), decoded.decode()

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(
        lambda batches: bpe.gathered(rows(batches), arrow, lambda row: len(row[2]) + len(row[3])), schema
    )


def _words(text: str) -> list[bytes]:
    """The words of a text, A to Z as a to z, which the vocabulary does too. Special tokens are matched as written."""
    return (text.encode() if "<|" in text else text.encode().lower()).split()


def _encode_rare(words: set[bytes], table: dict, rare: dict, tokenizer: str) -> None:
    """Add words that are not in the table to ``rare``.

    A word and the full stop or comma after it are encoded apart in any case,
    so only the word is looked up or encoded.
    """
    words = words.difference(rare)
    bare = {w: w[:-1] for w in words if w[-1:] in MARKS and w[-2:-1].isalpha()}
    new = list(words.difference(bare).union(bare.values(), MARKS).difference(table, rare))
    found = library(tokenizer).encode_batch([w.decode() for w in new], add_special_tokens=False)
    for w, e in zip(new, found, strict=True):
        rare[w] = " ".join(map(str, e.ids)).encode(), " ".join(e.tokens).encode()
    for w, word in bare.items():
        (ids, pieces), mark = table.get(word) or rare[word], table.get(w[-1:]) or rare[w[-1:]]
        rare[w] = ids + b" " + mark[0], pieces + b" " + mark[1]


def round_trip_digests(spark, folder: str) -> DataFrame:
    """Token count and checksums of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
