"""Packing documents into training sequences by powers of two.

Each document is cut into pieces whose lengths are powers of two: as many full
sequences as fit, then one piece for each bit of what remains. A piece fills a
sequence of its own length, so no sequence crosses documents and none is
padded. Sequences of one length form a bucket, and a trainer draws each batch
from one bucket.

Documents are cut where they lie. There is no shuffle, and no task holds more
than one document and a few megabytes of output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from panelkit.llm import bpe

SEQUENCE_TOKENS = 1024
END_ID = 0


def binary_lengths(n: int, longest: int = SEQUENCE_TOKENS) -> Iterator[int]:
    """Powers of two, ``longest`` at most, that add up to ``n``, longest first."""
    for _ in range(n // longest):
        yield longest
    rest = n % longest
    while rest:
        yield (power := 1 << (rest.bit_length() - 1))
        rest -= power


def pack(
    docs: DataFrame,
    tokenizer: str,
    longest: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: its document, place, ids (little-endian unsigned 32-bit) and sequence.

    ``length`` is both the piece's length and its bucket. ``end_id`` ends every
    document, so a NULL or empty text gives one piece of one id. Repeated rows
    are packed once each. An empty table gives no pieces. ``longest`` is a power
    of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    schema = T.StructType([
        bpe.id_field(docs, id_col),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
    ])
    arrow = to_arrow_schema(schema)
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, ids in bpe.encoded(batches, tokenizer):
            ids += end
            start, n = 0, len(ids) // 4
            for length in binary_lengths(n, longest):
                yield key, start, length, ids[4 * start : 4 * (start + length)], n
                start += length

    return (
        docs.select(docs[id_col], docs[text_col])
        .mapInArrow(lambda batches: bpe.gathered(pieces(batches), arrow, lambda row: len(row[3])), schema)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences with one folder for each length."""
    pieces.select("sequence_id", "doc_id", "start", "length", "ids").write.partitionBy("length").parquet(path)


def packed_documents(spark, folder: str) -> DataFrame:
    """Every piece of every document with the checksum of its ids and its place in a sequence."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return checksums(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
