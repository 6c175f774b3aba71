"""Flat token files with 64-bit document offsets, written by Spark tasks and read by memory map.

A data set is a folder. Each part has three files of plain little-endian
numbers: ``.ids`` (unsigned, 16 bits where the vocabulary allows it, else 32),
``.ends`` (where each document ends in the part) and ``.docs`` (its id). Parts
follow each other in ascending document order. ``parts`` is a Parquet table of
their sizes, whose running sums place every document in the whole.

A task writes under a name of its own and renames the files when they are
complete, so a task that is repeated, or runs twice, leaves one copy.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import bpe
from panelkit.runtime import scratch_path

END_ID = 0
#: Stands for a missing document id.
NO_ID = -(2**63)
SUFFIXES = ("ids", "ends", "docs")


def _folder(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


def _numbers(path: str, name: str, kind: str) -> np.ndarray:
    """The numbers in a file: a memory map where the folder is mounted, else its bytes."""
    fs, folder = _folder(path)
    if isinstance(fs, pafs.LocalFileSystem):
        file = os.path.join(folder, name)
        return np.memmap(file, dtype=kind, mode="r") if os.path.getsize(file) else np.empty(0, kind)
    with fs.open_input_file(f"{folder}/{name}") as f:
        return np.frombuffer(f.read(), dtype=kind)


def write(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every document and write the data set to a new folder.

    ``end_id`` ends each document; a NULL or empty text has only that. Ids are
    integers; documents without one come first. Repeated ids are ordered by
    text. An empty table gives a data set without documents.
    """
    id_kind = "<u2" if bpe.byte_bpe(tokenizer).library.get_vocab_size() <= 1 << 16 else "<u4"
    end = end_id.to_bytes(4, "little")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _folder(path)
        fs.create_dir(folder, recursive=True)
        part = TaskContext.get().partitionId()
        attempt = f"{folder}/.{uuid.uuid4().hex}"
        ends, ids_of_docs, total = array("q"), array("q"), 0
        with fs.open_output_stream(f"{attempt}.ids") as out:
            for key, ids in bpe.encoded(batches, tokenizer):
                ids += end
                out.write(np.frombuffer(ids, "<u4").astype(id_kind).tobytes())
                total += len(ids) // 4
                ends.append(total)
                ids_of_docs.append(NO_ID if key is None else key)
        for suffix, numbers in (("ends", ends), ("docs", ids_of_docs)):
            with fs.open_output_stream(f"{attempt}.{suffix}") as out:
                out.write(numbers.tobytes())
        for suffix in SUFFIXES:
            fs.move(f"{attempt}.{suffix}", f"{folder}/part-{part:06d}.{suffix}")
        yield pa.record_batch([pa.array([part]), pa.array([len(ends)]), pa.array([total])], names=["part", "n_docs", "n_tokens"])

    (
        docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_part, "part long, n_docs long, n_tokens long")
        .withColumn("id_kind", F.lit(id_kind))
        .write.parquet(f"{path}/parts")
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it in the data set), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers. The list of parts is as
    long as the data set has files.
    """
    parts = sorted(spark.read.parquet(f"{path}/parts").where("n_docs > 0").collect())
    bases = [0, *accumulate(p["n_tokens"] for p in parts)]
    arrow = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for i in (i for batch in batches for i in batch.column(0).to_pylist()):
            name = f"part-{parts[i]['part']:06d}"
            ids, ends, keys = (
                _numbers(path, f"{name}.{suffix}", kind)
                for suffix, kind in zip(SUFFIXES, (parts[i]["id_kind"], "<i8", "<i8"), strict=True)
            )
            start = 0
            for key, end in zip(keys.tolist(), ends.tolist(), strict=True):
                yield (None if key == NO_ID else key), bases[i] + start, end - start, ids[start:end].astype("<u4").tobytes()
                start = end

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(
        lambda batches: bpe.gathered(documents(batches), arrow, lambda row: len(row[3])),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents, then read back each one's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    write(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
