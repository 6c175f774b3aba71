"""Continuous ingestion of landing files into bronze with Structured Streaming.

The file source watches the landing folder and hands each micro-batch of newly
arrived files to ``foreachBatch``. There, each file's header is read and
checked and the fields are bound by name (``panelkit.sources.landing``); rows
of good files are appended to bronze. Files with a wrong header, and lines that
cannot be read, are recorded in a rejects table instead of stopping the stream.

Exactly once: the source records in its checkpoint which files belong to which
batch, and a restarted query replays an unfinished batch with the same files
and the same batch id. Each batch writes into its own folder
``<bronze>/batch_id=<id>`` in overwrite mode, so a replay replaces its own
earlier attempt instead of adding to it. Bronze is read as one table over all
batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelkit import presets
from panelkit.operators.keys import broadcast_row_limit
from panelkit.sources import fs
from panelkit.sources.landing import (
    bind_by_header,
    file_headers,
    readable,
    rejected,
    text_lines,
)

#: The file source ignores files much older than the newest one it has seen. Late
#: files count here, so the limit is a century. The checkpoint then remembers the
#: name of every file ever loaded.
MAX_FILE_AGE = "36500d"


def _batch_writer(bronze_path: str, rejects_path: str, schema: StructType, fmt: str, delimiter: str = ";"):
    names = schema.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        headers = file_headers(batch, names, delimiter).cache()  # one row per file, used several times
        try:
            small = headers.count() <= broadcast_row_limit(batch.sparkSession)
            parsed = bind_by_header(batch, headers, schema, small, delimiter)
            seen = Observation()
            counted = parsed.observe(seen, F.count_if(F.col("_reason").isNotNull()).alias("rejected"))
            readable(counted).write.format(fmt).mode("overwrite").save(fs.join(bronze_path, f"batch_id={batch_id}"))
            # The lines are only parsed again if some have to be set aside, or were by an earlier attempt.
            rejects = fs.join(rejects_path, f"batch_id={batch_id}")
            if seen.get["rejected"] or fs.exists(batch.sparkSession, rejects):
                rejected(parsed).write.format(fmt).mode("overwrite").save(rejects)
        finally:
            headers.unpersist()

    return write


def start_landing_stream(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    checkpoint_path: str,
    rejects_path: str,
    schema: StructType = presets.PANEL_SCHEMA,
    delimiter: str = ";",
    fmt: str = "parquet",
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingestion query; ``available_now`` processes what has arrived and stops."""
    lines = text_lines(spark.readStream.option("maxFileAge", MAX_FILE_AGE), landing_path)
    writer = lines.writeStream.foreachBatch(_batch_writer(bronze_path, rejects_path, schema, fmt, delimiter)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    checkpoint_path: str,
    rejects_path: str,
    **options,
) -> None:
    """Process every file that has arrived so far, then stop (a scheduled run)."""
    query = start_landing_stream(
        spark, landing_path, bronze_path, checkpoint_path, rejects_path, available_now=True, **options
    )
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze_path: str, schema: StructType = presets.PANEL_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """All rows appended by the stream, in the schema's columns."""
    if not fs.exists(spark, bronze_path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).load(bronze_path).select(*schema.fieldNames())


def read_rejects(spark: SparkSession, rejects_path: str, fmt: str = "parquet") -> DataFrame:
    """What the stream set aside: files with a wrong header (with that line) and unreadable lines."""
    if not fs.exists(spark, rejects_path):
        return spark.createDataFrame([], "file_path string, line string, reason string, batch_id bigint")
    return spark.read.format(fmt).load(rejects_path).select("file_path", "line", "reason", "batch_id")
