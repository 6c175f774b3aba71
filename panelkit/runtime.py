"""Session-level helpers: the shared scratch folder and lineage cuts.

Intermediate results that must stay fixed across passes, and survive the loss
of an executor, are written as Parquet tables into the folder the cluster names
in ``spark.checkpoint.dir``, which cuts their lineage. Jobs that need scratch
tables (a landing folder, a bronze table built for a run) put them under the
same shared folder. Only when the session names no such folder (local runs and
tests) is a local one created. Jobs that store their result remove such
intermediate tables when they end (``scratch_removed``). Functions that return
a DataFrame may still read theirs, so these stay until the folder is cleared.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources import fs

log = logging.getLogger(__name__)

_local_fallback: dict[int, str] = {}
_written: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("written", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a local folder; a cluster session
    without one is an error, since executors could not share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        # A folder on the driver's disk is not shared with the executors.
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster (for example on HDFS or S3)")
    key = id(sc)
    if key not in _local_fallback:
        log.info("spark.checkpoint.dir is not set; using a local folder for this local session")
        _local_fallback[key] = tempfile.mkdtemp(prefix="panelkit-ckpt-")
        sc.setCheckpointDir(_local_fallback[key])
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint`` but costs one columnar write
    (``checkpoint`` computes its input twice and stores serialised rows), and
    later reads prune columns. Used for large intermediate results whose rows
    must stay fixed across passes.
    """
    path = scratch_path(df.sparkSession, label)
    written = _written.get()
    if written is not None:
        written.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_removed() -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside the block, or decorated function, when it ends.

    Nothing that reads such a table may be used afterwards.
    """
    written: list[tuple[SparkSession, str]] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for spark, path in written:
            fs.remove_folder(spark, path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for job scratch tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
