"""Path tables: read, overwrite and append, with a schema check before writing.

A layer table is a folder addressed by path, in a columnar format (Parquet by
default). Parquet keeps no transaction log, so two guarantees are added here:
an append whose columns or types differ from the stored ones is refused before
any file is written, and an append can carry a delivery id so that a restarted
job does not add the same delivery twice. A Parquet overwrite is not atomic: a
reader during the write may see a partial table; rerunning the job restores it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.sources import fs

WRITE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")


class SchemaMismatchError(ValueError):
    """The incoming rows do not have the stored table's columns and types."""


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of the table at ``path``."""
    return spark.read.format(fmt).load(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """One Parquet dataset, with its own column names and types."""
    return spark.read.parquet(path)


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(incoming: StructType, stored: StructType) -> None:
    """Raise ``SchemaMismatchError`` unless names, order and types agree (nullability aside)."""
    if _shape(incoming) != _shape(stored):
        raise SchemaMismatchError(f"incoming columns {_shape(incoming)} differ from stored {_shape(stored)}")


def table_exists(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, path)


def _deliveries(path: str) -> str:
    """Where a table's deliveries are noted: beside its folder, which an overwrite empties."""
    return f"{path.rstrip('/')}_deliveries"


def _load(spark: SparkSession, path: str) -> str:
    """Deliveries are noted for each load of a table, since replacing all rows also removes earlier deliveries."""
    folder = _deliveries(path)
    loads = fs.list_dirs(spark, folder) if fs.exists(spark, folder) else []
    return max(loads, default="load-000000")


def write_table(
    df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet", keeps_deliveries: bool = False
) -> None:
    """Write ``df`` to the table at ``path``.

    ``append`` first checks the schema against the stored table; ``overwrite``
    replaces contents and schema; ``ignore`` keeps an existing table;
    ``error``/``errorifexists`` fail if the table exists. An ``overwrite`` means
    that deliveries appended before are gone and may be appended again, unless
    the new rows still hold them (``keeps_deliveries``).
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    if mode == "append" and table_exists(spark, path):
        check_schema(df.schema, read_table(spark, path, fmt).schema)
    if mode == "overwrite" and not keeps_deliveries and fs.exists(spark, _deliveries(path)):
        next_load = int(_load(spark, path).removeprefix("load-")) + 1
        fs.make_dir(spark, fs.join(_deliveries(path), f"load-{next_load:06d}"))
    df.write.format(fmt).mode(mode).save(path)


def append_once(df: DataFrame, path: str, delivery_id: str, fmt: str = "parquet") -> bool:
    """Append a delivery exactly once, however often the job is stopped and run again.

    The delivery is first written in full beside the table, in
    ``<path>_deliveries``. Its files are then moved into the table one by one. A
    restart finds the complete copy and moves the files that are still there,
    also if other deliveries have been merged into the table since. Returns True
    if this call moved any. Tables must be plain folders of files.
    """
    spark = df.sparkSession
    staged = fs.join(_deliveries(path), _load(spark, path), delivery_id)
    if not fs.exists(spark, fs.join(staged, "_SUCCESS")):
        if table_exists(spark, path):
            check_schema(df.schema, read_table(spark, path, fmt).schema)
        df.write.format(fmt).mode("overwrite").save(staged)
    fs.make_dir(spark, path)
    return fs.move_files(spark, staged, path) > 0
