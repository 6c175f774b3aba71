"""Catalog tables: replace one table, or import a tree of Parquet datasets.

A tree ``<root>/<schema>/<table>/`` of Parquet datasets becomes catalog tables
``schema.table``. Each import replaces the table's rows and schema, so a
dataset whose columns changed replaces the older definition rather than
merging with it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources import fs


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create the namespace if it is missing (optionally at a shared location)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(schema)}{where}")


def replace_catalog_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    namespace_location: str | None = None,
) -> None:
    """Replace the rows and schema of catalog table ``schema.table`` with ``df``.

    Creates the namespace first if it is missing.
    """
    schema = name.rsplit(".", 1)[0] if "." in name else None
    if schema:
        create_namespace(spark, schema, namespace_location)
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("overwriteSchema", "true")
        .saveAsTable(_quote(name))
    )


def find_datasets(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(schema, table) pairs for every ``root/<schema>/<table>`` folder."""
    return [
        (schema, table)
        for schema in fs.list_dirs(spark, root)
        for table in fs.list_dirs(spark, fs.join(root, schema))
    ]


def import_catalog(
    spark: SparkSession,
    root: str,
    location_root: str | None = None,
) -> DataFrame:
    """Load every ``root/<schema>/<table>`` Parquet dataset as ``schema.table``.

    Returns one row per imported table (schema_name, table_name, row_count,
    column_count) read back from the catalog. ``location_root``, if given,
    places newly created namespaces under that shared folder. Folder names that
    the catalog cannot take (letters, digits and underscores only) raise
    ``ValueError`` before any table is written.
    """
    imported = []
    found = find_datasets(spark, root)
    if bad := sorted({name for pair in found for name in pair if not re.fullmatch("[A-Za-z0-9_]+", name)}):
        raise ValueError(f"{len(bad)} folder name(s) cannot name a schema or table, e.g. {bad[:20]}")
    for schema, table in found:
        df = spark.read.parquet(fs.join(root, schema, table))
        loc = fs.join(location_root, f"{schema}.db") if location_root else None
        replace_catalog_table(spark, df, f"{schema}.{table}", namespace_location=loc)
        imported.append((schema, table))
    parts = [
        spark.table(_quote(f"{schema}.{table}")).agg(
            F.lit(schema).alias("schema_name"),
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(spark.table(_quote(f"{schema}.{table}")).columns)).alias("column_count"),
        )
        for schema, table in imported
    ]
    if not parts:
        return spark.createDataFrame([], "schema_name string, table_name string, row_count bigint, column_count int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
