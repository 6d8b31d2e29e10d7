"""Scans and sinks: catalog tables, Parquet, CSV and SQL over a view.

These are the only functions in the package that read or write storage. All
writers are single Spark jobs: no result passes through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkrecs.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a raw input table with its declared schema (see ``schemas.SCHEMAS``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table; filters on its partition columns prune partitions."""
    return spark.table(name)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan Parquet with the stored schema, or with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(
    spark: SparkSession, path: str, header: bool = False, schema: T.StructType | None = None
) -> DataFrame:
    """Scan CSV with default rules.

    Without a header every line is data and the columns are strings named
    ``_c0``, ``_c1``, ...; a quoted field keeps its commas; an empty field is null.
    """
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | str | None = None,
    mode: str = "error",
) -> None:
    """Write Parquet, optionally partitioned.

    With ``mode="overwrite"`` and partition columns, only the partitions present
    in ``df`` are replaced (dynamic partition overwrite), so rerunning one day
    leaves the other days untouched.
    """
    writer = df.write.mode(mode)
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer = writer.partitionBy(*cols).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _published_copy(spark: SparkSession, name: str) -> str | None:
    """The table that the view ``name`` shows, or None if there is no such view."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType != "VIEW":
        return None
    text = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'View Text'").first()["data_type"]
    return text.rsplit(" ", 1)[-1]


def write_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Publish ``df`` under ``name`` in the catalog, replacing its rows and schema in one step.

    ``name`` is a view of one of two tables, ``<name>_a`` and ``<name>_b``. The
    rows are written to the one not shown, and then the view is replaced. Readers
    always find a whole table, and one that is still reading the old rows can finish
    before the next publication. A failed write leaves everything as it was.
    Other modes write to the table that is shown. A plain table of that name is taken over.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    shown = _published_copy(spark, name)
    if mode != "overwrite":
        df.write.mode(mode).saveAsTable(shown or name)
        return
    fresh = f"{name}_b" if shown == f"{name}_a" else f"{name}_a"
    df.write.mode("overwrite").saveAsTable(fresh)
    if shown is None and spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_b")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {fresh}")


def write_new(df: DataFrame, parent: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder below ``parent`` and return it read back.

    Rows of earlier runs stay in their own folders and can't mix in.
    """
    path = f"{parent}/{uuid.uuid4().hex}"
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def query_view(df: DataFrame, sql: str, view: str = "input") -> DataFrame:
    """Run SQL over ``df``; the text names it as ``{input}`` (or ``{<view>}``).

    The frame is bound as a query argument rather than a global temporary view,
    so concurrent callers cannot clash on a view name.
    """
    return df.sparkSession.sql(sql, **{view: df})
