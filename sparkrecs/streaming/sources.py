"""Streaming file sources and sink helpers shared by the stream jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecs.sources.schemas import SCHEMAS


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read raw table ``name`` (``<name>*.parquet`` in ``data_dir``) as a stream.

    Each match is a file or, as Spark writes tables, a folder of files. The
    schema is declared, never inferred, so a malformed new file cannot change
    the stream's types.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def run_until_caught_up(*queries) -> None:
    """Wait for queries started with ``availableNow`` to drain their input."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None if nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def bucket(col: str, buckets: int) -> F.Column:
    """A stable hash bucket of ``col`` used to partition upserted tables."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def upsert_buckets(
    batch: DataFrame,
    table_path: str,
    keys: list[str],
    bucket_col: str,
    rebuild: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
) -> None:
    """Replace the rows of ``batch``'s keys in a bucket-partitioned Parquet table.

    Only the buckets the batch touches are read and rewritten (dynamic
    partition overwrite). The merged buckets are checkpointed before the
    write, so the job never overwrites files it is still reading. Rewriting
    with the same batch gives the same table, so a replayed micro-batch is
    harmless.
    """
    from sparkrecs.session import materialize

    spark = batch.sparkSession
    # At most one id per bucket: a bounded list that prunes the stored table.
    touched = [r[0] for r in batch.select(bucket_col).distinct().collect()]
    current = read_table_or_none(spark, table_path)
    if rebuild is not None:
        merged = rebuild(batch, current)
    elif current is None:
        merged = batch
    else:
        kept = current.where(F.col(bucket_col).isin(touched)).join(
            batch.select(*keys), keys, "left_anti"
        )
        merged = kept.unionByName(batch)
    merged = materialize(merged)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(bucket_col)
        .parquet(table_path)
    )
