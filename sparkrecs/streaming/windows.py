"""Hourly goods activity from the event stream.

A row counts for the hour window of its event time if it arrived (its
``ingested_at``) at most ``lateness`` after the window ended. Nothing else
makes a row late, so the result does not depend on the order of the rows or on
how the feed is split into files and batches.

Each micro-batch stores its rows that count, then counts the windows that are
due again from all stored rows. A window is due once the arrival clock has
passed its close time; if a row that counts still comes later, the window is
due again in that batch. Windows still open when the feed ends are emitted by
``emit_open_windows``. Every folder is named for its batch and replaced as a
whole, so a replayed batch repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrecs.streaming.sources import read_table_or_none

LATENESS = timedelta(hours=1)
_OPEN_SCHEMA = "batch long, clock timestamp_ntz, windows array<timestamp_ntz>"


def window_in_time(lateness: timedelta = LATENESS) -> Column:
    """Start of the hour window that an event row counts for, or null if it does not count."""
    start = F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz")
    in_time = F.col("ingested_at") <= start + F.lit(timedelta(hours=1) + lateness)
    return F.when(F.col("goods_id").isNotNull() & in_time, start)


def hourly_goods_activity(rows: DataFrame) -> DataFrame:
    """Per goods and hour window: distinct events and distinct non-null users."""
    return rows.groupBy("goods_id", "window_start").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("user_id").alias("users"),
    )


def _emit(spark: SparkSession, out_dir: str, windows: list[datetime], step: int,
          finish: Callable[[DataFrame], DataFrame]) -> None:
    """Count ``windows`` from all stored rows and write them as output ``step``."""
    days = sorted({w.date() for w in windows})
    rows = spark.read.parquet(f"{out_dir}/rows").where(
        F.col("day").isin(days) & F.col("window_start").isin(windows)
    )
    finish(hourly_goods_activity(rows)).write.mode("overwrite").parquet(
        f"{out_dir}/windows/step={step}"
    )


def emit_closed_windows(out_dir: str, finish: Callable[[DataFrame], DataFrame] = lambda h: h,
                        lateness: timedelta = LATENESS):
    """A ``foreachBatch`` function that stores rows and emits the windows that are due.

    ``finish`` turns the hourly rows of whole windows into the rows to emit.
    Only the hours a batch touches and those still open reach the driver.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        window = window_in_time(lateness).alias("window_start")
        (
            batch.select("goods_id", "event_id", "user_id", window)
            .where(F.col("window_start").isNotNull())
            .withColumn("day", F.to_date("window_start"))
            .write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/rows/batch={batch_id}")
        )
        seen = batch.groupBy(window).agg(F.max("ingested_at").alias("arrived")).collect()
        clock = max((r.arrived for r in seen if r.arrived), default=None)
        windows = {r.window_start for r in seen if r.window_start}
        before = read_table_or_none(spark, f"{out_dir}/open/{batch_id - 1}")
        if before is not None:
            _, last_clock, still_open = before.first()
            clock = max(filter(None, (clock, last_clock)), default=None)
            windows |= set(still_open)
        due = sorted(w for w in windows if clock and w + timedelta(hours=1) + lateness < clock)
        if due:
            _emit(spark, out_dir, due, 2 * batch_id, finish)
        spark.createDataFrame(
            [(batch_id, clock, sorted(windows - set(due)))], _OPEN_SCHEMA
        ).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/open/{batch_id}")

    return apply


def emit_open_windows(spark: SparkSession, out_dir: str,
                      finish: Callable[[DataFrame], DataFrame] = lambda h: h) -> None:
    """Emit the windows left open after the last batch, once the feed has ended.

    If the feed goes on after all, the windows are emitted again when they close.
    """
    states = read_table_or_none(spark, f"{out_dir}/open/*")
    last = None if states is None else states.orderBy(F.desc("batch")).first()
    if last is not None and last.windows:
        _emit(spark, out_dir, last.windows, 2 * last.batch + 1, finish)


def emitted_windows(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest rows of every emitted window; no rows before the first one."""
    rows = read_table_or_none(spark, f"{out_dir}/windows")
    if rows is None:
        return spark.createDataFrame([], schema)
    newest = rows.groupBy("window_start").agg(F.max("step").alias("step"))
    return rows.join(newest, ["window_start", "step"]).drop("step")


def top_goods_per_window(hourly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` goods with most users per window (users desc, goods_id asc)."""
    w = Window.partitionBy("window_start").orderBy(F.col("users").desc(), F.col("goods_id"))
    return (
        hourly.where(F.col("users") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(n))
        .select("window_start", F.col("rank").cast("int").alias("rank"), "goods_id", "users")
    )
