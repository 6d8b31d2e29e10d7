"""Tables kept current from streams batch by batch.

Preferences are a log of changed pairs (see ``change_log``). Sessions are built
from a device's whole history, so a batch rewrites the hash buckets it touches
(see ``sources.upsert_buckets``). Every batch writes absolute values, never
increments, so replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrecs.streaming.change_log import ChangeLog
from sparkrecs.streaming.sources import bucket, read_table_or_none, upsert_buckets

SESSION_GAP_SECONDS = 30 * 60


def preference_counts(events: DataFrame) -> DataFrame:
    """Streaming distinct-event counts per (user, goods), in update mode.

    Copies of an event are dropped by ``event_id`` whenever they arrive (the
    keys seen stay in state); the per-pair counts are absolute totals.
    """
    return (
        events.where(F.col("user_id").isNotNull() & F.col("goods_id").isNotNull())
        .dropDuplicates(["event_id"])
        .groupBy("user_id", "goods_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def store_preferences(table: ChangeLog):
    """A ``foreachBatch`` function adding changed pairs to the preference table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(batch.select("user_id", "goods_id", F.col("n").cast("double").alias("pref")), batch_id)

    return apply


def sessions_of(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Viewing sessions per device: a gap of more than ``gap_seconds`` starts a new one."""
    w = Window.partitionBy("did").orderBy("ts", "play_id")
    gap = F.col("ts") - F.lag("ts").over(w)
    limit = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    marked = plays.withColumn("_new", F.when(gap > limit, 1).otherwise(0))
    numbered = marked.withColumn("_sid", F.sum("_new").over(w))
    good = F.when(F.col("watch_seconds") >= 0, F.col("watch_seconds"))
    return numbered.groupBy("did", "_sid").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum(good), F.lit(0)).cast("bigint").alias("watch_seconds"),
    ).drop("_sid")


def update_sessions(plays_path: str, sessions_path: str, buckets: int = 64):
    """A ``foreachBatch`` function: store new plays, rebuild sessions of touched devices.

    New plays are those whose ``play_id`` is not stored yet, so a replayed
    batch adds nothing. Sessions are rebuilt from the stored plays of the
    touched hash buckets, so a late play merges or splits sessions correctly.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        from sparkrecs.session import materialize

        spark = batch.sparkSession
        plays = (
            batch.where(F.col("did").isNotNull())
            .dropDuplicates(["play_id"])
            .select("play_id", "did", "ts", "watch_seconds", bucket("did", buckets).alias("bucket"))
        )
        stored = read_table_or_none(spark, plays_path)
        # At most one id per bucket: a bounded list that prunes the stored plays.
        # It comes from the whole batch, so a replay whose plays were stored
        # before the job stopped still rebuilds their sessions.
        touched = [r[0] for r in plays.select("bucket").distinct().collect()]
        if stored is not None:
            stored = stored.where(F.col("bucket").isin(touched))
            plays = plays.join(stored.select("play_id", "bucket"), ["play_id", "bucket"],
                               "left_anti")
        plays = materialize(plays)
        plays.write.mode("append").partitionBy("bucket").parquet(plays_path)
        history = spark.read.parquet(plays_path).where(F.col("bucket").isin(touched))
        sessions = sessions_of(history).withColumn("bucket", bucket("did", buckets))
        upsert_buckets(sessions, sessions_path, ["did", "session_start"], "bucket",
                       rebuild=lambda new, current: new)

    return apply
