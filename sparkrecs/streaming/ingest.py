"""Stream ingestion: validate, drop redeliveries, quarantine, append by day.

Redelivered rows are exact copies of an earlier row, including its
``ingested_at``, and may turn up at any later point of the feed, so no
watermark can tell when a key is safe to forget. Deduplication therefore
keeps every key seen in the stream's state store (hash partitioned over the
state partitions; use the RocksDB provider for large key sets), which makes
the result independent of arrival order. Valid and quarantined rows go to two
file sinks, each exactly-once through its own checkpoint, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrecs.functions.numbers import strip_space

VALID_ACTIONS = ["view", "fav", "cart", "buy"]
EVENT_WINDOW = ("2023-12-25 00:00:00", "2024-01-08 00:00:00")


def _in_range(ts: str, window: tuple[str, str]) -> Column:
    lo, hi = window
    return (F.col(ts) >= F.lit(lo).cast("timestamp_ntz")) & (
        F.col(ts) < F.lit(hi).cast("timestamp_ntz")
    )


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check (``checks`` are pass conditions), else null."""
    out = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def event_checks(window: tuple[str, str] | None = None) -> list[tuple[str, Column]]:
    """Conditions a shop event must meet; with ``window``, its time must lie in that range."""
    action = F.lower(strip_space(F.col("action")))
    return [
        ("null_goods_id", F.col("goods_id").isNotNull()),
        ("bad_action", action.isin(*VALID_ACTIONS)),
        ("ts_out_of_range", _in_range("ts", window) if window else F.col("ts").isNotNull()),
    ]


def play_checks(window: tuple[str, str] | None = None) -> list[tuple[str, Column]]:
    """Conditions a play must meet; with ``window``, its time must lie in that range."""
    return [
        ("null_did", F.col("did").isNotNull()),
        ("null_vid", F.col("vid").isNotNull()),
        ("bad_watch_seconds", F.col("watch_seconds").isNotNull() & (F.col("watch_seconds") >= 0)),
        ("ts_out_of_range", _in_range("ts", window) if window else F.col("ts").isNotNull()),
    ]


def tag_events(stream: DataFrame, key: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """Drop redelivered copies of ``key`` and add ``reason`` (null when valid)."""
    return stream.dropDuplicates([key]).withColumn("reason", first_reason(checks))


def clean_events(tagged: DataFrame, *more: str) -> DataFrame:
    """Valid events with the action normalised, the event day ``dt`` and the columns ``more``."""
    return tagged.where(F.col("reason").isNull()).select(
        "event_id", "user_id", "goods_id",
        F.lower(strip_space(F.col("action"))).alias("action"),
        "qty", "price", "ts", F.date_format("ts", "yyyy-MM-dd").alias("dt"), *more,
    )


def clean_plays(tagged: DataFrame) -> DataFrame:
    """Valid plays as stored plus the play day ``dt``."""
    return tagged.where(F.col("reason").isNull()).select(
        "play_id", "did", "vid", "episode", "watch_seconds", "ts",
        F.date_format("ts", "yyyy-MM-dd").alias("dt"),
    )


def start_ingest(
    tagged: DataFrame,
    clean: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Start the clean sink (partitioned by ``dt``) and the quarantine sink."""
    def sink(df: DataFrame, name: str, partition: str | None):
        w = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .outputMode("append")
        )
        if partition:
            w = w.partitionBy(partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start(f"{out_dir}/{name}")

    quarantine = tagged.where(F.col("reason").isNotNull())
    return sink(clean, "clean", "dt"), sink(quarantine, "quarantine", None)
