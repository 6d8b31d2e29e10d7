"""Stream jobs over the raw event and play feeds.

Each ``<job>(spark, data_dir)`` reads the raw table files in ``data_dir`` as
a stream, processes everything available (``availableNow``), and returns the
job's output table read back. Each ``run_<job>`` takes the folders of its
output and checkpoint and starts the stream; given the same folders again, in
this session or a later one, it resumes where it stopped: rows already processed
are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecs.session import work_path
from sparkrecs.streaming import ingest
from sparkrecs.streaming.change_log import ChangeLog
from sparkrecs.streaming.sources import read_stream, run_until_caught_up
from sparkrecs.streaming.state_tables import (
    preference_counts, update_sessions, store_preferences,
)
from sparkrecs.streaming.windows import (
    emit_closed_windows, emit_open_windows, emitted_windows, top_goods_per_window,
)


def run_events_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True, window: tuple[str, str] | None = None):
    """Start (or resume) ingestion of the shop event feed; with ``window``, events outside it are quarantined."""
    tagged = ingest.tag_events(read_stream(spark, source_dir, "shop_events"), "event_id",
                               ingest.event_checks(window))
    return ingest.start_ingest(tagged, ingest.clean_events(tagged), out_dir, checkpoint_dir,
                               available_now)


def events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean shop events, one per event id, written by day; invalid ones quarantined."""
    base = work_path(spark, data_dir, "streams", "events")
    run_until_caught_up(*run_events_ingest(spark, data_dir, f"{base}/out", f"{base}/checkpoints",
                                          window=ingest.EVENT_WINDOW))
    return spark.read.parquet(f"{base}/out/clean").select(
        "event_id", "user_id", "goods_id", "action", "qty", "price", "ts",
        F.col("dt").cast("string").alias("dt"),
    )


def run_plays_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True, window: tuple[str, str] | None = None):
    """Start (or resume) ingestion of the play log; with ``window``, plays outside it are quarantined."""
    tagged = ingest.tag_events(read_stream(spark, source_dir, "vid_plays"), "play_id",
                               ingest.play_checks(window))
    return ingest.start_ingest(tagged, ingest.clean_plays(tagged), out_dir, checkpoint_dir,
                               available_now)


def plays_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean plays, one per play id, written by day; invalid ones quarantined."""
    base = work_path(spark, data_dir, "streams", "plays")
    run_until_caught_up(*run_plays_ingest(spark, data_dir, f"{base}/out", f"{base}/checkpoints",
                                          window=ingest.EVENT_WINDOW))
    return spark.read.parquet(f"{base}/out/clean").select(
        "play_id", "did", "vid", "episode", "watch_seconds", "ts",
        F.col("dt").cast("string").alias("dt"),
    )


def _start_batches(stream: DataFrame, per_batch, checkpoint_dir: str, available_now: bool,
                   mode: str = "append"):
    writer = stream.writeStream.foreachBatch(per_batch).outputMode(mode)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


def run_goods_hourly(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True):
    """Start (or resume) counting events and users per goods and hour."""
    return _start_batches(read_stream(spark, source_dir, "shop_events"),
                          emit_closed_windows(out_dir), checkpoint_dir, available_now)


def stream_goods_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per goods per hour; a window is emitted once closed."""
    base = work_path(spark, data_dir, "streams", "hourly")
    run_until_caught_up(run_goods_hourly(spark, data_dir, f"{base}/out", f"{base}/checkpoint"))
    emit_open_windows(spark, f"{base}/out")
    schema = "goods_id long, window_start timestamp_ntz, events long, users long"
    return emitted_windows(spark, f"{base}/out", schema).select(
        "goods_id", "window_start", "events", "users"
    )


def run_trending_goods(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, n: int = 10):
    """Start (or resume) ranking the ``n`` goods with most users in each hour."""
    emit = emit_closed_windows(out_dir, lambda hourly: top_goods_per_window(hourly, n))
    return _start_batches(read_stream(spark, source_dir, "shop_events"), emit, checkpoint_dir,
                          available_now)


def stream_trending_goods(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` goods with most distinct users in each hour window."""
    base = work_path(spark, data_dir, "streams", f"trending-{n}")
    run_until_caught_up(
        run_trending_goods(spark, data_dir, f"{base}/out", f"{base}/checkpoint", n=n)
    )
    emit_open_windows(spark, f"{base}/out", lambda hourly: top_goods_per_window(hourly, n))
    schema = "window_start timestamp_ntz, rank int, goods_id long, users long"
    return emitted_windows(spark, f"{base}/out", schema).select(
        "window_start", "rank", "goods_id", "users"
    )


def run_item_preferences(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Start (or resume) keeping the preference table in ``out_dir`` current."""
    counts = preference_counts(read_stream(spark, source_dir, "shop_events"))
    return _start_batches(counts, store_preferences(preference_table(spark, out_dir)), checkpoint_dir,
                          available_now, "update")


def preference_table(spark: SparkSession, out_dir: str) -> ChangeLog:
    """The preferences kept in ``out_dir``; ``read()`` gives the current ones."""
    return ChangeLog(spark, out_dir, ["user_id", "goods_id"])


def stream_item_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferences kept current from the event stream: each batch stores the pairs it changes."""
    base = work_path(spark, data_dir, "streams", "preferences")
    run_until_caught_up(
        run_item_preferences(spark, data_dir, f"{base}/table", f"{base}/checkpoint")
    )
    return preference_table(spark, f"{base}/table").read().select("user_id", "goods_id", "pref")


def run_play_sessions(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    """Start (or resume) storing plays and rebuilding sessions of devices with new ones."""
    return _start_batches(read_stream(spark, source_dir, "vid_plays"),
                          update_sessions(f"{out_dir}/plays", f"{out_dir}/sessions"),
                          checkpoint_dir, available_now)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device viewing sessions (30-minute gaps), rebuilt for devices with new plays."""
    base = work_path(spark, data_dir, "streams", "sessions")
    run_until_caught_up(run_play_sessions(spark, data_dir, base, f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/sessions").select(
        "did", "session_start", "session_end", "plays", "watch_seconds"
    )
