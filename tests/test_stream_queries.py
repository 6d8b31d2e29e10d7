"""Stream jobs checked against their reference SQL at sf0.01, and for restarts."""

from __future__ import annotations

import pytest

from sparkrecs.plans import reference_sql, shop, streams, videos
from tests.oracle import assert_same

CASES = [
    "events_ingest", "plays_ingest", "stream_goods_hourly", "stream_trending_goods",
    "stream_item_preferences", "stream_play_sessions",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(streams, name)(spark, sf001), reference_sql.load(name), sf001)


@pytest.mark.parametrize("name", ["events_ingest", "stream_item_preferences",
                                  "stream_play_sessions"])
def test_restart_from_checkpoint_changes_nothing(spark, sf001, name):
    job = getattr(streams, name)
    first = sorted(tuple(r) for r in job(spark, sf001).collect())
    assert sorted(tuple(r) for r in job(spark, sf001).collect()) == first


@pytest.mark.parametrize("name,table,files", [
    ("events_ingest", "shop_events", 2), ("stream_item_preferences", "shop_events", 2),
    ("stream_play_sessions", "vid_plays", 2), ("stream_goods_hourly", "shop_events", 4),
    ("stream_trending_goods", "shop_events", 4),
])
def test_files_arriving_in_steps_give_the_one_step_result(spark, sf001, scratch, name, table, files):
    """The split of a feed into files and batches changes no result."""
    import os
    import uuid

    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(sf001, f"{table}.parquet"))
    part = -(-rows.num_rows // files)
    folder = os.path.join(scratch, f"arrivals-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    job = getattr(streams, name)
    for i in range(files):
        pq.write_table(rows.slice(i * part, part), os.path.join(folder, f"{table}_{i}.parquet"))
        in_steps = job(spark, folder)
    one_step = sorted(tuple(r) for r in job(spark, sf001).collect())
    assert sorted(tuple(r) for r in in_steps.collect()) == one_step


def test_hourly_counts_exact_with_one_hot_goods(spark, scratch):
    """Copies, missing users and late rows of a goods with most rows of an hour count right."""
    import datetime as dt
    import glob
    import os
    import shutil
    import tempfile

    from sparkrecs.sources.schemas import SCHEMAS

    hour = dt.datetime(2024, 1, 5, 10)
    rows = []

    def event(eid, user, goods, ts, arrived):
        rows.append((eid, user, goods, "view", 1, None, "app", "s", None, ts, arrived))

    for e in range(1, 301):  # the hot goods, each event delivered twice
        user = None if e % 7 == 0 else e % 50 + 1
        for _ in range(2):
            event(e, user, 1, hour + dt.timedelta(seconds=e), hour + dt.timedelta(minutes=20))
    for e, user in [(1001, 5), (1002, 6), (1003, 5)]:
        event(e, user, 2, hour + dt.timedelta(minutes=30), hour + dt.timedelta(minutes=40))
    # Arrives after its window closed (end + one hour), so it must not count.
    event(999, 9, 2, hour + dt.timedelta(minutes=30), hour + dt.timedelta(hours=2, minutes=30))
    # A later row moves the arrival clock past the close of the 10:00 window; its own stays open.
    event(2000, 1, 3, hour + dt.timedelta(hours=10), hour + dt.timedelta(hours=10))

    folder = tempfile.mkdtemp(prefix="hot-", dir=scratch)
    staged = os.path.join(tempfile.mkdtemp(prefix="staged-", dir=scratch), "rows")
    spark.createDataFrame(rows, SCHEMAS["shop_events"]).coalesce(1).write.parquet(staged)
    shutil.copy(glob.glob(os.path.join(staged, "part-*.parquet"))[0],
                os.path.join(folder, "shop_events_1.parquet"))

    got = sorted(tuple(r) for r in streams.stream_goods_hourly(spark, folder).collect())
    hot_users = len({e % 50 + 1 for e in range(1, 301) if e % 7 != 0})
    assert got == [(1, hour, 300, hot_users), (2, hour, 3, 2), (3, hour + dt.timedelta(hours=10), 1, 1)]


@pytest.mark.parametrize("name", [
    "category_conversion_daily",
    "continue_watching",
    "events_ingest",
    "plays_ingest",
    "stream_item_preferences",
    "stream_play_sessions",
])
def test_reads_tables_kept_as_folders_of_files(spark, sf0001, scratch, name):
    """A table written by Spark is a folder of part files; its rows count like those of a single file."""
    import os
    import tempfile

    import pyarrow.parquet as pq

    data = tempfile.mkdtemp(prefix="folders-", dir=scratch)
    for file in os.listdir(sf0001):
        rows, folder = pq.read_table(os.path.join(sf0001, file)), os.path.join(data, file)
        os.makedirs(folder)
        half = -(-rows.num_rows // 2)
        for part in range(2):
            pq.write_table(rows.slice(part * half, half), os.path.join(folder, f"part-{part}.parquet"))
    job = next(getattr(m, name) for m in (streams, shop, videos) if hasattr(m, name))
    assert_same(job(spark, data), reference_sql.load(name), sf0001)
