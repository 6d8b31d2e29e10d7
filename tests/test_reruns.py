"""Jobs that run again, restart or meet impossible dates. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkrecs.operators import similarity
from sparkrecs.operators.similarity import block_scores, merge_top_k, top_k_similar
from sparkrecs.plans import goods, shop, videos
from sparkrecs.sources.tables import write_table
from sparkrecs.streaming.state_tables import update_sessions


def test_replayed_batch_still_writes_its_sessions(spark, tmp_path):
    when = dt.datetime(2024, 1, 3, 12)
    batch = spark.createDataFrame([(1, "a", when, 5), (2, "b", when, 7)], "play_id long, did string, ts timestamp_ntz, watch_seconds int")
    plays = f"{tmp_path}/plays"
    update_sessions(plays, f"{tmp_path}/lost")(batch, 0)  # stored the plays; its sessions count as never written
    update_sessions(plays, f"{tmp_path}/sessions")(batch, 0)
    assert spark.read.parquet(f"{tmp_path}/sessions").count() == 2
    assert spark.read.parquet(plays).count() == 2


def test_second_split_holds_no_rows_of_the_first(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/shop_events.parquet")
    assert shop.run_train_test_split(spark, events, str(tmp_path))[1].count() > 0
    assert shop.run_train_test_split(spark, events, str(tmp_path), "2030-01-01 00:00:00")[1].count() == 0


def test_impossible_snapshot_day_is_passed_over(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/goods_snapshot.parquet")
    rows.union(rows.limit(1).withColumn("dt", rows.dt.substr(1, 0)).replace("", "2024-02-31", "dt")).write.parquet(f"{tmp_path}/g")
    assert goods.newest_run_date(spark, f"{tmp_path}/g") == goods.newest_run_date(spark, f"{sf0001}/goods_snapshot.parquet")


def _snapshot(spark, path, rows):
    schema = "goods_id long, dt string, updated_at timestamp_ntz, is_delete int, shop_price decimal(10,2), sell_number long"
    spark.createDataFrame([(g, day, dt.datetime(2024, 1, 9, hour), 0, None, sold) for g, day, hour, sold in rows], schema).write.mode("append").parquet(path)


def test_current_goods_take_late_corrections_and_odd_days(spark, tmp_path):
    feed, table = f"{tmp_path}/feed", f"{tmp_path}/table"
    _snapshot(spark, feed, [(1, "2024-01-01", 1, 5), (1, "2024-01-02", 1, 6), (2, "not a day", 1, 7)])
    goods.run_goods_current(spark, feed, table)
    _snapshot(spark, feed, [(1, "2024-01-02", 2, 60), (3, "2024-01-01", 1, 8)])
    got = goods.run_goods_current(spark, feed, table, days_per_job=1).select("goods_id", "days_seen", "sell_number")
    assert sorted(map(tuple, got.collect())) == [(1, 2, 60), (2, 1, 7), (3, 1, 8)]
    _snapshot(spark, feed, [(1, "2024-01-03", 1, 61)])
    got = goods.run_goods_current(spark, feed, table).select("goods_id", "days_seen", "sell_number")
    assert sorted(map(tuple, got.collect())) == [(1, 3, 61), (2, 1, 7), (3, 1, 8)]


def test_published_video_lists_hold_only_the_last_run(spark, sf0001, tmp_path):
    for name in ("vid_catalog", "vid_replacements", "vid_lists"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    recall = spark.read.parquet(f"{sf0001}/vid_recall.parquet")
    for days in (0, 1):
        moved = recall.withColumn("generated_at", F.expr(f"generated_at + interval {days} day"))
        moved.write.mode("overwrite").parquet(f"{tmp_path}/vid_recall.parquet")
        lists = videos.run_video_recommendations(spark, str(tmp_path), f"{tmp_path}/lists", "recs.rerun_lists")
        assert lists.count() == lists.select("did", "rank").distinct().count() > 0
    assert spark.read.parquet(f"{tmp_path}/lists").select("recall_day").distinct().count() == 2


def test_failed_publication_keeps_the_table(spark):
    write_table(spark.range(3), "recs.kept")
    with pytest.raises(Exception, match="made up"):
        write_table(spark.range(3).select(F.raise_error(F.lit("made up")).alias("x")), "recs.kept")
    assert spark.table("recs.kept").count() == 3


def test_scoring_leaves_out_what_was_seen_in_every_block(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "u long, v array<double>")
    items = spark.createDataFrame([(i, [float(i), 40.0 - i]) for i in range(40)], "i long, v array<double>")
    seen = spark.createDataFrame([(1, i) for i in range(5, 40)] + [(1, 99)], "u long, i long")
    scored = block_scores(users, items, left_id="u", right_id="i", left_vec="v", right_vec="v", k=2,
                          metric="dot", seen=seen, block_rows=7)
    top = sorted((r["lid"], r["rank"], r["rid"]) for r in merge_top_k(scored, 2).collect())
    assert top == [(1, 1, 4), (1, 2, 3), (2, 1, 0), (2, 2, 1)]


def test_blocks_do_not_change_neighbours(spark):
    rows = [(f"v{i}", [float(i % 7), 1.0, float(i % 3)]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "id string, v array<double>")
    whole = sorted(map(tuple, top_k_similar(vectors, "id", "v").select("lid", "rank", "rid").collect()))
    cut = top_k_similar(vectors, "id", "v", block_rows=13).select("lid", "rank", "rid")
    assert sorted(map(tuple, cut.collect())) == whole and len(whole) == 180


def test_slices_do_not_change_scores(monkeypatch):
    left = pd.DataFrame({"lid": range(20), "lvec": [[1.0, float(i)] for i in range(20)]})
    right = pd.DataFrame({"rid": range(30, 0, -1), "rvec": [[float(i % 4), 1.0] for i in range(30)]})
    score = similarity._kernel("topk", "cosine", 3, None, False, 12)
    whole = score(left, right)
    monkeypatch.setattr(similarity, "SLICE_SCORES", 90)
    pd.testing.assert_frame_equal(score(left, right), whole)
    assert len(whole) == 60
