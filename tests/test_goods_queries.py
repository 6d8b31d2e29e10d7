"""Goods jobs checked against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from sparkrecs.plans import goods

CASES = [
    "goods_features", "similar_goods", "snapshot_row_counts", "similar_goods_no_self",
    "similar_goods_first_1000", "similar_active_goods", "similar_goods_standardized",
    "neighbour_columns", "similarity_join", "first_n_goods", "last_n_goods",
    "goods_features_backfill", "goods_day_changes", "goods_snapshot_validation",
    "goods_current", "goods_categorical_encoding", "goods_similarity_daily",
    "similar_goods_incremental", "publish_csv", "similar_goods_by_category", "goods_history",
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_job_publishes_the_day_lists(spark, sf001):
    assert _rows(goods.goods_similarity_daily(spark, sf001)) == _rows(
        goods.similar_goods(spark, sf001))


def test_daily_job_rerun_gives_same_table(spark, sf001):
    first = _rows(goods.goods_similarity_daily(spark, sf001))
    assert _rows(goods.goods_similarity_daily(spark, sf001)) == first


def test_incremental_lists_equal_full_run(spark, sf001):
    assert _rows(goods.similar_goods_incremental(spark, sf001)) == _rows(
        goods.similar_goods(spark, sf001))


def test_published_csv_round_trips_the_lists(spark, sf001):
    got = _rows(goods.publish_csv(spark, sf001))
    want = sorted((str(i), s) for i, s in _rows(goods.similar_goods(spark, sf001)))
    assert got == want


def test_backfill_rerun_writes_nothing_twice(spark, sf001):
    first = goods.goods_features_backfill(spark, sf001)
    n = first.count()
    again = goods.goods_features_backfill(spark, sf001)
    assert again.count() == n
    assert again.select("goods_id", "dt").distinct().count() == n


def test_current_table_same_for_any_grouping_of_days(spark, sf001, scratch):
    import os
    import tempfile

    from sparkrecs.sources.tables import table_path

    snapshot = table_path(sf001, "goods_snapshot")
    base = tempfile.mkdtemp(prefix="current-", dir=scratch)
    one_by_one = _rows(goods.run_goods_current(spark, snapshot, os.path.join(base, "a"), 1))
    grouped = _rows(goods.run_goods_current(spark, snapshot, os.path.join(base, "b"), 7))
    assert one_by_one == grouped
    # A rerun over the same folder applies nothing new and keeps the table.
    assert _rows(goods.run_goods_current(spark, snapshot, os.path.join(base, "b"), 3)) == grouped
