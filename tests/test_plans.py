"""Physical plans: pushed filters, pruned partitions and columns, per-group limits."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sparkrecs.operators import goods as gops
from sparkrecs.operators.ranking import top_n_per_group
from sparkrecs.sources.tables import load_table, write_parquet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_day_filter_reaches_the_scan(spark, sf001):
    feats = gops.goods_features(load_table(spark, sf001, "goods_snapshot"), day="2024-01-07")
    plan = _plan(feats)
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2024-01-07)" in plan
    # The categorical and name columns are never read.
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "goods_name" not in scan and "category_id" not in scan


def test_day_partitions_are_pruned(spark, sf001, scratch):
    path = os.path.join(scratch, "snapshot_by_day")
    write_parquet(load_table(spark, sf001, "goods_snapshot"), path, "dt", mode="overwrite")
    feats = gops.goods_features(spark.read.parquet(path), day="2024-01-07")
    plan = _plan(feats)
    assert "PartitionFilters: [isnotnull(dt" in plan and "2024-01-07" in plan


def test_top_n_runs_a_limit_before_the_shuffle(spark):
    df = spark.range(0, 10_000).select((F.col("id") % 97).alias("g"), F.col("id").alias("v"))
    top = top_n_per_group(df, ["g"], [F.col("v").desc()], 3)
    plan = _plan(top)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert top.count() == 97 * 3
