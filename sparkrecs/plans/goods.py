"""Goods jobs: daily features, neighbour lists, publishing, checks and merges.

Each job has two entry points:

* ``run_<job>(spark, <input paths>, <output paths>, run_date=None, ...)`` is
  what a scheduler calls. ``run_date`` defaults to today and the job works on
  the day before it.
* ``<job>(spark, data_dir)`` runs the job on the raw tables in ``data_dir``
  for the newest snapshot present (its run date is the day after that
  snapshot), writes under the session's shared folder, and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecs.functions.dates import is_iso_day, previous_day, shift_day
from sparkrecs.operators import goods as ops
from sparkrecs.operators.cells import nearest_neighbours, search_cells
from sparkrecs.operators.ranking import first_n, last_n
from sparkrecs.operators.similarity import grouped_scores, merge_top_k, usable_vectors
from sparkrecs.operators.similarity import similarity_join as _similarity_join
from sparkrecs.session import materialize, work_path
from sparkrecs.sources.schemas import GOODS_FEATURES, GOODS_SNAPSHOT
from sparkrecs.sources.tables import (
    load_table, read_csv, read_parquet, table_path, write_parquet, write_table,
)

FEATURE_SCHEMA = T.StructType(
    [T.StructField("goods_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in GOODS_FEATURES]
    + [T.StructField("dt", T.StringType())]
)
LIST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("other_ids", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)


# ---------------------------------------------------------------- helpers


def newest_run_date(spark: SparkSession, snapshot_path: str) -> str:
    """The run date whose previous day is the newest valid snapshot day."""
    days = (
        read_parquet(spark, snapshot_path, GOODS_SNAPSHOT)
        .select("dt").where(F.col("dt").rlike(r"^\d{4}-\d{2}-\d{2}$"))
        .where("try_cast(dt as date) is not null")
        .agg(F.max("dt")).first()[0]
    )
    if days is None or not is_iso_day(days):
        raise ValueError(f"no valid snapshot day in {snapshot_path}")
    return shift_day(days, 1)


def read_features(spark: SparkSession, features_path: str, day: str) -> DataFrame:
    """One day's partition of the features dataset (partition pruned)."""
    return read_parquet(spark, features_path, FEATURE_SCHEMA).where(F.col("dt") == F.lit(day))


def read_lists(spark: SparkSession, lists_path: str, day: str) -> DataFrame:
    """One day's partition of the neighbour-list dataset."""
    return read_parquet(spark, lists_path, LIST_SCHEMA).where(F.col("dt") == F.lit(day)).select(
        "id", "other_ids"
    )


def _paths(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    return table_path(data_dir, "goods_snapshot"), work_path(spark, data_dir, "goods", job)


# ---------------------------------------------------------------- features


def run_goods_features(
    spark: SparkSession, snapshot_path: str, features_path: str, run_date=None
) -> str:
    """Write the features of the day before ``run_date`` as that day's partition.

    A rerun replaces only that day's partition. Returns the day written.
    """
    day = previous_day(run_date)
    goods = read_parquet(spark, snapshot_path, GOODS_SNAPSHOT)
    write_parquet(ops.goods_features(goods, day=day), features_path, "dt", mode="overwrite")
    return day


def goods_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the newest snapshot day, written and read back."""
    snapshot, out = _paths(spark, data_dir, "features")
    day = run_goods_features(spark, snapshot, out, newest_run_date(spark, snapshot))
    return read_features(spark, out, day)


def _day_features(spark: SparkSession, data_dir: str, days_back: int = 0) -> DataFrame:
    snapshot = table_path(data_dir, "goods_snapshot")
    day = shift_day(previous_day(newest_run_date(spark, snapshot)), -days_back)
    return ops.goods_features(load_table(spark, data_dir, "goods_snapshot"), day=day)


def first_n_goods(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The newest day's ``n`` goods with the smallest ids (the similarity input cap)."""
    return first_n(_day_features(spark, data_dir), "goods_id", n).select("goods_id", "dt")


def last_n_goods(spark: SparkSession, data_dir: str, n: int = 8300) -> DataFrame:
    """The newest day's ``n`` goods with the largest ids."""
    return last_n(_day_features(spark, data_dir), "goods_id", n).select("goods_id", "dt")


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per snapshot day, copies and null ids included."""
    goods = load_table(spark, data_dir, "goods_snapshot")
    return goods.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- neighbours


def run_similar_goods(
    spark: SparkSession,
    features_path: str,
    lists_path: str,
    run_date=None,
    k: int = 3,
    include_self: bool = True,
) -> str:
    """Write the day's neighbour lists as that day's partition; returns the day.

    The scored neighbour rows behind the lists are written too (under
    ``<lists_path>_scored``), so the next day can update them incrementally.
    """
    day = previous_day(run_date)
    vectors = materialize(ops.goods_vectors(read_features(spark, features_path, day)))
    ranked = materialize(nearest_neighbours(vectors, "id", "v", k=k, include_self=include_self))
    write_parquet(ranked.withColumn("dt", F.lit(day)), f"{lists_path}_scored", "dt",
                  mode="overwrite")
    lists = ops.lists_from_ranked(ranked, vectors)
    write_parquet(lists.withColumn("dt", F.lit(day)), lists_path, "dt", mode="overwrite")
    return day


def run_goods_history(spark: SparkSession, snapshot_path: str, history_path: str, day: str | None = None) -> DataFrame:
    """Add the snapshot of ``day`` (or of all days) to the stored history and return the periods.

    The state of each day is a partition that a rerun replaces, so days can be
    loaded in any order and more than once.
    """
    snapshots = read_parquet(spark, snapshot_path, GOODS_SNAPSHOT)
    states = ops.day_states(snapshots if day is None else snapshots.where(F.col("dt") == day))
    write_parquet(states, f"{history_path}/states", "dt", mode="overwrite")
    stored = spark.read.schema(states.schema).parquet(f"{history_path}/states")
    return ops.state_periods(stored)


def goods_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each goods kept its category, store, prices and deletion flag."""
    return run_goods_history(spark, table_path(data_dir, "goods_snapshot"), work_path(spark, data_dir, "goods", "history"))


def neighbour_search_report(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """How much of the newest day's exact neighbour search can be skipped: (goods, pairs, pairs_scored, skipped)."""
    found = search_cells(ops.goods_vectors(goods_features(spark, data_dir)), "id", "v", k)
    pairs = found.rows**2
    rows = [(found.rows, pairs, found.pairs_scored, 1 - found.pairs_scored / max(pairs, 1))]
    return spark.createDataFrame(rows, "goods long, pairs long, pairs_scored long, skipped double")


def run_similar_goods_incremental(
    spark: SparkSession, features_path: str, lists_path: str, run_date=None, k: int = 3,
) -> str:
    """Update the previous day's neighbour lists to the day before ``run_date``.

    Reads the previous day's scored neighbours and both days' features, and
    rescores only goods touched by a change. Writes the new day's lists and
    scored rows; the lists equal those of a full run.
    """
    day = previous_day(run_date)
    prev = shift_day(day, -1)
    old_vectors = ops.goods_vectors(read_features(spark, features_path, prev))
    new_vectors = materialize(ops.goods_vectors(read_features(spark, features_path, day)))
    old_rows = spark.read.parquet(f"{lists_path}_scored").where(
        F.col("dt").cast("string") == F.lit(prev)
    ).select("lid", "rank", "rid", "score", "rank_key")
    ranked = materialize(ops.incremental_neighbours(old_vectors, new_vectors, old_rows, k))
    write_parquet(ranked.withColumn("dt", F.lit(day)), f"{lists_path}_scored", "dt",
                  mode="overwrite")
    lists = ops.lists_from_ranked(ranked, new_vectors)
    write_parquet(lists.withColumn("dt", F.lit(day)), lists_path, "dt", mode="overwrite")
    return day


def similar_goods_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest day's lists, updated from the previous day's instead of recomputed."""
    snapshot, out = _paths(spark, data_dir, "incremental")
    run_date = newest_run_date(spark, snapshot)
    feats, lists = f"{out}/features", f"{out}/lists"
    run_goods_features(spark, snapshot, feats, shift_day(run_date, -1))
    run_goods_features(spark, snapshot, feats, run_date)
    run_similar_goods(spark, feats, lists, shift_day(run_date, -1))
    day = run_similar_goods_incremental(spark, feats, lists, run_date)
    return read_lists(spark, lists, day)


def similar_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-3 cosine neighbours (itself included) of every goods of the newest day."""
    snapshot, out = _paths(spark, data_dir, "similar")
    run_date = newest_run_date(spark, snapshot)
    run_goods_features(spark, snapshot, f"{out}/features", run_date)
    day = run_similar_goods(spark, f"{out}/features", f"{out}/lists", run_date)
    return read_lists(spark, f"{out}/lists", day)


def run_similar_goods_by_category(
    spark: SparkSession, snapshot_path: str, lists_path: str, run_date=None, k: int = 3
) -> str:
    """Write each goods's ``k`` nearest goods of its own category as the day's partition; returns the day."""
    day = previous_day(run_date)
    goods = read_parquet(spark, snapshot_path, GOODS_SNAPSHOT)
    categories = ops.day_rows(goods, day).select(F.col("goods_id").alias("id"), "category_id")
    vectors = materialize(
        usable_vectors(ops.goods_vectors(ops.goods_features(goods, day=day)), "id", "v").join(categories, "id")
    )
    scored = grouped_scores(vectors, vectors, "category_id", left_id="id", right_id="id",
                            left_vec="v", right_vec="v", k=k, exclude_self=False)
    lists = ops.lists_from_ranked(merge_top_k(scored, k), vectors).join(vectors.select("id", "category_id"), "id")
    write_parquet(lists.withColumn("dt", F.lit(day)), lists_path, "dt", mode="overwrite")
    return day


def similar_goods_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-3 cosine neighbours, itself included, among the goods of the same category."""
    snapshot, out = _paths(spark, data_dir, "by_category")
    day = run_similar_goods_by_category(spark, snapshot, out, newest_run_date(spark, snapshot))
    return spark.read.parquet(out).where(F.col("dt").cast("string") == F.lit(day)).select(
        "id", "category_id", "other_ids"
    )


def similar_goods_no_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-3 cosine neighbours among the other goods of the newest day."""
    return ops.similar_goods(_day_features(spark, data_dir), include_self=False)


def similar_goods_first_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour lists restricted to the day's 1,000 smallest goods ids."""
    return ops.similar_goods(_day_features(spark, data_dir), limit=1000)


def similar_active_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour lists among goods not flagged deleted."""
    feats = _day_features(spark, data_dir)
    return ops.similar_goods(feats.where(~(F.col("is_delete") == F.lit(1.0))))


def similar_goods_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour lists over z-scored features, so prices do not swamp flags."""
    feats = materialize(_day_features(spark, data_dir))
    return ops.similar_goods(ops.standardize(feats))


def neighbour_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest day's neighbour lists spread into three bigint columns."""
    return ops.neighbour_columns(similar_goods(spark, data_dir))


def similarity_join(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Cosine of every ordered pair of the day's ``n`` smallest goods ids."""
    feats = first_n(_day_features(spark, data_dir), "goods_id", n)
    vecs = feats.select("goods_id", ops.feature_vector().alias("v"))
    return _similarity_join(vecs, "goods_id", "v")


def run_goods_similarity_daily(
    spark: SparkSession,
    snapshot_path: str,
    features_path: str,
    lists_path: str,
    table: str,
    run_date=None,
) -> DataFrame:
    """The scheduled daily job: features, then lists, then publish the lists.

    Similarity starts only after the feature partition is committed (a failed
    feature write raises before it). The published table is replaced, rows
    and schema, by this run's lists.
    """
    run_goods_features(spark, snapshot_path, features_path, run_date)
    day = run_similar_goods(spark, features_path, lists_path, run_date)
    write_table(read_lists(spark, lists_path, day), table)
    return spark.table(table)


def goods_similarity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the newest snapshot and return the published table."""
    snapshot, out = _paths(spark, data_dir, "daily")
    return run_goods_similarity_daily(
        spark, snapshot, f"{out}/features", f"{out}/lists", "recs.similar_goods",
        newest_run_date(spark, snapshot),
    )


def run_publish_csv(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Publish a headerless CSV file as catalog table ``table`` (rows and schema)."""
    write_table(read_csv(spark, csv_path), table)
    return spark.table(table)


def publish_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the newest neighbour lists as CSV, then publish that file as a table."""
    out = work_path(spark, data_dir, "goods", "csv")
    lists = similar_goods(spark, data_dir)
    lists.select(F.col("id").cast("string"), "other_ids").write.mode("overwrite").csv(out)
    return run_publish_csv(spark, out, "recs.similar_goods_csv")


# ---------------------------------------------------------------- day to day


def goods_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods added, removed or changed between the two newest snapshot days."""
    goods = load_table(spark, data_dir, "goods_snapshot")
    new_day = previous_day(newest_run_date(spark, table_path(data_dir, "goods_snapshot")))
    old = ops.goods_features(goods, day=shift_day(new_day, -1))
    new = ops.goods_features(goods, day=new_day)
    return ops.day_changes(old, new)


def goods_categorical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of the newest day's categorical goods columns."""
    goods = load_table(spark, data_dir, "goods_snapshot")
    day = previous_day(newest_run_date(spark, table_path(data_dir, "goods_snapshot")))
    return ops.categorical_indexes(materialize(ops.day_rows(goods, day)))


# ---------------------------------------------------------------- checks and merges


def run_snapshot_validation(spark: SparkSession, snapshot_path: str, out_dir: str) -> DataFrame:
    """Tag every snapshot row with its defects; write quarantine and clean rows.

    Returns rows per (day, reason).
    """
    goods = read_parquet(spark, snapshot_path, GOODS_SNAPSHOT)
    tagged = materialize(ops.snapshot_reasons(goods))
    write_parquet(tagged.where(F.size("reasons") > 0), f"{out_dir}/quarantine", mode="overwrite")
    write_parquet(tagged.where(F.size("reasons") == 0).drop("reasons"), f"{out_dir}/clean",
                  mode="overwrite")
    return tagged.select("dt", F.explode("reasons").alias("reason")).groupBy("dt", "reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def goods_snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per snapshot day and reason, with quarantined rows written."""
    snapshot, out = _paths(spark, data_dir, "validation")
    return run_snapshot_validation(spark, snapshot, out)


def _valid_days(spark: SparkSession, snapshot_path: str) -> list[str]:
    rows = read_parquet(spark, snapshot_path, GOODS_SNAPSHOT).select("dt").distinct().collect()
    return sorted(d for d in (r[0] for r in rows) if d is not None and is_iso_day(d))


def _ledger(spark: SparkSession, path: str) -> list:
    from sparkrecs.streaming.sources import read_table_or_none

    done = read_table_or_none(spark, path)
    return [] if done is None else done.collect()


def _record(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


def run_goods_current(
    spark: SparkSession, snapshot_path: str, table_dir: str, days_per_job: int = 7
) -> DataFrame:
    """Upsert every not yet applied snapshot day, oldest first, into the current table.

    The merge is associative, so a backlog of pending days goes in groups of
    ``days_per_job``: each group is collapsed per (goods, day), merged with
    the current version and written as a new version. A ledger records every
    applied day with its version, number of rows and latest update, so a
    restart continues where it stopped and a rerun changes nothing. If rows of
    an applied day were added, corrected or removed since, the table is built
    anew from all days.
    """
    goods = read_parquet(spark, snapshot_path, GOODS_SNAPSHOT)
    ledger = f"{table_dir}/_applied"
    applied = _ledger(spark, ledger)
    build = max((r["build"] for r in applied), default=1)
    done = {r["day"]: (r["rows"], r["updated_at"]) for r in applied if r["build"] == build}
    last = version = max((r["version"] for r in applied), default=0)
    # One entry per snapshot day.
    found = {
        r["dt"]: (r["rows"], r["updated_at"])
        for r in goods.where("dt is not null").groupBy("dt").agg(
            F.count(F.lit(1)).alias("rows"), F.max("updated_at").cast("string").alias("updated_at")
        ).collect()
    }
    if any(found.get(day) != state for day, state in done.items()):
        build, done, version = build + 1, {}, 0
    pending = sorted(found.keys() - done.keys())
    for i in range(0, len(pending), days_per_job):
        days = pending[i:i + days_per_job]
        state = ops.day_state(goods.where(F.col("dt").isin(days)))
        if version:
            current = spark.read.parquet(f"{table_dir}/v{version}")
            state = ops.merge_current(current.unionByName(state))
        last = version = last + 1
        write_parquet(state, f"{table_dir}/v{version}", mode="overwrite")
        _record(spark, ledger, [(d, version, build, *found[d]) for d in days],
                "day string, version int, build int, rows long, updated_at string")
    return spark.read.parquet(f"{table_dir}/v{version}")


def goods_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per goods with its latest state and first and last days seen."""
    snapshot, out = _paths(spark, data_dir, "current")
    return run_goods_current(spark, snapshot, out).select(
        "goods_id", "first_dt", "last_dt", "days_seen", "is_delete", "shop_price", "sell_number"
    )


def run_goods_features_backfill(
    spark: SparkSession, snapshot_path: str, features_path: str, days_per_job: int = 7
) -> DataFrame:
    """Build the feature partition of every valid snapshot day not yet built.

    Days are processed in groups of ``days_per_job`` (one Spark job each,
    days never mixed); a ledger records finished days after each group's
    partitions are committed, so a restart skips them and a rerun writes
    nothing twice.
    """
    goods = read_parquet(spark, snapshot_path, GOODS_SNAPSHOT)
    ledger = f"{features_path}_done"
    done = {r["day"] for r in _ledger(spark, ledger)}
    pending = [d for d in _valid_days(spark, snapshot_path) if d not in done]
    for i in range(0, len(pending), days_per_job):
        days = pending[i:i + days_per_job]
        rows = goods.where(F.col("dt").isin(days) & F.col("goods_id").isNotNull())
        write_parquet(ops.snapshot_features(rows), features_path, "dt", mode="overwrite")
        _record(spark, ledger, [(d,) for d in days], "day string")
    return read_parquet(spark, features_path, FEATURE_SCHEMA)


def goods_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of every snapshot day, built resumably day by day."""
    snapshot, out = _paths(spark, data_dir, "backfill")
    return run_goods_features_backfill(spark, snapshot, out)
