"""Shop recommendation jobs over user events on goods.

Preferences, association rules, item similarities, item-based and
factorization recommendations, a popularity fallback, a time-based
train/test split and its evaluation. ``<job>(spark, data_dir)`` functions read
the raw ``shop_events`` table from ``data_dir`` and write their tables under
the session's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecs.operators import collaborative as cf
from sparkrecs.operators import evaluation as ev
from sparkrecs.operators import factorization as mf
from sparkrecs.operators.goods import category_funnel, goods_features
from sparkrecs.operators.ranking import top_n_per_group
from sparkrecs.plans.goods import newest_run_date
from sparkrecs.plans.streams import events_ingest
from sparkrecs.session import materialize, work_path
from sparkrecs.sources.tables import (
    load_table, read_parquet, table_path, write_new, write_parquet, write_table,
)
from sparkrecs.streaming.ingest import EVENT_WINDOW, clean_events, event_checks, tag_events

# Events before this instant train the evaluated recommenders; pairs first
# seen at or after it are held out.
EVALUATION_CUTOFF = "2024-01-05 00:00:00"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_events")


def _prefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(cf.item_preferences(_events(spark, data_dir)))


def item_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per (user, goods), as a preference weight."""
    return cf.item_preferences(_events(spark, data_dir))


def item_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence, lift and cosine of every co-occurring goods pair."""
    return cf.item_associations(_prefs(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between goods over users, each user counted once per goods."""
    return cf.item_similarity(_prefs(spark, data_dir))


def item_similarity_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between goods over users, weighted by preference."""
    return cf.item_similarity(_prefs(spark, data_dir), weighted=True)


def recommend_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Item-based top-``n`` unseen goods for every user, over all events."""
    prefs = _prefs(spark, data_dir)
    return cf.recommend_items(prefs, materialize(cf.item_similarity(prefs)), n)


def run_item_cf(
    spark: SparkSession, events_path: str, out_dir: str, table: str, n: int = 10
) -> DataFrame:
    """The item-based job: preferences, similarities and top-``n`` lists.

    Each stage is written as a table under ``out_dir`` (replacing any earlier
    run) and read back by the next; the lists are published as ``table``.
    """
    from sparkrecs.sources.schemas import SHOP_EVENTS

    events = read_parquet(spark, events_path, SHOP_EVENTS)
    write_parquet(cf.item_preferences(events), f"{out_dir}/preferences", mode="overwrite")
    prefs = spark.read.parquet(f"{out_dir}/preferences")
    write_parquet(cf.item_similarity(prefs), f"{out_dir}/similarities", mode="overwrite")
    sims = spark.read.parquet(f"{out_dir}/similarities")
    write_parquet(cf.recommend_items(prefs, sims, n), f"{out_dir}/recommendations",
                  mode="overwrite")
    write_table(spark.read.parquet(f"{out_dir}/recommendations"), table)
    return spark.table(table)


def item_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the item-based job end to end and return the published lists."""
    return run_item_cf(
        spark, table_path(data_dir, "shop_events"), work_path(spark, data_dir, "shop", "item_cf"),
        "recs.goods_recommendations",
    )


def run_shop_recommendations(
    spark: SparkSession, data_dir: str, table: str, run_date=None, n: int = 10
) -> DataFrame:
    """Publish ``n`` goods still on offer for every user as ``table``, replacing it.

    Goods are on offer if the snapshot of the day before ``run_date`` doesn't
    flag them deleted. Item-based recommendations come first; users with fewer
    than ``n`` get the most popular other goods they lack, with a null ``pref``.
    """
    goods = load_table(spark, data_dir, "goods_snapshot")
    live = materialize(goods_features(goods, run_date).where("is_delete != 1.0").select("goods_id"))
    prefs = _prefs(spark, data_dir)
    scored = materialize(
        cf.recommend_items(prefs, materialize(cf.item_similarity(prefs)), n, candidates=live)
    )
    users = _events(spark, data_dir).where("user_id is not null").select("user_id").distinct()
    full = scored.where(F.col("rank") == n)
    # At most n - 1 of a user's 2n popular goods are among the scored ones.
    popular = cf.popular_for_each(prefs, materialize(users.join(full, "user_id", "left_anti")), 2 * n,
                                  candidates=live, unused=True)
    added = popular.join(scored, ["user_id", "goods_id"], "left_anti").select(
        "user_id", (F.col("rank") + n).alias("place"), "goods_id", F.lit(None).cast("double").alias("pref")
    )
    both = scored.select("user_id", F.col("rank").alias("place"), "goods_id", "pref").unionByName(added)
    lists = top_n_per_group(both, ["user_id"], [F.col("place")], n, rank_col="rank")
    write_table(lists.select("user_id", "rank", "goods_id", "pref"), table)
    return spark.table(table)


def shop_recommendations_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop recommendation job for the newest snapshot and return the published table."""
    run_date = newest_run_date(spark, table_path(data_dir, "goods_snapshot"))
    return run_shop_recommendations(spark, data_dir, "recs.shop_recommendations", run_date)


def category_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily funnel of every goods category, written by day to a new folder on every run."""
    report = category_funnel(events_ingest(spark, data_dir), load_table(spark, data_dir, "goods_snapshot"))
    return write_new(report, work_path(spark, data_dir, "shop", "funnel"), "dt").select(report.columns)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue credited to the entry points that led to them, written by day to a new folder."""
    tagged = tag_events(_events(spark, data_dir), "event_id", event_checks(EVENT_WINDOW)).where("reason is null")
    report = ev.attribute_purchases(clean_events(tagged, "referrer"))
    return write_new(report, work_path(spark, data_dir, "shop", "attribution"), "dt").select(report.columns)


def popular_goods(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` goods reached by the most distinct users."""
    return cf.popular_items(cf.item_preferences(_events(spark, data_dir)), n)


def _written_split(spark: SparkSession, events: DataFrame, out_dir: str, cutoff: str) -> DataFrame:
    path = f"{out_dir}/split-{uuid.uuid4().hex}"  # no rows of an earlier split can mix in
    write_parquet(cf.train_test_split(events, cutoff), path)
    return spark.read.parquet(path)


def run_train_test_split(
    spark: SparkSession, events: DataFrame, out_dir: str, cutoff: str = EVALUATION_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Write train preferences and held-out pairs to a new folder below ``out_dir``; return both, read back."""
    both = _written_split(spark, events, out_dir, cutoff)
    train = both.where(F.col("side") == "train").select("user_id", "goods_id", "pref")
    test = both.where(F.col("side") == "test").select("user_id", "goods_id")
    return train, test


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train preferences and held-out new pairs, split at the evaluation cut-off."""
    out = work_path(spark, data_dir, "shop", "split")
    split = _written_split(spark, _events(spark, data_dir), out, EVALUATION_CUTOFF)
    return split.select("user_id", "goods_id", "side", "pref")


def _split(spark: SparkSession, data_dir: str):
    return run_train_test_split(spark, _events(spark, data_dir), work_path(spark, data_dir, "shop", "split"))


def recall_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: held-out goods, goods recommended from training data, and overlap."""
    train, test = _split(spark, data_dir)
    recs = cf.recommend_items(train, materialize(cf.item_similarity(train)))
    return ev.recall_sizes(recs, test)


def recommendation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall precision, recall and F1 of the item-based lists on held-out pairs."""
    return ev.precision_recall_f1(recall_sizes(spark, data_dir))


def run_matrix_factorization(
    spark: SparkSession, train: DataFrame, out_dir: str, n: int = 10, rank: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Fit implicit ALS on train preferences, save it, write top-``n`` unseen lists."""
    model, users, items = mf.fit_als(train, "user_id", "goods_id", rank=rank, seed=seed)
    mf.save_als(model, f"{out_dir}/model")
    recs = mf.recommend_unseen(model, train, users, items, "user_id", "goods_id", n)
    write_parquet(recs.withColumnRenamed("score", "pref").withColumn("pref", F.col("pref").cast("double")),
                  f"{out_dir}/recommendations", mode="overwrite")
    return spark.read.parquet(f"{out_dir}/recommendations")


def run_factorization_job(
    spark: SparkSession, events_path: str, out_dir: str, cutoff: str = EVALUATION_CUTOFF,
    n: int = 10,
) -> DataFrame:
    """The scheduled factorization job: split the events at ``cutoff``, fit ALS
    on the training preferences, save the model and write top-``n`` lists."""
    from sparkrecs.sources.schemas import SHOP_EVENTS

    events = read_parquet(spark, events_path, SHOP_EVENTS)
    train, _ = run_train_test_split(spark, events, f"{out_dir}/split", cutoff)
    return run_matrix_factorization(spark, train, out_dir, n)


def matrix_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 unseen goods per train user from implicit ALS factors."""
    train, _ = _split(spark, data_dir)
    return run_matrix_factorization(spark, train, work_path(spark, data_dir, "shop", "als"))


def als_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS precision, recall and F1 next to a popularity baseline's, on held-out pairs."""
    train, test = _split(spark, data_dir)
    recs = run_matrix_factorization(spark, train, work_path(spark, data_dir, "shop", "als"))
    users = train.select("user_id").distinct()
    base = cf.popular_for_each(train, users)
    model_rows = ev.precision_recall_f1(ev.recall_sizes(recs, test))
    base_rows = ev.precision_recall_f1(ev.recall_sizes(base, test), prefix="baseline_").where(
        F.col("methods") != "baseline_f1"
    )
    return model_rows.unionByName(base_rows)


def approx_distinct_users_per_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per goods from HyperLogLog sketches."""
    from sparkrecs.operators.sketches import approx_distinct

    return approx_distinct(_events(spark, data_dir), "goods_id", "user_id")
