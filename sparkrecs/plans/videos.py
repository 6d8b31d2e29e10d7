"""Video jobs: catalog merges, embeddings, clustering, similar videos, recall
ranking and evaluation, replacements and published device lists.

``<job>(spark, data_dir)`` functions read the raw video tables from
``data_dir``, write their outputs under the session's shared folder and
return the result; ``run_<job>`` functions take explicit paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecs.operators import catalog as cat
from sparkrecs.operators import collaborative as cf
from sparkrecs.operators import embeddings as emb
from sparkrecs.operators import evaluation as ev
from sparkrecs.operators import factorization as mf
from sparkrecs.operators.similarity import (
    block_scores, merge_top_k, similarity_pairs_above, top_k_similar, usable_vectors,
)
from sparkrecs.plans.streams import plays_ingest
from sparkrecs.session import materialize, work_path
from sparkrecs.sources.schemas import VID_EMBEDDINGS
from sparkrecs.sources.tables import (
    load_table, read_parquet, table_path, write_new, write_parquet, write_table,
)
from sparkrecs.streaming.sources import read_table_or_none

# Recall lists were generated before this instant; plays at or after it are
# what devices watched afterwards (the held-out side of recall evaluation).
RECALL_CUTOFF = "2024-01-06 06:00:00"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(cat.catalog_current(_t(spark, data_dir, "vid_catalog")))


def _embedding_days(spark: SparkSession, data_dir: str) -> list[str]:
    days = _t(spark, data_dir, "vid_embeddings").select("day").distinct().collect()
    return sorted(r[0] for r in days if r[0] is not None)


# ---------------------------------------------------------------- catalog


def run_catalog_upsert(spark: SparkSession, versions_path: str, current_path: str) -> DataFrame:
    """Upsert catalog versions into the current table kept below ``current_path``.

    Each run writes a new numbered table and then records its number, so a run
    that fails leaves the table before it in place.
    """
    from sparkrecs.sources.schemas import VID_CATALOG

    merged = read_parquet(spark, versions_path, VID_CATALOG)
    finished = read_table_or_none(spark, f"{current_path}/_finished")
    number = finished.agg(F.max("id")).first()[0] if finished is not None else 0
    if number:
        merged = cat.upsert_catalog(spark.read.parquet(f"{current_path}/v{number}"), merged)
    else:
        merged = cat.catalog_current(merged)
    write_parquet(merged, f"{current_path}/v{number + 1}", mode="overwrite")
    spark.range(number + 1, number + 2).write.mode("append").parquet(f"{current_path}/_finished")
    return spark.read.parquet(f"{current_path}/v{number + 1}")


def vid_catalog_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every catalog video, upserted into a current table."""
    return run_catalog_upsert(
        spark, table_path(data_dir, "vid_catalog"), work_path(spark, data_dir, "videos", "catalog")
    )


def match_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video mapped to the most played video sharing its title."""
    return cat.match_titles(_current(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog fields plus episode and duration statistics per video."""
    return cat.series_profile(_current(spark, data_dir), _t(spark, data_dir, "vid_episodes"))


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog videos that editorial lists do not deny."""
    return cat.eligible_items(_current(spark, data_dir), _t(spark, data_dir, "vid_lists"))


def continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every device's begun videos with the place to go on, latest first, to a new folder."""
    lists = cat.continue_watching(plays_ingest(spark, data_dir), _t(spark, data_dir, "vid_episodes"), eligible_items(spark, data_dir))
    return write_new(lists, work_path(spark, data_dir, "videos", "continue"))


def episode_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count episode rows per defect; quarantine defective rows, write the clean table."""
    tagged = materialize(cat.episode_reasons(
        _t(spark, data_dir, "vid_episodes"), _t(spark, data_dir, "vid_catalog")
    ))
    out = work_path(spark, data_dir, "videos", "episodes")
    bad = tagged.where(F.size("reasons") > 0)
    write_parquet(bad, f"{out}/quarantine", mode="overwrite")
    write_parquet(tagged.where(F.size("reasons") == 0).drop("reasons"), f"{out}/clean",
                  mode="overwrite")
    return bad.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------- recall lists


def rank_for_device(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each device's top recalled catalog videos by rating."""
    return cat.rank_for_device(_t(spark, data_dir, "vid_recall"), _current(spark, data_dir), n)


def recall_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device and video with its recall methods and best rating."""
    return cat.recall_merge(_t(spark, data_dir, "vid_recall"))


def replace_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall candidates with curated replacements substituted one hop."""
    return cat.replace_items(_t(spark, data_dir, "vid_recall"),
                             _t(spark, data_dir, "vid_replacements"))


def resolve_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replacement chains resolved to their final target; cycles flagged."""
    return cat.resolve_replacements(_t(spark, data_dir, "vid_replacements"))


def dedup_recommendations_by_title(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Device lists where each title's videos collapse to the title's canonical video."""
    current = _current(spark, data_dir)
    recall = _t(spark, data_dir, "vid_recall").join(current.select("vid"), "vid", "left_semi")
    titles = cat.match_titles(current).select("vid", "vid_ori")
    moved = cat.best_candidates(recall).join(titles, "vid").select(
        "did", F.col("vid_ori").alias("vid"), "rating"
    )
    ranked = cat.rank_device_lists(cat.best_candidates(moved), n)
    return ranked.select("did", F.col("vid").alias("video_id"), "rating", "rank")


def run_video_recommendations(
    spark: SparkSession, data_dir: str, lists_path: str, table: str, n: int = 10
) -> DataFrame:
    """Recall, resolved replacements and eligibility into published device lists.

    Lists are written partitioned by the device's recall day. ``table`` is
    replaced by the lists of this run alone.
    """
    recall = _t(spark, data_dir, "vid_recall").where(F.col("rating").isNotNull())
    finals = cat.resolve_replacements(_t(spark, data_dir, "vid_replacements")).where(
        F.col("vid_final").isNotNull()
    )
    current = _current(spark, data_dir)
    eligible = cat.eligible_items(current, _t(spark, data_dir, "vid_lists"))
    moved = recall.join(finals, recall["vid"] == finals["vid_from"], "left").select(
        "did", F.coalesce("vid_final", "vid").alias("vid"), "rating", "generated_at"
    ).join(eligible.select("vid"), "vid", "left_semi")
    ranked = cat.rank_device_lists(cat.best_candidates(moved), n)
    days = recall.groupBy("did").agg(
        F.date_format(F.max("generated_at"), "yyyy-MM-dd").alias("recall_day")
    )
    lists = materialize(ranked.join(current.select("vid", "source"), "vid").join(days, "did").select(
        "did", F.col("vid").alias("video_id"), "source", "rating", "rank", "recall_day"
    ))
    write_parquet(lists, lists_path, partition_by="recall_day", mode="overwrite")
    write_table(lists.drop("recall_day"), table)
    return spark.table(table)


def video_recommendations_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the device-list job and return the published table."""
    return run_video_recommendations(
        spark, data_dir, work_path(spark, data_dir, "videos", "device_lists"), "recs.device_videos"
    )


def recall_blend(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """One list per device from all recall methods, whose ratings are first put on one scale."""
    return cat.blend_methods(_t(spark, data_dir, "vid_recall"), _current(spark, data_dir), n)


def _held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.held_out_plays(_t(spark, data_dir, "vid_plays"), RECALL_CUTOFF)


def device_recall_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: recalled videos, videos played afterwards, and their overlap."""
    return ev.recall_sizes(
        _t(spark, data_dir, "vid_recall"), _held_out(spark, data_dir), "did", "vid",
        ("set_test_size", "set_predict_size", "video_intersect_size"),
    )


def device_recall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall precision, recall and F1 of device recall lists against later plays."""
    return ev.precision_recall_f1(
        device_recall_sizes(spark, data_dir), hits="video_intersect_size"
    )


def recall_method_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each recall method (and all together) on later plays."""
    return cat.recall_method_evaluation(_t(spark, data_dir, "vid_recall"),
                                        _held_out(spark, data_dir))


# ---------------------------------------------------------------- embeddings


def run_pack_embeddings(spark: SparkSession, wide_path: str, packed_path: str,
                        day: str) -> DataFrame:
    """Pack one day's wide embeddings and write them as that day's partition."""
    wide = read_parquet(spark, wide_path, VID_EMBEDDINGS)
    write_parquet(emb.pack_embeddings(wide, day), packed_path, partition_by="day",
                  mode="overwrite")
    return spark.read.parquet(packed_path).where(F.col("day") == F.lit(day)).select(
        "vid", "category", "embedding", F.col("day").cast("string").alias("day")
    )


def pack_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest day's embeddings packed into arrays, written by day."""
    day = _embedding_days(spark, data_dir)[-1]
    return run_pack_embeddings(
        spark, table_path(data_dir, "vid_embeddings"), work_path(spark, data_dir, "videos", "packed"), day
    )


def vector_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest day's embeddings packed through comma-joined decimal text."""
    day = _embedding_days(spark, data_dir)[-1]
    return emb.pack_embeddings_via_text(_t(spark, data_dir, "vid_embeddings"), day)


def embedding_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day and status; rows that are not ok are quarantined."""
    tagged = materialize(emb.embedding_status(
        _t(spark, data_dir, "vid_embeddings"), _t(spark, data_dir, "vid_catalog")
    ))
    write_parquet(tagged.where(F.col("status") != "ok"),
                  work_path(spark, data_dir, "videos", "embedding_quarantine"), mode="overwrite")
    return tagged.groupBy("day", "status").agg(F.count(F.lit(1)).alias("rows"))


def embeddings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable vector per video from its latest day with a valid vector."""
    return emb.embeddings_latest(_t(spark, data_dir, "vid_embeddings"))


def _latest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(emb.embeddings_latest(_t(spark, data_dir, "vid_embeddings")))


def similar_videos(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each video's ``k`` most cosine-similar other videos, written as the newest
    embedding day's partition of neighbour rows (a rerun replaces only that day)."""
    vecs = _latest_vectors(spark, data_dir)
    top = top_k_similar(vecs, "vid", "embedding", k=k, include_self=False).select(
        F.col("lid").alias("vid"), "rank", F.col("rid").alias("neighbour"),
        F.col("score").alias("similarity"),
    )
    day = _embedding_days(spark, data_dir)[-1]
    out = work_path(spark, data_dir, "videos", "similar")
    write_parquet(top.withColumn("day", F.lit(day)), out, partition_by="day", mode="overwrite")
    return spark.read.parquet(out).where(F.col("day").cast("string") == F.lit(day)).drop("day")


def video_similarity_join(spark: SparkSession, data_dir: str, threshold: float = 0.9
                          ) -> DataFrame:
    """Ordered pairs of distinct videos whose cosine reaches ``threshold``."""
    pairs = similarity_pairs_above(_latest_vectors(spark, data_dir), "vid", "embedding",
                                   threshold)
    return pairs.select(F.col("lid").alias("vid"), F.col("rid").alias("other_vid"),
                        F.col("score").alias("similarity"))


def approx_similar_videos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate ``k`` nearest videos through an inverted-file index."""
    top = emb.approx_neighbours(_latest_vectors(spark, data_dir), "vid", "embedding", k=k)
    return top.select(F.col("lid").alias("vid"), "rank", F.col("rid").alias("neighbour"),
                      F.col("score").alias("similarity"))


def valid_recommendations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each video's ``k`` most similar eligible videos with source and VIP flag."""
    vecs = _latest_vectors(spark, data_dir)
    eligible = materialize(
        cat.eligible_items(_current(spark, data_dir), _t(spark, data_dir, "vid_lists"))
    )
    left = usable_vectors(vecs, "vid", "embedding")
    right = left.join(eligible.select("vid"), "vid", "left_semi")
    cands = block_scores(
        left, right, left_id="vid", right_id="vid", left_vec="embedding",
        right_vec="embedding", mode="topk", k=k, exclude_self=True,
    )
    top = merge_top_k(cands, k)
    return top.join(eligible, top["rid"] == eligible["vid"]).select(
        F.col("lid").alias("iid"), "source", F.col("rid").alias("iid_recommend"),
        F.col("score").alias("similarity"), F.col("vip").cast("bigint").alias("is_vip"),
        F.col("rank").cast("bigint").alias("rank"),
    )


def device_taste_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` eligible videos closest to what each device has watched, without those it played.

    Devices that played no video with a usable vector get no list. The lists
    are written to a new folder on every run.
    """
    vectors = materialize(emb.unit_vectors(_latest_vectors(spark, data_dir)))
    played = materialize(_play_pairs(spark, data_dir).select("did", "vid"))
    eligible = materialize(
        cat.eligible_items(_current(spark, data_dir), _t(spark, data_dir, "vid_lists"))
    )
    cands = block_scores(
        emb.taste_vectors(played, vectors), vectors.join(eligible, "vid", "left_semi"),
        left_id="did", right_id="vid", left_vec="taste", right_vec="embedding", k=n,
        round_digits=9, seen=played,
    )
    top = merge_top_k(cands, n).withColumnRenamed("rid", "vid").join(eligible, "vid")
    lists = top.select(F.col("lid").alias("did"), F.col("vid").alias("video_id"), "source",
                       F.col("score").alias("rating"), F.col("rank").cast("bigint").alias("rank"))
    return write_new(lists, work_path(spark, data_dir, "videos", "taste"))


# ---------------------------------------------------------------- clustering


def run_cluster_embeddings(
    spark: SparkSession, wide_path: str, model_path: str, out_path: str, k: int = 8,
    max_iter: int = 500, seed: int = 1,
) -> tuple[DataFrame, float]:
    """Fit k-means on the latest vectors, save the model, write assignments and cost.

    Returns the assignments (read back) and the total cost.
    """
    wide = read_parquet(spark, wide_path, VID_EMBEDDINGS)
    vecs = materialize(emb.assemble_features(emb.embeddings_latest(wide)))
    model = emb.kmeans_fit(vecs, k=k, max_iter=max_iter, seed=seed)
    emb.save_model(model, model_path)
    assigned = emb.kmeans_assign(emb.load_model(model_path), vecs).select(
        "vid", "cluster", "sq_distance"
    )
    write_parquet(assigned, f"{out_path}/assignments", mode="overwrite")
    result = spark.read.parquet(f"{out_path}/assignments")
    cost = result.agg(F.sum("sq_distance")).first()[0] or 0.0
    spark.createDataFrame([(float(cost),)], "cost double").write.mode("overwrite").parquet(
        f"{out_path}/cost"
    )
    return result, cost


def _cluster_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    base = work_path(spark, data_dir, "videos", "kmeans")
    return f"{base}/model", f"{base}/output"


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters (k = 8) of the latest video vectors with squared distances."""
    model_path, out = _cluster_paths(spark, data_dir)
    assigned, _ = run_cluster_embeddings(
        spark, table_path(data_dir, "vid_embeddings"), model_path, out
    )
    return assigned


def _earlier_day_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    days = _embedding_days(spark, data_dir)
    day = days[-2] if len(days) > 1 else days[-1]
    return emb.day_vectors(_t(spark, data_dir, "vid_embeddings"), day)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the earlier embedding day's vectors to the saved model's centres."""
    model_path, _ = _cluster_paths(spark, data_dir)
    cluster_embeddings(spark, data_dir)
    model = emb.load_model(model_path)
    return emb.kmeans_assign(model, _earlier_day_vectors(spark, data_dir)).select(
        "vid", "cluster", "sq_distance"
    )


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and cost of the saved model on the earlier embedding day."""
    model_path, _ = _cluster_paths(spark, data_dir)
    cluster_embeddings(spark, data_dir)
    return emb.kmeans_cost(emb.load_model(model_path), _earlier_day_vectors(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and cost per fitted cluster."""
    return emb.cluster_profile(cluster_embeddings(spark, data_dir))


# ---------------------------------------------------------------- co-watching


def _play_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = _t(spark, data_dir, "vid_plays")
    return (
        plays.where(F.col("did").isNotNull() & F.col("vid").isNotNull())
        .select("did", "vid").distinct().withColumn("pref", F.lit(1.0))
    )


def video_item_similarity(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each video's ``k`` most co-watched videos by device cosine."""
    pairs = materialize(_play_pairs(spark, data_dir))
    top = cf.similar_items(pairs, k, user="did", item_col="vid", item="vid")
    return top.select(F.col("vid_i").alias("vid"), "rank", F.col("vid_j").alias("neighbour"),
                      "similar")


def _play_training(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = _t(spark, data_dir, "vid_plays").dropDuplicates(["play_id"])
    train = (
        plays.where(
            F.col("did").isNotNull() & F.col("vid").isNotNull()
            & (F.col("ts") < F.lit(RECALL_CUTOFF).cast("timestamp_ntz"))
        )
        .groupBy("did", "vid")
        .agg(F.count(F.lit(1)).cast("double").alias("pref"))
    )
    return materialize(train)


def run_video_als(spark: SparkSession, data_dir: str, model_path: str, n: int = 10
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit implicit ALS on training play counts, save it, and list unplayed catalog videos.

    Returns the recommendations, the training pairs and the current catalog.
    """
    train = _play_training(spark, data_dir)
    model, users, items = mf.fit_als(train, "did", "vid")
    mf.save_als(model, model_path)
    current = _current(spark, data_dir)
    recs = mf.recommend_unseen(model, train, users, items, "did", "vid", n,
                               candidates=current.select("vid"))
    return recs, train, current


def video_als_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Implicit ALS over play counts; 10 unplayed catalog videos per training device."""
    recs, _, _ = run_video_als(spark, data_dir, work_path(spark, data_dir, "videos", "als", "model"),
                               n)
    return recs.select("did", "rank", F.col("vid").alias("video_id"),
                       F.col("score").cast("double").alias("rating"))


def video_als_evaluation(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Precision, recall and F1 of the play-history ALS lists on later plays,
    next to giving each device the most played catalog videos it has not played."""
    recs, train, current = run_video_als(
        spark, data_dir, work_path(spark, data_dir, "videos", "als", "model"), n
    )
    held = _held_out(spark, data_dir)
    devices = train.select("did").distinct()
    base = cf.popular_for_each(train, devices, n, "did", "vid", candidates=current)
    names = ("set_test_size", "set_predict_size", "intersect_size")
    model_rows = ev.precision_recall_f1(ev.recall_sizes(recs, held, "did", "vid", names))
    base_rows = ev.precision_recall_f1(
        ev.recall_sizes(base, held, "did", "vid", names), prefix="baseline_"
    ).where(F.col("methods") != "baseline_f1")
    return model_rows.unionByName(base_rows)


def approx_watch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of watch time per video."""
    from sparkrecs.operators.sketches import approx_quantiles

    plays = (
        _t(spark, data_dir, "vid_plays")
        .where(F.col("vid").isNotNull() & (F.col("watch_seconds") >= 0))
        .dropDuplicates(["play_id"])
    )
    return approx_quantiles(plays, "vid", "watch_seconds")
