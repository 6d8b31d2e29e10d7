"""Queries without one fixed answer, checked by their laws at sf0.01."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from sparkrecs.plans import shop, videos


@pytest.fixture(scope="module")
def clusters(spark, sf001):
    return videos.cluster_embeddings(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def latest(spark, sf001):
    return videos.embeddings_latest(spark, sf001).toPandas()


def test_cluster_laws(spark, sf001, clusters, latest):
    vec = {v: np.array(e) for v, e in zip(latest.vid, latest.embedding)}
    assert set(clusters.vid) == set(vec)
    used = sorted(clusters.cluster.unique())
    assert len(used) == 8 and all(0 <= c <= 7 for c in used)
    centres = {c: np.mean([vec[v] for v in g.vid], axis=0) for c, g in clusters.groupby("cluster")}
    for v, c, d in zip(clusters.vid, clusters.cluster, clusters.sq_distance):
        dists = {k: float(((vec[v] - m) ** 2).sum()) for k, m in centres.items()}
        assert d == pytest.approx(dists[c], abs=1e-6)
        assert dists[c] <= min(dists.values()) + 1e-4


def test_profile_sums(spark, sf001, clusters):
    prof = videos.cluster_profile(spark, sf001).toPandas()
    assert prof.members.sum() == len(clusters)
    assert prof.cost.sum() == pytest.approx(clusters.sq_distance.sum())


def test_assign_and_cost_agree(spark, sf001):
    assigned = videos.assign_clusters(spark, sf001).toPandas()
    cost = videos.kmeans_cost(spark, sf001).first()
    assert cost["rows"] == len(assigned)
    assert cost["cost"] == pytest.approx(assigned.sq_distance.sum())
    assert (assigned.sq_distance >= 0).all()


def test_factorization_beats_most_of_popularity(spark, sf001):
    m = {r["methods"]: r["metrics"] for r in shop.als_evaluation(spark, sf001).collect()}
    assert m["precision"] >= 0.9 * m["baseline_precision"]


def test_factorization_lists(spark, sf001):
    recs = shop.matrix_factorization(spark, sf001).toPandas()
    for _, g in recs.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 10
        assert (np.diff(g["pref"].to_numpy()) <= 1e-12).all()
        assert g.goods_id.is_unique


def test_approximate_neighbours_recall(spark, sf001, latest):
    approx = videos.approx_similar_videos(spark, sf001).toPandas()
    m = np.stack(latest.embedding.to_numpy())
    ids = latest.vid.to_numpy()
    n = np.linalg.norm(m, axis=1)
    s = (m @ m.T) / np.outer(n, n)
    np.fill_diagonal(s, -np.inf)
    got = approx.groupby("vid").neighbour.apply(set).to_dict()
    hits = []
    for i, v in enumerate(ids):
        order = sorted(range(len(ids)), key=lambda j: (-round(s[i, j], 12), ids[j]))[:10]
        want = {ids[j] for j in order}
        hits.append(len(want & got.get(v, set())) / len(want))
    assert sum(hits) / len(hits) >= 0.9
    assert (approx.vid != approx.neighbour).all()


def test_distinct_users_estimate_within_ten_percent(spark, sf001):
    est = {r["goods_id"]: r["users"] for r in
           shop.approx_distinct_users_per_goods(spark, sf001).collect()}
    exact = dict(duckdb.sql(
        f"SELECT goods_id, count(DISTINCT user_id) FROM '{sf001}/shop_events.parquet' "
        "WHERE goods_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    for g, n in exact.items():
        assert (est[g] == 0) if n == 0 else abs(est[g] - n) <= 0.1 * n


def test_watch_quantile_ranks(spark, sf001):
    got = videos.approx_watch_quantiles(spark, sf001).toPandas().set_index("vid")
    rows = duckdb.sql(
        f"SELECT vid, list(watch_seconds ORDER BY watch_seconds) FROM (SELECT DISTINCT play_id, vid, "
        f"watch_seconds FROM '{sf001}/vid_plays.parquet' WHERE vid IS NOT NULL AND watch_seconds >= 0) "
        "GROUP BY vid").fetchall()
    assert len(rows) == len(got)
    for vid, values in rows:
        n = len(values)
        assert got.loc[vid, "plays"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == got.loc[vid, col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= math.ceil(0.01 * n)


def test_video_factorization_beats_most_of_popularity(spark, sf001):
    m = {r["methods"]: r["metrics"] for r in videos.video_als_evaluation(spark, sf001).collect()}
    assert m["precision"] >= 0.9 * m["baseline_precision"]
