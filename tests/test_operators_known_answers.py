"""Operators on small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from sparkrecs.functions import vectors as V
from sparkrecs.functions.dates import previous_day
from sparkrecs.operators import catalog as cat
from sparkrecs.operators import cleaning, ranking
from sparkrecs.operators import goods as gops
from sparkrecs.operators.similarity import similarity_join, top_k_similar
from sparkrecs.sources import tables


def _vecs(spark, rows):
    return spark.createDataFrame(rows, "id long, v array<double>")


COSINE_CASES = [
    (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 1.0]), (4, [0.0, 1.0]),
    (5, [-1.0, 0.0]), (6, [0.0, 0.0]), (7, [0.0005, 1.0]),
]


def test_cosine_with_first_vector(spark):
    first = F.array(F.lit(1.0), F.lit(0.0))
    got = {
        r["id"]: r["c"]
        for r in _vecs(spark, COSINE_CASES)
        .select("id", V.cosine_similarity(first, "v").alias("c")).collect()
    }
    assert got[1] == pytest.approx(1.0) and got[2] == pytest.approx(1.0)
    assert got[3] == pytest.approx(0.707107, abs=1e-6)
    assert got[4] == pytest.approx(0.0) and got[5] == pytest.approx(-1.0)
    assert got[6] is None
    assert got[7] == pytest.approx(0.0005, abs=1e-6)


@pytest.mark.parametrize("include_self,want", [(True, [1, 2, 3]), (False, [2, 3, 7])])
def test_top3_of_first_vector(spark, include_self, want):
    top = top_k_similar(_vecs(spark, COSINE_CASES), "id", "v", k=3, include_self=include_self)
    rows = top.where("lid = 1").orderBy("rank").collect()
    assert [r["rid"] for r in rows] == want
    assert top.where("lid = 6 or rid = 6").count() == 0


def test_blocked_top_k_equals_all_pairs(spark):
    # Made-up random vectors, scored in many small blocks and as one block.
    import numpy as np

    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=5).tolist()) for i in range(300)]
    df = _vecs(spark, rows)
    small = {(r["lid"], r["rank"]): r["rid"] for r in
             top_k_similar(df, "id", "v", k=4, block_rows=37).collect()}
    whole = {(r["lid"], r["rank"]): r["rid"] for r in
             top_k_similar(df, "id", "v", k=4, block_rows=10_000).collect()}
    assert small == whole and len(small) == 1200


def test_similarity_join_is_symmetric_with_null_for_zero(spark):
    pairs = similarity_join(_vecs(spark, COSINE_CASES), "id", "v").collect()
    assert len(pairs) == 49
    by = {(r["id"], r["other_id"]): r["cosine"] for r in pairs}
    assert by[(3, 7)] == pytest.approx(by[(7, 3)])
    assert by[(6, 1)] is None and by[(1, 6)] is None
    assert by[(2, 2)] == pytest.approx(1.0)


def test_previous_day():
    assert previous_day("2024-03-01") == "2024-02-29"
    assert previous_day("2024-01-01") == "2023-12-31"


def test_fill_missing_only_touches_numbers(spark):
    schema = "i int, d double, m decimal(10,2), s string, b boolean"
    df = spark.createDataFrame([(None, float("nan"), None, None, None)], schema)
    r = cleaning.fill_missing(df).first()
    assert r["i"] == -1 and r["d"] == -1.0 and float(r["m"]) == -1.0
    assert r["s"] is None and r["b"] is None


def test_cast_to_double(spark):
    df = spark.createDataFrame([("1.5", True, "2020-06-29")], "a string, b boolean, c string")
    r = cleaning.cast_to_double(df, ["a", "b", "c"]).first()
    assert (r["a"], r["b"], r["c"]) == (1.5, 1.0, None)


def test_array_to_columns_pads_with_null(spark):
    df = spark.createDataFrame([([1],)], "v array<int>")
    r = cleaning.array_to_columns(df, "v", 2).first()
    assert (r["col0"], r["col1"]) == (1, None)


def test_join_parse_and_pack_vectors(spark):
    df = spark.createDataFrame([("a", None, "1,x", 1.0, None)],
                               "a string, b string, t string, x double, y double")
    r = df.select(
        V.join_columns(["a", "b"]).alias("j"), V.parse_vector("t").alias("p"),
        V.pack_vector(["x", "y"]).alias("q"),
    ).first()
    assert r["j"] is None and r["p"] == [1.0, None] and r["q"] is None
    f = spark.createDataFrame([(0.1,)], "x float").select(V.pack_vector(["x"]).alias("v")).first()
    assert f["v"] == [0.10000000149011612]


def test_csv_default_rules(spark, scratch):
    path = os.path.join(scratch, "csv_rules.csv")
    with open(path, "w") as fh:
        fh.write('id,other\n1,"2,3"\n2,\n3,4,5\n')
    rows = [tuple(r) for r in tables.read_csv(spark, path).collect()]
    assert rows == [("id", "other"), ("1", "2,3"), ("2", None), ("3", "4")]


def test_partition_overwrite_keeps_other_days(spark, scratch):
    path = os.path.join(scratch, "days")
    mk = lambda rows: spark.createDataFrame(rows, "x int, dt string")
    tables.write_parquet(mk([(1, "d1"), (2, "d2")]), path, "dt", mode="overwrite")
    tables.write_parquet(mk([(3, "d2")]), path, "dt", mode="overwrite")
    got = sorted((r["x"], r["dt"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, "d1"), (3, "d2")]


def test_table_overwrite_replaces_schema(spark):
    tables.write_table(spark.createDataFrame([(1, "a")], "a int, b string"), "recs.t_schema")
    tables.write_table(spark.createDataFrame([(2.0,)], "z double"), "recs.t_schema")
    t = spark.table("recs.t_schema")
    assert t.columns == ["z"] and t.count() == 1


def test_feature_ids_above_2_53_stay_distinct(spark):
    from sparkrecs.sources.schemas import GOODS_SNAPSHOT

    base = {f.name: None for f in GOODS_SNAPSHOT.fields}
    import datetime as dt
    rows = []
    for gid in (9007199254740992, 9007199254740993):
        r = dict(base, goods_id=gid, dt="2024-01-02", category_id="c", store_id="s",
                 updated_at=dt.datetime(2024, 1, 3))
        rows.append(tuple(r[f.name] for f in GOODS_SNAPSHOT.fields))
    df = spark.createDataFrame(rows, GOODS_SNAPSHOT)
    got = sorted(r["goods_id"] for r in gops.goods_features(df, "2024-01-03").collect())
    assert got == [9007199254740992, 9007199254740993]


def test_goods_weight_numeral_rule(spark):
    from sparkrecs.functions.numbers import parse_numeral

    texts = ["1.5", "-2", "3e2", " 1.5 ", "\t4\n", "1,25", "2kg", "", "N/A", None, "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_numeral(F.col("t"))).collect()]
    assert got == [1.5, -2.0, 300.0, 1.5, 4.0, None, None, None, None, None, None]


PREFS = [("u1", "a", 2.0), ("u1", "b", 1.0), ("u2", "a", 1.0), ("u2", "b", 1.0),
         ("u2", "c", 1.0), ("u3", "a", 3.0), ("u4", "c", 1.0)]


def _prefs(spark):
    return spark.createDataFrame(PREFS, "user_id string, goods_id string, pref double")


def test_title_matching(spark):
    cur = spark.createDataFrame(
        [("1", "Foo", "s", 5), ("2", " foo ", "s", 9), ("3", "Bar", "s", 1), ("4", None, "s", 7)],
        "vid string, title string, source string, play_count long",
    )
    got = {r["vid"]: r["vid_ori"] for r in cat.match_titles(cur).collect()}
    assert got == {"1": "2", "2": "2", "3": "3", "4": "4"}


def test_series_profile_keeps_latest_upload(spark):
    import datetime as dt

    cur = spark.createDataFrame([("v", "t", "s", 1, "a", 1, 1.0, 1.0)],
                                "vid string, title string, source string, vip int, area string, "
                                "play_count long, score double, hot double")
    t0 = dt.datetime(2024, 1, 1)
    eps = spark.createDataFrame(
        [(1, "v", 1, 10, t0), (2, "v", 2, 20, t0), (3, "v", 2, 30, t0 + dt.timedelta(days=1))],
        "episode_id long, vid string, episode int, dur long, published_at timestamp_ntz",
    )
    r = cat.series_profile(cur, eps).first()
    assert (r["min_episode"], r["max_episode"], r["nums_episode"]) == (1, 2, 2)
    assert (r["min_dur"], r["max_dur"], r["avg_dur"], r["sum_dur"]) == (10, 30, 20.0, 40)


def test_replace_items_one_hop(spark):
    import datetime as dt

    recall = spark.createDataFrame([("d", "1", 0.9), ("d", "2", 0.5), ("d", "3", 0.7)],
                                   "did string, vid string, rating double")
    reps = spark.createDataFrame([("1", "2", dt.datetime(2024, 1, 1))],
                                 "vid_from string, vid_to string, created_at timestamp_ntz")
    got = sorted((r["vid"], r["rating"]) for r in cat.replace_items(recall, reps).collect())
    assert got == [("2", 0.9), ("3", 0.7)]


def test_replacement_chains_and_cycles(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    reps = spark.createDataFrame(
        [("a", "b", t), ("b", "c", t), ("c", "d", t), ("x", "y", t), ("y", "x", t),
         ("s", "s", t), ("p", "x", t)],
        "vid_from string, vid_to string, created_at timestamp_ntz",
    )
    got = {r["vid_from"]: (r["vid_final"], r["hops"], r["in_cycle"])
           for r in cat.resolve_replacements(reps).collect()}
    assert got["a"] == ("d", 3, False) and got["b"] == ("d", 2, False)
    assert got["c"] == ("d", 1, False)
    assert got["x"] == (None, None, True) and got["p"] == (None, None, True)
    assert "s" not in got


def test_global_rank_is_total(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x"))
    ranked = ranking.global_rank(df, [F.col("x").desc()], "r")
    got = {r["x"]: r["r"] for r in ranked.collect()}
    assert all(got[x] == 1000 - x for x in range(1000))


def test_eligible_items_deny_wins_ties(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    cur = spark.createDataFrame([("1", "s", 0), ("2", "s", 1), ("3", "s", 0)],
                                "vid string, source string, vip int")
    lists = spark.createDataFrame(
        [("1", "allow", t), ("1", "deny", t), ("2", "deny", t), ("2", "allow", t.replace(day=2)),
         ("3", "other", t), ("9", "deny", t)],
        "vid string, list_name string, added_at timestamp_ntz",
    )
    assert sorted(r["vid"] for r in cat.eligible_items(cur, lists).collect()) == ["2", "3"]


def test_nan_ranks_nowhere(spark):
    df = _vecs(spark, [(1, [1.0, float("nan")]), (2, [1.0, 0.0]), (3, [0.5, 0.5])])
    top = top_k_similar(df, "id", "v", k=3)
    assert top.where("lid = 1 or rid = 1").count() == 0
    assert not any(math.isnan(r["score"]) for r in top.collect())



def test_query_view_select_and_counts(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", None), (2, "b", None)],
                               "k int, s string, x double")
    got = tables.query_view(df, "SELECT k, count(*) AS n FROM {input} GROUP BY k").collect()
    assert sorted(tuple(r) for r in got) == [(1, 1), (2, 2)]
    out = cleaning.select_columns(df, keep=["k", "s", "x"], drop=["x"], rename={"s": "label"})
    assert out.columns == ["k", "label"]
    assert ranking.row_count(df).first()["rows"] == 3


def test_previous_day_snapshot_keeps_one_day(spark):
    df = spark.createDataFrame([(1, "2024-02-29"), (2, "2024-03-01"), (3, None)],
                               "id int, dt string")
    got = [r["id"] for r in cleaning.previous_day_snapshot(df, "2024-03-01").collect()]
    assert got == [1]


def test_id_lists_ordered_and_distinct(spark):
    df = spark.createDataFrame([(1, 30, 2), (1, 10, 1), (1, 30, 3), (2, 5, 1)],
                               "k int, v int, r int")
    ranked = {r["k"]: r["other_ids"] for r in ranking.collect_id_list(df, "k", "v", "r").collect()}
    assert ranked == {1: "10,30,30", 2: "5"}
    plain = {r["k"]: r["other_ids"] for r in ranking.collect_id_list(df, "k", "v").collect()}
    assert plain == {1: "10,30", 2: "5"}


def test_first_and_last_n_order_nulls(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "k int")
    assert [r["k"] for r in ranking.first_n(df, "k", 2).collect()] == [None, 1]
    assert [r["k"] for r in ranking.last_n(df, "k", 2).collect()] == [3, 2]


def test_norm_and_dot_product(spark):
    df = spark.createDataFrame([([3.0, 4.0], [1.0, 2.0])], "a array<double>, b array<double>")
    r = df.select(V.l2_norm("a").alias("n"), V.dot_product("a", "b").alias("d")).first()
    assert (r["n"], r["d"]) == (5.0, 11.0)
    short = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<double>, b array<double>")
    assert short.select(V.dot_product("a", "b")).first()[0] is None


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from sparkrecs.operators.skew import salted_join

    left = spark.range(0, 3000).select((F.when(F.col("id") < 2000, 0).otherwise(F.col("id") % 7))
                                       .alias("k"), F.col("id").alias("a"))
    right = spark.range(0, 500).select((F.col("id") % 5).alias("k"), F.col("id").alias("b"))
    plain = sorted(tuple(r) for r in left.join(right, "k").collect())
    split = sorted(tuple(r) for r in salted_join(left, right, "k", ["a"], target=10_000)
                   .select("k", "a", "b").collect())
    assert split == plain and len(plain) > 200_000
