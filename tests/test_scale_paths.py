"""Paths taken by very large inputs, on small made-up ones."""

from __future__ import annotations

import os
import random
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkrecs.operators import  similarity
from sparkrecs.operators.goods import incremental_neighbours
from sparkrecs.operators.similarity import block_scores, merge_top_k, similarity_pairs_above, top_k_similar
from sparkrecs.sources.tables import write_table
from sparkrecs.streaming.change_log import ChangeLog


def test_published_table_is_there_at_all_times(spark):
    write_table(spark.range(5), "recs.polled")
    counts, errors, done = set(), [], threading.Event()

    def poll():
        while not done.is_set():
            try:
                counts.add(spark.table("recs.polled").count())
            except Exception as e:
                errors.append(e)

    reader = threading.Thread(target=poll)
    reader.start()
    for n in (6, 7, 8):
        write_table(spark.range(n).select(F.col("id").alias(f"id{n}")), "recs.polled")
    done.set()
    reader.join()
    assert not errors and counts <= {5, 6, 7, 8} and spark.table("recs.polled").columns == ["id8"]
    write_table(spark.range(2).select(F.col("id").alias("id8")), "recs.polled", mode="append")
    assert spark.table("recs.polled").count() == 10


def test_plain_table_is_taken_over(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS recs")
    spark.range(3).write.saveAsTable("recs.plain")
    for n in (4, 5, 6):
        write_table(spark.range(n), "recs.plain")
        assert spark.table("recs.plain").count() == n


def test_change_log_keeps_the_latest_rows_in_few_folders(spark, tmp_path):
    path, expected = str(tmp_path / "log"), {}
    assert ChangeLog(spark, path, ["k"]).read() is None
    table = ChangeLog(spark, path, ["k"], compact_every=4)
    for batch in range(14):
        if batch == 9:
            table = ChangeLog(spark, path, ["k"], compact_every=4)  # the stream was stopped and started again
        rows = [(k, batch * 100 + k) for k in range(batch, batch + 3)]
        for _ in range(1 + (batch % 5 == 0)):  # some batches are replayed
            table.append(spark.createDataFrame(rows, "k long, v long").coalesce(1), batch)
        expected.update(rows)
        assert {r.k: r.v for r in table.read().collect()} == expected
        assert len(table.live()) <= 4
        written = spark.read.parquet(f"{path}/changes-{batch}") if os.path.exists(f"{path}/changes-{batch}") else None
        assert written is None or written.count() == 3
    assert len(os.listdir(path)) <= 14
    os.remove(f"{path}/{table.live()[-1][0]}/_SUCCESS")  # an unfinished batch doesn't count
    assert len(table.read().collect()) in (len(expected), len(expected) - 1)


@pytest.fixture()
def many_tasks(spark):
    """Each shuffle partition is a task of its own, as with large inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _nearest(left, right, k, seen=()):
    cosine = lambda a, b: np.dot(a, b) / np.sqrt(np.dot(a, a) * np.dot(b, b))
    return sorted(
        (a, rank + 1, b) for a, v in left
        for rank, (_, b) in enumerate(sorted((-round(cosine(v, w), 12), b) for b, w in right if b != a and (a, b) not in seen)[:k])
    )


def test_blocks_of_two_inputs_meet_in_one_task(spark, many_tasks):
    rng = np.random.default_rng(5)
    left, right = ([(f"v{i}", rng.normal(size=4).tolist()) for i in range(at, at + 90)] for at in (0, 60))
    a, b = (spark.createDataFrame(rows, "id string, v array<double>") for rows in (left, right))
    found = merge_top_k(block_scores(a, b, left_id="id", right_id="id", left_vec="v", right_vec="v", exclude_self=True, block_rows=20), 3)
    assert sorted((r.lid, r["rank"], r.rid) for r in found.collect()) == _nearest(left, right, 3)


def test_blocks_leave_out_the_pairs_seen(spark, many_tasks):
    rng = np.random.default_rng(6)
    left, right = ([(f"v{i}", rng.normal(size=4).tolist()) for i in range(at, at + 90)] for at in (0, 200))
    pairs = {(a, b) for a, _ in left for b, _ in right if rng.random() < 0.3}
    a, b = (spark.createDataFrame(rows, "id string, v array<double>") for rows in (left, right))
    seen = spark.createDataFrame(sorted(pairs), "id string, other string")
    found = merge_top_k(block_scores(a, b, left_id="id", right_id="id", left_vec="v", right_vec="v", seen=seen, block_rows=20), 3)
    assert sorted((r.lid, r["rank"], r.rid) for r in found.collect()) == _nearest(left, right, 3, pairs)


def test_scores_equal_after_rounding_rank_by_id(spark):
    """Neighbours whose cosines differ by less than the rounding are ordered by id, at the cut too."""
    rows = [("a", [1.0, 0.0])] + [(name, [1.0, 1.0 + i * 1e-14]) for i, name in enumerate("edcb")]
    found = top_k_similar(spark.createDataFrame(rows, "id string, v array<double>"), "id", "v", 2, include_self=False)
    assert sorted((r["rank"], r.rid) for r in found.collect() if r.lid == "a") == [(1, "b"), (2, "c")]


def test_near_pairs_come_in_bounded_slices_alike_in_both_directions(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vecs = np.repeat(rng.normal(size=(30, 6)), 4, axis=0) * rng.uniform(0.01, 100, size=(120, 1)) + rng.normal(size=(120, 6)) * 0.05
    length = np.sqrt((vecs * vecs).sum(1))
    near = np.round(vecs @ vecs.T / np.outer(length, length), 12) >= 0.9
    expected = {(f"v{i}", f"v{j}") for i, j in zip(*np.nonzero(near)) if i != j}
    frame = spark.createDataFrame([(f"v{i}", v.tolist()) for i, v in enumerate(vecs)], "id string, v array<double>")
    for block_rows in (None, 25):
        found = {(r.lid, r.rid): r.score for r in similarity_pairs_above(frame, "id", "v", 0.9, block_rows=block_rows).collect()}
        assert set(found) == expected and all(found[j, i] == score for (i, j), score in found.items())
    monkeypatch.setattr(similarity, "SLICE_SCORES", 1200)
    block = pd.DataFrame({"id": np.arange(120), "v": list(vecs), "blk": 0, "bx": 0, "by": 0})
    slices = list(similarity._near_pairs(0.9, True, 12)(iter([block[:50], block[50:]])))
    assert len(slices) == 12 and sum(map(len, slices)) == len(expected)
