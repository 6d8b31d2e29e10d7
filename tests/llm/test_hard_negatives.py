"""Hard negatives against scores of all pairs. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np

from sparkrecs.llm import hard_negatives
from sparkrecs.llm.hard_negatives import best_in_windows, mine_hard_negatives, sorted_access

SCHEMA = "vec_id long, embedding array<double>, label int, score string, vector string, positives int"


def expected(rows, is_anchor):
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = ([math.floor(256 * x) for x in v], label)
    out = []
    for a, (v, label) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (w, _) in usable.items() if i != a)
        for p, positive in [s for s in scored if usable[s[1]][1] == label][:5]:
            near = [s for s in scored if usable[s[1]][1] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out += [(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(near)]
    return sorted(out)


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.7).round(1).tolist(), int(rng.integers(4))) for i in range(400)]
    rows += [(1000 + i, rows[5][1], i % 3) for i in range(30)]
    rows += [(2000, None, 1), (2010, [0.0] * 12, 1), (2020, rows[3][1], None), (None, rows[3][1], 1), (2030, [math.nan] * 12, 1),
             (2040, [None] * 12, 0), (2050, [1.0, 2.0], 0), (2060, [], 1), (2070, [5e4] * 12, 2), (2080, [4e4] * 12, 1), (2090, [math.inf] * 12, 1)]
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    table = spark.createDataFrame([(*r, "x", "y", 3) for r in [*rows, *rows[:50]]], SCHEMA)
    found = mine_hard_negatives(table, "vec_id % 10 = 0")
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, lambda i: i % 10 == 0)
    assert mine_hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_search_stops_before_reading_all_rows():
    rng = np.random.default_rng(3)
    rows = rng.integers(-50, 50, size=(5000, 4))
    rows[::500] = [200, -200, 200, 0]
    anchor, read = np.array([3, -2, 1, 0]), []
    steps = ((read.extend(new), (new, scores, t))[1] for new, scores, t in sorted_access(rows, np.argsort(rows, axis=0), anchor))
    (ids, scores), = best_in_windows(steps, np.ones(5000, bool), np.arange(5000), [(0, 10**9)], 5)
    assert ids.tolist() == [0, 500, 1000, 1500, 2000] and scores.tolist() == [1200] * 5
    assert len(read) == len(set(read)) < 1000
