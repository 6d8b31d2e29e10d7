"""Groups of similar texts against a brute-force comparison of every pair."""

from __future__ import annotations

import random
import re

import pytest

from sparkrecs.llm import jaccard
from sparkrecs.llm.jaccard import similar_documents

SCHEMA = "doc_id long, text string, source string"


def brute_force(rows):
    """Set sizes and components from the definition, pair by pair."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def made_up_rows():
    """Texts made up for the test: copies, edited copies, short, blank and missing ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(1, 5)))
    passage = [word() for _ in range(40)]
    texts = ["", None, " \n\t ", "one", "One", "a b c d", "A B  c\nd", "a b c d e", "a b c d e f", "é É é É é É", "x " * 3000]
    for _ in range(12):
        words = [word() for _ in range(rng.choice([6, 30, 120, 300]))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 14)):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 45))):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy))
        texts.append(" ".join([word() for _ in range(50)] + passage))
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize("tile,tile_bytes", [(jaccard.TILE_SHINGLES, jaccard.TILE_BYTES), (300, 400)])
def test_groups_match_brute_force(spark, monkeypatch, tile, tile_bytes):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile)
    monkeypatch.setattr(jaccard, "TILE_BYTES", tile_bytes)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == brute_force(rows)


def test_table_without_rows_and_rows_without_id(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b", None), (2, "a b", None), (2, "a b", None)]
    got = sorted(similar_documents(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert [tuple(r) for r in got] == [(2, 1, 2), (2, 1, 2), (None, 1, None)]


def test_large_group_is_compared_two_blocks_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 600)
    monkeypatch.setattr(jaccard, "_each", lambda keys, percent: lambda batch: batch[["n"]].sum().to_frame("a").assign(b=len(batch)))
    monkeypatch.setattr(jaccard, "connected_components", lambda batches: batches)
    docs = spark.createDataFrame([(i, " ".join(map(str, range(i, i + 64))), "s") for i in range(200)], SCHEMA)
    groups = spark.createDataFrame([(i, 0) for i in range(200)], "node long, component long")
    batches = jaccard.linked_groups(docs, groups, spark.createDataFrame([(i, 60) for i in range(200)], "doc_id long, n long")).collect()
    assert sum(r.b for r in batches) == 200 * 19 and max(r.a for r in batches) <= 4 * 600
