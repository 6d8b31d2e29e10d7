"""Collocations against a plain count in memory. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from sparkrecs.llm.collocations import collocations

SCHEMA = "text string, lang string, phrase string, count int, shard string"


def expected(rows, support, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            for k in range(1, 5):
                counts[lang].update(zip(*(w[i:] for i in range(k))))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= support and len(p) > 1}
        inside = {
            p[i:j] for p, b in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * b >= 80 * frequent[p[i:j]]
        }
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top]):
            out.append((lang, rank + 1, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(1)
    words = ["New", "york", "city", "of", "the", "é", "😀", "a" * 3000, "in-a", "x"]
    gaps = [" ", " ", " ", " ", "  ", "\t ", ", ", ".", "\n", "!? "]
    rows = []
    for i in range(600):
        text = "".join(rng.choice(words[: 3 + i % 8]) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "fr", None, ""])))
    rows += [(None, "en"), ("", None), ("  ", "fr"), ("...", "fr"), ("one more language", "de")] + [("hot copy of one text, again", "en")] * 200
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(7)
    found = collocations(table, support=12, top=40)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 12, 40)
    assert collocations(table.limit(0)).count() == 0


def test_counts_beyond_a_byte_and_other_shards(spark):
    rows = [("b a " * 400 + "c", "en"), ("a b c", "en")] * 3
    found = collocations(spark.createDataFrame(rows, "text string, lang string").repartition(3), support=900, shards=2)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 900, 2000)
