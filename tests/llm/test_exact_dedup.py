"""Groups of equal texts against a plain count in memory. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from sparkrecs.llm.exact_dedup import mark_copies

SCHEMA = "doc_id long, text string, digest string, row int, copies array<int>"


def expected(rows):
    groups = defaultdict(list)
    for i, (doc, text) in enumerate(rows):
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc is None, doc or 0, i))
    out = []
    for text, members in groups.items():
        best = min(members)
        for m in members:
            code = hashlib.sha256(text.encode()).hexdigest()
            out.append((rows[m[3]][0], rows[best[3]][0], len(members), code, m == best))
    return out


def found(df):
    return [(r.doc_id, r.keep_id, r.group_size, r.text_sha256, r.kept) for r in df.collect()]


def made_up(n):
    rng = random.Random(4)
    texts = ["a b", " a\tb", "ab ", "\v\f", "", None, "é" * 40000, "é" * 40000 + "\n", "A b", "x\r\ny", "xy", "　xy"]
    rows = [(i, rng.choice(texts)) for i in range(n)]
    return rows + [(None, "ab"), (None, "only null"), (None, "only null"), (7, "twice"), (7, "twice"), (-3, "ab ")]


def plain(found_rows):
    """Rows that repeat a doc_id and text are alike, so only the number of kept ones counts."""
    return sorted(found_rows, key=repr)


def test_equal_texts_form_groups_with_one_kept_row(spark):
    rows = made_up(300)
    docs = spark.createDataFrame([(*r, "x", 1, [2]) for r in rows], SCHEMA).repartition(9)
    assert plain(found(mark_copies(docs))) == plain(expected(rows))
    assert plain(found(mark_copies(docs, split_above=2))) == plain(expected(rows))
    assert mark_copies(docs.limit(0)).count() == 0


def test_different_texts_with_one_digest_stay_apart(spark):
    rows = made_up(200)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for split_above in (1, 1000):
        out = found(mark_copies(docs, digest=lambda text: b"%d" % (len(text) % 2), split_above=split_above))
        assert plain([(a, b, c, "", e) for a, b, c, _, e in out]) == plain([(a, b, c, "", e) for a, b, c, _, e in expected(rows)])
