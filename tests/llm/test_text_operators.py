"""The text operators on small tables with nulls, blanks, repeats and clashing columns. All texts are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import time
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkrecs.llm import decontamination, embedding_dedup, language_id, language_model, packing, passages, quality, warc
from sparkrecs.llm.html_text import extract_main_text, main_text

DOCS = "doc_id long, text string, n long, removed string, score string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, 7, "x", "y") for i, t in rows], DOCS)


def made_up(seed, n=60, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_packing_matches_the_tokenizer_and_fills_sequences(spark):
    texts = [made_up(i, 40 + 90 * (i % 9)) for i in range(40)] + ["", None, "a<|endoftext|>b \n\n c", "é" * 3000]
    rows = packing.pack_documents(docs(spark, enumerate(texts))).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert (own.length.iloc[1:] == 1024).all()
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= 1024
    assert rows.sequence_id.nunique() <= 1.05 * packing.sequences_needed(rows.length.to_numpy()) + 1
    assert packing.pack_documents(docs(spark, [])).count() == 0


def test_repeated_passage_is_cut_where_it_stands_later(spark):
    passage = "Here " + made_up(1) + "."
    texts = {1: None, 2: "", 3: made_up(2) + " " + passage + " And more.", 4: made_up(3) + "\n" + passage, 5: made_up(4), 6: passage}
    out = {r.doc_id: r for r in passages.remove_repeats(docs(spark, texts.items())).collect()}
    assert {i: out[i].text for i in (1, 2, 3, 5)} == {i: texts[i] for i in (1, 2, 3, 5)}
    assert out[4].text == made_up(3) + "\n" and out[6].text == "" and out[4].n == 7
    assert [texts[4][r.start : r.end] for r in out[4].removed] == [passage]


def test_repeated_lines_and_passages_between_edits_are_cut(spark):
    words = made_up(5, 300).split()
    edited = [f"edit{i}" if i % 60 == 30 else w for i, w in enumerate(words)]
    texts = {1: made_up(6) + "\nShare this page\n" + made_up(7), 2: " ".join(words), 3: made_up(8) + "\nShare this page\n" + made_up(9),
             4: " ".join(edited), 5: "ha " * 500, 6: made_up(10) + " Share this page " + made_up(11)}
    out = {r.doc_id: r for r in passages.remove_repeats(docs(spark, texts.items())).collect()}
    assert {i: out[i].text for i in (1, 2, 6)} == {i: texts[i] for i in (1, 2, 6)}
    assert out[3].text == made_up(8) + "\n" + made_up(9) and out[5].text == "ha " * 30
    cuts = [texts[4][r.start : r.end].split() for r in out[4].removed]
    assert len(cuts) == 5 and all(len(c) >= 30 and not any(w.startswith("edit") for w in c) for c in cuts)


def test_archives_are_read_back_and_damage_is_skipped(spark):
    html = ["<p>é</p>" * 50, "short", None, "<p>é</p>" * 50, "short", "WARC/1.1\r\n" * 20]
    pages = spark.createDataFrame([(9 - i, None if i == 1 else "http://x/a b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = warc.new_folder(spark, "test-archives")
    warc.write_archives(pages, path)
    records = warc.read_archives(spark, path)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(records).collect()}
    assert got == {9: (450, "revisit", 6), 8: (5, "response", None), 7: (0, "response", None), 6: (450, "response", None),
                   5: (5, "response", None), 4: (200, "response", None)}
    record = lambda body: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    # Damage made up for the test: junk, a wrong length and a broken gzip member between good records.
    wrong, broken = record(b"abc").replace(b": 3", b": 9"), gzip.compress(record(b"lost"))[:-9]
    data = record(b"one") + b"junk" + record(b"two") + wrong + gzip.compress(record(b"three")) + broken + record(b"four")
    found = list(warc.salvage(data))
    assert [f[4] for f in found if f[2] is None] == [b"one", b"two", b"three", b"four"]
    assert [f[1] for f in found if f[2]] == [4, len(wrong), len(broken)] and sum(f[1] for f in found) == len(data)


def test_all_records_of_a_gzip_member_are_read():
    record = lambda body, head=b"": b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (head, len(body), body)
    digest = b"WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"two").digest()) + b"\r\n"
    # Damage made up for the test: blocks that don't match their base-32 digest.
    whole = gzip.compress(record(b"bad", digest) + record(b"one") + record(b"two", digest) + record(b"owt", digest) + record(b"three"))
    data = whole + record(b"four")
    found = list(warc.salvage(data))
    assert [f[4] or f[2] for f in found] == ["wrong digest", b"one", b"two", "wrong digest", b"three", b"four"]
    assert [f[0] for f in found] == [0] * 5 + [len(whole)] and sum(f[1] for f in found) == len(data)
    assert [f[2] for f in warc.salvage(gzip.compress(b"text"))] == ["gzip member holds no record"]


def test_leaked_items(spark):
    items = spark.createDataFrame([(i, made_up(50 + i, 30)) for i in range(40)] + [(90, None), (91, " ")], "item_id long, text string")
    texts = [(1, made_up(1, 500) + " " + made_up(57, 30) + " " + made_up(2, 300)), (2, made_up(3, 900)), (3, None), (4, made_up(60, 30)), (5, made_up(60, 12))]
    got = decontamination.leaked_items(docs(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 7), (4, 10)]


def test_leak_scores_do_not_depend_on_the_parts_of_the_index(spark, monkeypatch):
    items = spark.createDataFrame([(i, made_up(50 + i, 20 + i, "abc")) for i in range(40)], "item_id long, text string")
    texts = [(i, made_up(i, 200) + " " + made_up(50 + i, 18 + i, "abc") + " " + made_up(90 + i, 200)) for i in range(10)]
    results = []
    for size in (5_000, 7):
        monkeypatch.setattr(decontamination, "SHARD_ITEMS", size)
        results.append({(r.doc_id, r.item_id): r.score for r in decontamination.leaked_items(docs(spark, texts), items).collect()})
    assert len(results[0]) == 10 and results[1] == pytest.approx(results[0])


def test_index_search_equals_scoring_every_item():
    index = decontamination.ItemIndex(list(range(300)), [made_up(i, 25, "abc") for i in range(300)])
    for seed in range(40):
        query = sorted(random.Random(seed).sample(range(len(index.terms)), 60))
        scores = Counter()
        for t in query:
            scores.update(dict(zip(*index.postings[t])))
        for threshold in (0.15, 0.3):
            want = {i for i, s in scores.items() if s >= threshold + 1e-9}
            assert want <= {i for i, _ in index.search(query, threshold)} <= {i for i, s in scores.items() if s >= threshold - 1e-9}


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 25)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + rng.normal(size=16) * 0.3).tolist()) for i in range(90)]
    rows += [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, rows[5][1]), (105, [1.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 100 or i == 104}
    near = {i: {j for j in good if j != i and good[i] @ good[j] >= 0.9} for i in good}
    for i, _ in rows:
        reach, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - reach
            reach |= new
            todo += new
        assert got[i] == (len(near.get(i, ())), min(reach))


def test_likelihoods_follow_the_counts(spark):
    texts = [(1, "a b A"), (2, None), (3, "b c"), (4, "unseen a")]
    got = {r.doc_id: r for r in language_model.score_texts(docs(spark, texts), docs(spark, texts[:3])).collect()}
    counts = Counter(["a", "b", "a", "b", "c", None, None, None])
    for i, text in texts:
        tokens = [*re.findall(r"\S+", (text or "").lower()), None]
        assert got[i].n_tokens == len(tokens) and got[i].n_known == sum(counts[t] > 0 for t in tokens) and got[i].train_tokens == 8
        assert got[i].base_score == pytest.approx(sum(log10((counts[t] + 1) / (8 + 4 + 1)) for t in tokens)) and got[i].score < 0


def test_likelihoods_of_all_next_words_add_up_to_one(spark):
    names = [f"{'abcdefgh'[i % 8]}{i}" for i in range(8000)]  # more words than have vectors of their own
    train = docs(spark, [(i, " the ".join(names[i::50])) for i in range(50)])
    texts = [f"the {w}" for w in [*names, "the"]]
    score = {r.doc_id: r.score for r in language_model.score_texts(docs(spark, enumerate(texts)), train).collect()}
    counts = language_model.count_words(train).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = language_model.VECTORS - language_model.SHARED
    frequent = np.sort(counts.word.to_numpy(np.int64)[:own].view(np.uint64))
    model = language_model.fit_vectors(language_model.count_pairs(train, frequent))
    contexts, vectors, starts, _ = language_model.word_pairs(pa.array(texts, pa.large_string()), frequent)
    logs = model.log_chances(contexts, vectors)  # gives the first word and the end, whose share of the score is taken off
    after = sum(10 ** (score[i] - logs[s] - logs[s + 2]) for i, s in enumerate(starts[:-1]))
    every = 10 ** model.log_chances(np.full(language_model.VECTORS, contexts[1]), np.arange(language_model.VECTORS))
    room = np.ones(language_model.SHARED)  # one unknown word in each group, next to the rare ones
    rare = counts[own:]
    np.add.at(room, rare.bucket.to_numpy(), rare.n.to_numpy() + 1)
    assert len(rare) > 800 and after + every[0] + (every[1 : len(room)] / room[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_groups_of_rare_words_do_not_depend_on_the_next_text():
    alone = language_model.word_buckets(pa.array(["a", "be"], pa.large_string()))
    assert (language_model.word_buckets(pa.array(["x a", "be", "c"], pa.large_string()))[1:3] == alone).all()


def test_likelihoods_use_the_words_before(spark):
    def texts(numbers):  # two made-up languages with words of their own
        return docs(spark, [(i, " ".join(f"{'xy'[i % 2]}{random.Random(i * 999 + k).randint(1, 40)}" for k in range(60))) for i in numbers])

    rows = language_model.score_texts(texts(range(900, 920)), texts(range(300))).collect()
    assert sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows) > 0.2  # at most log10(2) = 0.30


def test_classifiers_learn_and_handle_odd_texts(spark):
    rows = [(i, made_up(i, 40, "abcd" if i % 2 else "wxyz"), "one" if i % 2 else "two") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None, None), (2, "", "one"), (3, "12 !!", "one"), (4, made_up(900, 30, "abcd"), None), (5, made_up(901, 30, "wxyz"), None)], table.schema)
    found = {r.doc_id: r.lang_pred for r in language_id.identify(odd, language_id.train(table)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "one", 5: "two"}
    model = quality.train(table, table.selectExpr("doc_id", "cast(lang = 'one' as int) label"))
    scores = {r.doc_id: r.score for r in quality.score_quality(odd, model).collect()}
    assert scores[4] > 0.5 > scores[5] and all(0 <= s <= 1 for s in scores.values())


def test_main_text(spark):
    page = ("<title>T</title><nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use cookies, a lot.</div>"
            "<article><h1>Head &amp; line</h1><p>One,  two,\n three <b>bold</b>.<p>Next <a href='>'>link</a>.<script>x='</p>'</script></article>"
            "<div id=comments><p>A reader, with commas, writes at length here.</p></div><footer>End</footer>")
    assert main_text(page) == "Head & line\nOne, two, three bold.\nNext link."
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", "plain", "x"), (None, "u", "<p>a<p>b", "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.text, r.n_chars) for r in got) == [("", 0), ("", 0), ("a\nb", 3), ("plain", 5)]


ARTICLE = "<h1>Title</h1><p>One, two, three and four words.</p><p>More of the article, at length, follows here.</p>"


@pytest.mark.parametrize("wrapper", [
    '<div class="page with-sidebar">', '<div class="post has-comments">', '<div class="no-ads layout">', '<div class="menu-closed">',
    '<form action="/x">', '<div id="sidebar"><div class="popup">',
])
def test_wrappers_of_the_article_are_kept_whatever_their_names(wrapper):
    comments = "<div id=comments><p>A reader, made up, says this at great length, and more.</p></div>" * 5
    page = f"<nav><a href=/>Home</a></nav>{wrapper}{ARTICLE}</div></form></div>{comments}<footer>End</footer>"
    assert main_text(page) == "Title\nOne, two, three and four words.\nMore of the article, at length, follows here."


@pytest.mark.parametrize("broken", [
    "<div>", '<a x="', "<", "<p>a<b '>", "</div>", "<div><p>x</span>", "<!--", "<a x='\">", "<script>", "<li>a,", "<div class=ad>a",
])
def test_time_grows_with_the_page_however_broken(broken):
    def seconds(size):
        start = time.process_time()
        main_text(broken * (size // len(broken)))
        return time.process_time() - start

    assert seconds(800_000) < 12 * seconds(200_000) + 0.3
