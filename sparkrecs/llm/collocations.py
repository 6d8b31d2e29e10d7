"""Collocations: phrases whose parts stand together more often than elsewhere.

Frequent phrases are found in two passes over the texts. The documents are dealt
to a few shards. A phrase that occurs often enough in all has its share of the
required count in at least one shard, so each shard is mined completely at that
lower count. It is mined by many tasks, which exchange short fingerprints of
phrases. The fingerprints of all phrases that are frequent in a shard go into one
bit table of fixed size. The second pass counts every phrase in the table by its
words. The table may let other phrases through, which costs time but changes no
count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.llm.components import checked_side
from sparkrecs.llm.words import mix, text_blocks, text_bytes, word_hashes, word_spans
from sparkrecs.operators.ranking import top_n_per_group
from sparkrecs.session import materialize

LONGEST = 4
SHARDS = 6
TABLE_BITS = 28
_SLICE_BITS = 22
_BUCKET_PHRASES = 1 << 23
_TASK_PHRASES = 1 << 21
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9] = 32
_PLAIN[list(b".,;:!?\n\v\f\r")] = 10


class Block:
    """The words of a few texts: lower case, one space between words, a line feed between pieces."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        data, at = text_bytes(texts)
        data = _PLAIN[data]
        space = data == 32
        keep = np.ones(len(data), bool)
        keep[1:] = ~(space[1:] & space[:-1])
        keep[at[:-1][at[:-1] < len(data)]] = True
        self.data, at = data[keep], np.concatenate([[0], np.cumsum(keep)])[at]
        plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(self.data))
        self.hashes, first = word_hashes(plain)
        self.starts, _ = word_spans(self.data, at)
        outside = np.flatnonzero(np.append((self.data == 10) | (self.data == 32), True))
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        self.ends = np.minimum(outside[np.searchsorted(outside, self.starts)], at[text + 1]) if len(self.starts) else self.starts
        self.piece = np.cumsum(self.data == 10)[self.starts] + text if len(self.starts) else text
        self.text, self.langs = text, langs.fill_null("und").dictionary_encode()
        self.lang = self.langs.indices.to_numpy(zero_copy_only=False)[text]

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: (words, number of each phrase's first word, hash of language and words)."""
        codes = [int.from_bytes(hashlib.blake2b(str(v).encode(), digest_size=8).digest()) for v in self.langs.dictionary.to_pylist()]
        run = np.array(codes, np.uint64)[self.lang]
        for k in range(1, LONGEST + 1):
            n = max(0, len(self.hashes) - k + 1)
            run = run[:n] * _STEP + self.hashes[k - 1 :]
            whole = np.flatnonzero(self.piece[:n] == self.piece[k - 1 :])
            yield k, whole, mix(run[whole])

    def written(self, k: int, first: np.ndarray) -> pa.Array:
        """Text of the phrases of ``k`` words that begin with the words ``first``."""
        starts, lengths = self.starts[first], self.ends[first + k - 1] - self.starts[first]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        letters = self.data[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Block]]:
    for first, end, texts in text_blocks(batch.column("text")):
        yield first, end, Block(texts, batch.column("lang").slice(first, end - first))


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of each phrase, ``bits`` long, followed by 32 more bits of its hash."""
    return hashes >> np.uint64(32 - bits)


def _slots(short: np.ndarray) -> np.ndarray:
    return mix(short + _STEP) & np.uint64((1 << TABLE_BITS) - 1)


def _shard_counts(bits: int, local: int):
    """Count the fingerprints of each shard and bucket within a task."""

    def emit(codes: list[np.ndarray]) -> pa.RecordBatch:
        codes, counts = np.unique(np.concatenate(codes), return_counts=True)
        group, first = np.unique(codes >> np.uint64(32), return_index=True)
        cuts = list(zip(first, [*first[1:], len(codes)]))
        phrases, counts = codes.astype(np.uint32), np.minimum(counts, local).astype(np.uint32 if local > 255 else np.uint8)
        columns = [pa.array(group.astype(np.int64)), *(pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (phrases, counts))]
        return pa.RecordBatch.from_arrays(columns, ["group", "phrases", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, codes = 0, []
        for batch in batches:
            shard = batch.column("shard").to_numpy(zero_copy_only=False).astype(np.uint64)
            for start, end, block in _blocks(batch):
                own = shard[start:end][block.text] << np.uint64(58)
                for _, first, hashes in block.phrases():
                    codes.append(_short(hashes, bits) | own[first])
                    held += len(first)
                if held > _TASK_PHRASES:
                    yield emit(codes)
                    held, codes = 0, []
        if held:
            yield emit(codes)

    return count


def _frequent_slots(local: int):
    """Table slots of the phrases that occur ``local`` times in a shard, from the counts of one bucket."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        phrases = np.frombuffer(b"".join(rows["phrases"]), np.uint32)
        counts = np.frombuffer(b"".join(rows["counts"]), np.uint32 if local > 255 else np.uint8)
        order = np.argsort(phrases)
        phrases, counts = phrases[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], phrases[1:] != phrases[:-1]]))
        frequent = phrases[first][np.add.reduceat(counts, first, dtype=np.int64) >= local].astype(np.uint64)
        bucket = np.uint64(int(rows["group"].iloc[0]) & ((1 << 26) - 1))
        slots = np.unique(_slots(bucket << np.uint64(32) | frequent)).astype(np.uint32)
        part, first = np.unique(slots >> np.uint32(_SLICE_BITS), return_index=True)
        return pd.DataFrame({"part": part.astype(np.int32), "slots": [s.tobytes() for s in np.split(slots, first[1:])][: len(part)]})

    return find


def _to_bits(rows: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(1 << _SLICE_BITS, bool)
    for slots in rows["slots"]:
        bits[np.frombuffer(slots, np.uint32) & np.uint32((1 << _SLICE_BITS) - 1)] = True
    return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})


def frequent_in_a_shard(docs: DataFrame, support: int, bits: int, shards: int = SHARDS) -> np.ndarray:
    """Bit table of all phrases that reach their share of ``support`` in some shard of ``docs`` (text, lang)."""
    local = -(-support // shards)
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int"))
    counts = dealt.mapInArrow(_shard_counts(bits, local), "group long, phrases binary, counts binary")
    slots = counts.groupBy("group").applyInPandas(_frequent_slots(local), "part int, slots binary")
    table = np.zeros((1 << (TABLE_BITS - _SLICE_BITS), 1 << (_SLICE_BITS - 3)), np.uint8)
    for part, row in slots.groupBy("part").applyInPandas(_to_bits, "part int, bits binary").collect():
        table[part] = np.frombuffer(row, np.uint8)
    return table.reshape(-1)


def _rows(phrases: list[tuple[pa.Array, np.ndarray]], langs: list[str]) -> pa.RecordBatch:
    """Count each phrase of each language."""
    texts = pa.chunked_array([text for text, _ in phrases]).combine_chunks().dictionary_encode()
    keys = texts.indices.to_numpy(zero_copy_only=False) * np.int64(len(langs)) + np.concatenate([lang for _, lang in phrases])
    counts = np.bincount(keys)
    found = np.flatnonzero(counts)
    columns = [pa.array(langs, pa.string()).take(pa.array(found % len(langs))), texts.dictionary.take(pa.array(found // len(langs)))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(counts[found])], ["lang", "phrase", "count"])


def _count_written(table: Broadcast, bits: int):
    """Count the phrases of the bit table by their words, and all words of each language (with a null phrase)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, held, phrases = {}, 0, []
        for batch in batches:
            for _, _, block in _blocks(batch):
                names = block.langs.dictionary.to_pylist()
                number = np.array([langs.setdefault(name, len(langs)) for name in names])
                words = pa.array(np.bincount(block.lang, minlength=len(names)))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.nulls(len(names), pa.large_string()), words], ["lang", "phrase", "count"])
                for k, first, hashes in block.phrases():
                    slots = _slots(_short(hashes, bits))
                    known = (table.value[slots >> np.uint64(3)] >> (~slots & np.uint64(7)).astype(np.uint8)) & 1
                    first = first[known.astype(bool)]
                    if len(first):
                        phrases.append((block.written(k, first), number[block.lang[first]]))
                        held += len(first) + phrases[-1][0].nbytes // 16
                if held > _TASK_PHRASES:
                    yield _rows(phrases, list(langs))
                    langs, held, phrases = {}, 0, []
        if phrases:
            yield _rows(phrases, list(langs))

    return count


def phrase_counts(docs: DataFrame, support: int, shards: int = SHARDS) -> DataFrame:
    """Exact counts of all phrases of 1 to 4 words that occur ``support`` times in a language: (lang, phrase, count).

    A row with a null phrase counts all words of the language.
    """
    texts = docs.select("text", F.col("lang").cast("string").alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(26, int(size // 2 // shards // _BUCKET_PHRASES).bit_length())
    table = docs.sparkSession.sparkContext.broadcast(frequent_in_a_shard(texts, support, bits, shards))
    found = texts.mapInArrow(_count_written(table, bits), "lang string, phrase string, count long")
    return found.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(f"count >= {support} or phrase is null")


def collocations(docs: DataFrame, support: int = 30, inside_percent: int = 80, top: int = 2000, shards: int = SHARDS) -> DataFrame:
    """The strongest phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` needs text and lang; other columns are ignored. A null text has no
    words, and a null lang is ``und``. The letters A to Z count as a to z; marks such
    as commas and line breaks end a piece, and words are parted by spaces and tabs. Phrases have 2
    to 4 words of one piece and occur a >= ``support`` times; repeated rows count each time.

    The score is floor(2000000 * a / (l + r)), where l and r count the two parts of
    the phrase at its weakest cut, the first of equals. A phrase is left out if a longer one
    that holds it occurs at least ``inside_percent`` % as often. Each language has
    its first ``top`` phrases by score, count and then text; n counts its words.
    Without frequent phrases there are no rows.
    """
    counts = materialize(phrase_counts(docs, support, shards))
    known = counts.where("phrase is not null")
    phrases = known.select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")
    part = lambda start, length: f"array_join(slice(words, {start}, {length}), ' ')"
    longer = phrases.where("size(words) > 2").select("lang", "a", F.expr(
        f"""explode(array_distinct(flatten(transform(sequence(2, size(words) - 1), n ->
            transform(sequence(1, size(words) - n + 1), i -> {part('i', 'n')}))))) phrase"""))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    number = "cast({} as decimal(20, 0))".format
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * {number('longer')} < {inside_percent} * {number('a')}")
    cuts = kept.select("lang", "phrase", "a", "words", F.expr("explode(sequence(1, size(words) - 1)) k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr(f"{part(1, 'k')} left"), F.expr(f"{part('k + 1', 'size(words) - k')} right"))
    parts = checked_side(known)
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr(f"(2000000 * {number('a')}) div ({number('l')} + {number('r')}) score")
    weakest = cuts.select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut")).groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))
    scored = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = top_n_per_group(scored.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(slices))), ["lang", "slice"], order, top)
    ranked = top_n_per_group(first, ["lang"], order, top, "rank")
    words = counts.where("phrase is null").select("lang", F.col("count").alias("n"))
    return ranked.join(checked_side(words), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
