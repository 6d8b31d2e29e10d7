"""Similarity join of whole texts by the Jaccard index of their word shingles.

Two texts link when their sets of five-word shingles overlap by at least 80%
of their union. Every link between different texts counts; the result is one
row per document with the smallest document it is linked to through any chain.

1. Equal sets collapse to one representative.
2. Shingles get one global order, rare ones first (by a table of hashed counts
   over all texts). Two sets that link must share one of the first fifth of
   their shingles in any such order, so only those are shuffled.
3. Documents that share one form groups, if their sizes and the bits of their
   signatures allow a link.
4. Each group is cut into tiles by size. In a tile, a pair is compared only if
   the sizes allow a link, if it is not connected yet, and if the bit counts of
   the hashed signatures, which bound the overlap from above, allow one; then
   the sorted arrays are intersected exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.llm.components import checked_side, connected_components
from sparkrecs.llm.tallies import count_table
from sparkrecs.llm.words import mix, shingle_sets, text_blocks
from sparkrecs.session import materialize

PERCENT = 80
WORDS = 5
ORDER_BITS = 20
LEAST_BITS = 1024
SHORT_RUN = 8
TILE_SHINGLES = 2_000_000
TILE_BYTES = 8_000_000
BATCH_ROWS = 20_000


def _signature(shingles: np.ndarray, bits: int = 0) -> bytes:
    """One bit for each hash, in ``bits`` bits or else in at least twice as many as there are shingles."""
    bits = bits or max(LEAST_BITS, 1 << int(2 * len(shingles) - 1).bit_length())
    marks = np.zeros(bits, bool)
    marks[(shingles & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def _folded(signatures: list[bytes], width: int) -> np.ndarray:
    """Signatures of one size, a power of two, as those of ``width`` bytes: a row for each."""
    parts = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1, width)
    return np.bitwise_or.reduce(parts, axis=1)


def overlap_bound(a: np.ndarray, b: np.ndarray, n_a, n_b) -> np.ndarray:
    """Most elements that sets of ``n_a`` and ``n_b`` with signature bytes ``a`` and ``b`` can share.

    A bit set only in one signature stands for at least one element that the other set lacks.
    """
    only_a = np.bitwise_count(a & ~b).sum(axis=-1, dtype=np.int64)
    only_b = np.bitwise_count(b & ~a).sum(axis=-1, dtype=np.int64)
    return np.minimum(n_a - only_a, n_b - only_b)


def links(shared, n_a, n_b, percent: int = PERCENT):
    """Whether sets of these sizes with ``shared`` common elements reach the threshold."""
    return 100 * shared >= percent * (n_a + n_b - shared)


def shingle_order(docs: DataFrame, bits: int = ORDER_BITS) -> np.ndarray:
    """Frequency class of each of 2^bits hash buckets, over the shingles of all texts.

    Any such table gives exact links; a good one keeps shingles that many
    documents share out of the join.
    """

    def buckets(texts: pa.Array) -> np.ndarray:
        return (np.concatenate(shingle_sets(texts, WORDS)) >> np.uint64(64 - bits)).astype(np.int64)

    return (2 * np.log2(np.maximum(count_table(docs, 1 << bits, buckets), 1))).astype(np.uint8)


def set_signatures(docs: DataFrame, order: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, bit signature and first shingles in ``order``."""
    shared, shift = docs.sparkSession.sparkContext.broadcast(order), np.uint64(64 - int(np.log2(len(order))))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = shared.value
        for batch in batches:
            for first, end, texts in text_blocks(batch.column("text")):
                sets = shingle_sets(texts, WORDS)
                prefixes = []
                for s in sets:
                    keys = (classes[(s >> shift).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (s >> np.uint64(8))
                    k = len(s) - (percent * len(s) + 99) // 100 + 1 if len(s) else 0
                    prefixes.append(np.partition(keys, k - 1)[:k] if k else keys)
                flat = np.concatenate(prefixes).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([np.bitwise_xor.reduce(s) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum() for s in sets], np.uint64).view(np.int64)),
                        pa.array([_signature(s) for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(np.cumsum([0, *map(len, prefixes)]).astype(np.int32), pa.array(flat)),
                    ],
                    ["doc_id", "n", "set_a", "set_b", "bits", "prefix"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n long, set_a long, set_b long, bits binary, prefix array<long>"
    )


def _run_pairs(percent: int):
    """From rows sorted by shingle: the pairs that sizes allow in short runs, and the members (doc, run) of long ones with their set sizes."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, going_on = [np.zeros(0, np.int64)] * 3, None  # rows of the last run, or its key once it is long
        for batch in batches:
            key, doc, n = (np.concatenate([k, batch.column(c).to_numpy()]) for k, c in zip(kept, ("s", "doc_id", "n")))
            kept = [x[:0] for x in (key, doc, n)]
            edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])) if len(key) else np.zeros(1, np.int64)
            lengths, short = np.diff(edges), []
            long_run = lengths > SHORT_RUN
            if len(lengths):
                long_run[0] |= key[0] == going_on
                going_on = key[-1] if long_run[-1] else None
                if not long_run[-1]:
                    kept = [x[edges[-2] :] for x in (key, doc, n)]
            for at, k in zip(edges[:-2], lengths[:-1]):
                if 1 < k <= SHORT_RUN and not (at == 0 and long_run[0]):
                    short += _short_run(doc[at : at + k].tolist(), n[at : at + k].tolist(), percent)
            yield _pair_batch(short)
            rows = np.repeat(long_run, lengths)
            yield pa.RecordBatch.from_arrays([pa.array(doc[rows]), pa.array(key[rows]), pa.array(n[rows])], ["a", "b", "n"])
        if len(kept[0]) > 1:
            yield _pair_batch(_short_run(kept[1].tolist(), kept[2].tolist(), percent))

    return pairs


def _short_run(members: list[int], sizes: list[int], percent: int) -> list[tuple[int, int]]:
    return [
        (max(members[i], members[j]), min(members[i], members[j]))
        for i in range(len(members))
        for j in range(i)
        if 100 * min(sizes[i], sizes[j]) >= percent * max(sizes[i], sizes[j]) and members[i] != members[j]
    ]


def _pair_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([0] * len(a), pa.int64())], ["a", "b", "n"])


def _possible(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.array(batch.column(c).to_pylist(), object) for c in ("bits_a", "bits_b"))
            n_a, n_b = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
            sizes, good = np.array([[len(x), len(y)] for x, y in zip(a, b)]).reshape(-1, 2), np.zeros(len(a), bool)
            for size in np.unique(sizes, axis=0):
                rows = np.flatnonzero((sizes == size).all(1))
                own, other = (_folded(x[rows].tolist(), size.min()) for x in (a, b))
                good[rows] = links(overlap_bound(own, other, n_a[rows], n_b[rows]), n_a[rows], n_b[rows], percent)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    return keep


def _connect(ids: np.ndarray, n: np.ndarray, bits: np.ndarray, percent: int, sets: list[np.ndarray] | None = None) -> pd.DataFrame:
    """Connect documents, sorted by set size, that may link, or that do link where ``sets`` are given.

    Rows already connected aren't compared again, so a large group of copies takes few comparisons.
    """
    root = np.arange(len(ids))
    for i in range(len(ids) - 1):
        end = int(np.searchsorted(n, 100 * n[i] // percent, side="right"))
        others = np.arange(i + 1, end)[root[i + 1 : end] != root[i]]
        if len(others):
            others = others[links(overlap_bound(bits[i], bits[others], n[i], n[others]), n[i], n[others], percent)]
        for some in np.split(others, range(256, len(others), 256)) if sets else [others]:
            some = some[root[some] != root[i]]
            if sets and len(some):
                flat = np.concatenate([sets[j] for j in some])
                at = np.minimum(np.searchsorted(sets[i], flat), len(sets[i]) - 1)
                shared = np.add.reduceat((sets[i][at] == flat).astype(np.int64), np.cumsum([0, *n[some][:-1]]))
                some = some[links(shared, n[i], n[some], percent)]
            if len(some):
                root[np.isin(root, root[some])] = root[i]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, root, ids)
    return pd.DataFrame({"a": ids, "b": smallest[root]})[ids != smallest[root]]


def _each(keys: list[str], percent: int):
    """Connect within every group of equal ``keys`` of a batch of whole groups."""

    def connect(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values([*keys, "n", "doc_id"])
        values = batch[keys].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(1), [True]]))
        ids, n = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in batch["shingles"]] if "shingles" in batch else None
        found = []
        for a, b in zip(edges[:-1], edges[1:]):
            if sets:
                width = max(LEAST_BITS, 1 << int(2 * n[(a + b) // 2]).bit_length())
                marks = [_folded([_signature(x, width)], width // 8) for x in sets[a:b]]
            else:
                width = min(map(len, batch["bits"].iloc[a:b]))
                marks = [_folded([x], width) for x in batch["bits"].iloc[a:b]]
            found.append(_connect(ids[a:b], n[a:b], np.concatenate(marks).view(np.uint64), percent, sets and sets[a:b]))
        return pd.concat(found)

    return connect


def _tiles(members: DataFrame) -> DataFrame:
    """Send each row of a group cut into ``blocks`` to the tiles (low, high) where its block meets the others."""
    return (
        members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or block != other")
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )


def candidate_groups(signatures: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups of documents that hold every possible link: (node, component).

    A long run is compared in bands of size: each document meets those of its own band and the next.
    A band whose signatures exceed ``TILE_BYTES`` is cut into blocks that meet in pairs, so no task holds it whole.
    """
    rows = signatures.select(F.explode("prefix").alias("s"), "doc_id", "n")
    runs = materialize(
        rows.repartition("s").sortWithinPartitions("s").mapInArrow(_run_pairs(percent), "a long, b long, n long")
    )
    sides = [signatures.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab"]
    short = runs.where("n = 0").select("a", "b").distinct().join(sides[0], "a").join(sides[1], "b")
    band = F.floor(F.log("n") / float(np.log(100 / percent))).cast("int")
    long_runs = runs.where("n > 0").select(F.col("a").alias("doc_id"), F.col("b").alias("run"), "n", F.explode(F.array(band, band + 1)).alias("band"))
    size = F.sum(F.greatest(F.lit(LEAST_BITS / 8), F.col("n") / 2))
    crowds = materialize(
        long_runs.groupBy("run", "band").agg(F.ceil(size / TILE_BYTES).cast("int").alias("blocks"), F.count(F.lit(1)).alias("rows")).where("blocks > 1")
    )
    placed = long_runs.join(checked_side(crowds.drop("rows")), ["run", "band"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    tiles = _tiles(placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).join(signatures.select("doc_id", "bits"), "doc_id"))
    rows = 2 * runs.where("n > 0").count() + (crowds.agg(F.sum(F.col("rows") * F.col("blocks"))).first()[0] or 0)
    batch = F.pmod(F.xxhash64("run", "band", "low", "high"), F.lit(1 + rows // (2 * BATCH_ROWS)))
    found = tiles.groupBy(batch).applyInPandas(_each(["run", "band", "low", "high"], percent), "a long, b long")
    return connected_components(short.mapInArrow(_possible(percent), "a long, b long").union(found))


def linked_groups(docs: DataFrame, groups: DataFrame, sizes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Compare the documents of each candidate group exactly: (node, component) of the links found."""
    members = groups.join(sizes.select(F.col("doc_id").alias("node"), "n"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("blocks"))
    members = materialize(
        members.join(blocks, "component")
        .select(F.col("node").alias("doc_id"), "n", "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_blocks(batch.column("text")):
                found = shingle_sets(texts, WORDS)
                columns = [batch.column(c).slice(first, end - first) for c in ("doc_id", "component", "blocks", "block")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                    ["doc_id", "component", "blocks", "block", "n", "shingles"],
                )

    schema = "doc_id long, component long, blocks int, block int, n long, shingles binary"
    tiles = _tiles(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(checked_side(members.drop("n")), "doc_id")
        .select("doc_id", "text", "component", "blocks", "block").mapInArrow(sets, schema)
    )
    # Whole groups share a batch; of a group cut into blocks, every tile is a batch alone.
    whole = F.pmod(F.xxhash64("component"), F.lit(1 + (members.where("blocks = 1").agg(F.sum("n")).first()[0] or 0) // TILE_SHINGLES))
    batch = F.when(F.col("blocks") > 1, F.col("component")).otherwise(whole)
    found = tiles.groupBy(batch, "low", "high").applyInPandas(_each(["component", "low", "high"], percent), "a long, b long")
    return connected_components(found)


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose texts link: (doc_id, n_shingles, component_id), one row per input row.

    ``docs`` needs doc_id (a whole number) and text; other columns are ignored.
    component_id is the smallest doc_id in reach, the document's own if nothing
    links. A null or blank text has no shingles and links with nothing. Rows
    that share a doc_id count as one document. A row without doc_id has no
    component_id and links nothing. An empty table gives an empty result.
    """
    signed = materialize(set_signatures(docs, shingle_order(docs), percent))
    same = ["n", "set_a", "set_b"]
    equal = signed.where("n > 0").groupBy(same).agg(F.min("doc_id").alias("same_as"))
    members = materialize(signed.select("doc_id", *same).join(equal, same, "left").select("doc_id", "n", "same_as"))
    kept = members.where("doc_id = same_as").select("doc_id").distinct()
    distinct = signed.join(checked_side(kept), "doc_id", "left_semi").where("n > 0")
    groups = candidate_groups(distinct, percent)
    linked = linked_groups(docs, groups, distinct.select("doc_id", "n").distinct(), percent)
    return (
        members.join(linked.withColumnRenamed("node", "same_as"), "same_as", "left")
        .select("doc_id", F.col("n").alias("n_shingles"),
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "same_as", "doc_id")).alias("component_id"))
    )
