"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. Pieces are dealt to
groups of bounded size, and each group packs its own by best-fit decreasing.
Dual feasible functions of the piece lengths give a lower bound on the number
of sequences that a group needs. A group that meets its bound is proven best
and closed; only a sequence less than half full stays open. Groups with a gap
exchange the documents of all sequences that have room left and pack again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.llm.words import text_blocks
from sparkrecs.session import materialize

LENGTH = 1024
GROUP_PIECES = 10_000
ROUNDS = 4
#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(ranks_path: str) -> tiktoken.Encoding:
    """Tokenizer from a file of base64 byte strings and ranks; the end-of-text mark has the next id."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH, end_id: int = 2) -> DataFrame:
    """Tokenise texts and cut them: (doc_id, piece, start, length, ids_crc32).

    A document is its token ids and ``end_id``. Longer ones are cut into pieces
    of ``length``, of which only the first may be shorter. The vocabulary file
    must lie at the same path on every machine.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_bpe(ranks)
        for batch in batches:
            for first, end, texts in text_blocks(batch.column("text")):
                rows = []
                for doc, text in zip(batch.column("doc_id").slice(first, end - first).to_pylist(), texts.to_pylist()):
                    ids = np.append(tokenizer.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
                    at, stop = 0, len(ids) % length or length
                    for piece in range(-(-len(ids) // length)):
                        rows.append((doc, piece, at, stop - at, crc32(ids[at:stop].tobytes())))
                        at, stop = stop, stop + length
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sequences_needed(lengths: np.ndarray, capacity: int = LENGTH) -> int:
    """Lower bound on the sequences that hold pieces of these lengths, by dual feasible functions.

    Each function maps lengths so that whatever fits in one sequence still sums
    to at most one; the sum over all pieces therefore bounds their number.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int((count * size).sum()) // capacity)
    above = count[::-1].cumsum()[::-1]  # pieces of at least this length
    weight = (count * size).cumsum()
    for small in range(1, capacity // 2 + 1):  # long pieces count as whole, those below `small` as nothing
        long = int(above[capacity - small + 1])
        middle = int(weight[capacity - small] - weight[small - 1])
        best = max(best, long - (-middle // capacity))
    for k in range(1, 33):  # round lengths to multiples of 1/k
        scaled = (k + 1) * size
        mapped = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int((count * mapped).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack by best-fit decreasing: sequence and offset of each piece, and the room left in each sequence."""
    which, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, room = 0, []  # bit r of rooms: some sequence has r places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = rooms >> n
        if fits:
            free = n + (fits & -fits).bit_length() - 1
            s = with_room[free].pop()
            if not with_room[free]:
                rooms ^= 1 << free
        else:
            free, s = capacity, len(room)
            room.append(capacity)
        which[i], offset[i], room[s] = s, capacity - free, free - n
        if free > n:
            with_room[free - n].append(s)
            rooms |= 1 << (free - n)
    return which, offset, np.array(room, np.int64)


def _pack_group(capacity: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        which, offset, room = best_fit(lengths, capacity)
        before = group["sequence_id"]
        if before.notna().all() and before.nunique() <= len(room):  # a repacking that saves nothing is dropped
            old, which = np.unique(before.to_numpy(), return_inverse=True)
            offset, room = group["offset"].to_numpy(), capacity - np.bincount(which, lengths).astype(np.int64)
            ids = old
        else:
            ids = (int(group["group"].iloc[0]) << 24) + np.arange(len(room))
        gap = len(room) > sequences_needed(lengths, capacity)
        open_ = room > (0 if gap else capacity // 2)
        return group.drop(columns="group").assign(sequence_id=ids[which], offset=offset, open=open_[which])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = LENGTH, rounds: int = ROUNDS) -> DataFrame:
    """Place every piece in a sequence: adds sequence_id and offset, gapless from 0 in each sequence."""
    place = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    left = materialize(pieces).selectExpr("*", "cast(null as long) sequence_id", "cast(null as long) offset")
    done: list[DataFrame] = []
    by = F.xxhash64("doc_id", "piece", "start", "length", "ids_crc32")
    for turn in range(rounds):
        rows = left.count()
        if not rows:
            break
        groups = -(-rows // GROUP_PIECES)
        grouped = left.withColumn("group", F.pmod(by, F.lit(groups)) + F.lit(turn << 32))
        packed = materialize(grouped.groupBy("group").applyInPandas(_pack_group(capacity), f"{place}, open boolean"))
        last = turn == rounds - 1 or groups == 1
        done.append((packed if last else packed.where("not open")).drop("open"))
        if last:
            break
        left, by = packed.where("open").drop("open"), F.xxhash64("sequence_id")
    result = done[0] if done else left
    for more in done[1:]:
        result = result.union(more)
    return result


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most 1024 tokens, one row per piece.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty
    text is a document of the end token alone. Rows with a null or repeated
    doc_id are packed like any other. An empty table gives no rows.
    """
    return pack_pieces(token_pieces(docs, tokenizer_dir))
