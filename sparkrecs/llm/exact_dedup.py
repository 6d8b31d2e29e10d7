"""Groups of documents with equal texts, white space aside, of which one is kept.

Copies are combined in three steps. Each task first merges the copies among its
own rows and stores every row with the row that stands for it; only those hold
their text. Rows with equal texts are then merged across tasks, where a text
that very many of them share is split into salted groups, and at last the winners
of the salted groups are merged. Every step compares whole texts, so different
texts with one digest stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecs.llm.components import checked_side
from sparkrecs.llm.warc import new_folder
from sparkrecs.llm.words import text_blocks

LOCAL_BYTES = 32 << 20
LOCAL_ROWS = 200_000
SPLIT_ABOVE = 1000
_SPACE = b" \t\n\v\f\r"
_STORED = "doc_id long, row long, stands_for long, digest binary, chars long, copies long, text binary"


def _sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def _merge_locally(digest: Callable[[bytes], bytes]):
    def flush(rows: list, groups: dict) -> pa.RecordBatch:
        for text, group in groups.items():
            group += [digest(text), text]
        columns = zip(*(
            (doc, row, best[3], code, *((-best[0], copies, text) if best[3] == row else (None, None, None)))
            for doc, row, (best, copies, code, text) in rows
        ))
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 2 + [pa.binary()]
        names = [field.split()[0] for field in _STORED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, held, rows, groups = TaskContext.get().partitionId() << 33, 0, [], {}
        for batch in batches:
            for first, end, texts in text_blocks(batch.column("text")):
                ids = batch.column("doc_id").slice(first, end - first).to_pylist()
                for doc, chars, text in zip(ids, pc.utf8_length(texts).to_pylist(), texts.cast(pa.large_binary()).to_pylist()):
                    text = text.translate(None, _SPACE)
                    order = (-chars, doc is None, doc or 0, row)
                    group = groups.get(text)
                    if group is None:
                        group = groups[text] = [order, 0]
                        held += len(text)
                    group[0] = min(group[0], order)
                    group[1] += 1
                    rows.append((doc, row, group))
                    row += 1
                if held > LOCAL_BYTES or len(rows) > LOCAL_ROWS:
                    yield flush(rows, groups)
                    held, rows, groups = 0, [], {}
        if rows:
            yield flush(rows, groups)

    return merge


def _combine(groups: DataFrame, *salt: str) -> DataFrame:
    return groups.groupBy("digest", "text", *salt).agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies"), F.flatten(F.collect_list("members")).alias("members")
    )


def mark_copies(docs: DataFrame, digest: Callable[[bytes], bytes] = _sha256, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Say which row of each group of equal texts stays: (doc_id, keep_id, group_size, kept, text_sha256), a row per input row.

    ``docs`` needs doc_id (a whole number) and text; other columns are ignored.
    Texts are equal if they are identical without spaces, tabs, line feeds,
    vertical tabs, form feeds and carriage returns; a null text counts as empty,
    and all empty texts are equal. The row with the longest original text stays,
    then the one with the smallest doc_id, nulls last; of rows that repeat a
    doc_id and text, one stays. An empty table gives no rows.

    A text that more than ``split_above`` tasks or blocks of rows share is merged in parts.
    """
    path = new_folder(docs.sparkSession, "copies")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_merge_locally(digest), _STORED).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    local = stored.where("text is not null")
    shared = local.groupBy("digest").count().where(F.col("count") > split_above)
    shared = shared.select("digest", F.ceil(F.col("count") / split_above).alias("parts"))
    groups = local.join(checked_side(shared, 100_000), "digest", "left").select(
        "digest", "text", "copies", F.array("row").alias("members"), "parts",
        F.struct((-F.col("chars")).alias("less"), F.isnull("doc_id").alias("blank"), "doc_id", "row").alias("best"),
    )
    split = groups.where("parts is not null").withColumn("salt", F.pmod(F.xxhash64("members"), "parts"))
    merged = _combine(groups.where("parts is null")).union(_combine(_combine(split, "salt")))
    winners = merged.select(F.explode("members").alias("stands_for"), "best", F.col("copies").alias("group_size"))
    return stored.select("doc_id", "row", "stands_for", "digest").join(winners, "stands_for").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
