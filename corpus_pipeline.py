"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecs.llm import decontamination, jaccard, language_id, packing, passages, warc
from sparkrecs.llm.components import checked_side
from sparkrecs.session import materialize
from sparkrecs.sources.tables import table_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(checked_side(materialize(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def _apart(docs: DataFrame) -> DataFrame:
    """The documents as doc_id, text and a struct of the other columns, whose names can't clash with new ones."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(None).cast("int").alias("_")).alias("others"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(c if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised, with the texts' own languages as teacher.

    Documents without text or letters go, as do those in a language that ``lang``
    never names. Rows without lang or doc_id stay if their text is recognised.
    """
    model = language_id.train(docs)
    return _together(language_id.identify(_apart(docs), model).where("not rejected"), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies.

    Documents without words or without doc_id have no copies and stay; rows that repeat a doc_id stay or go together.
    """
    return _without(docs, jaccard.similar_documents(docs).where("doc_id != component_id"))


def first_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those left without a word go.

    A column n_chars, if there is one, gets the length of a text that was cut. Unchanged
    documents stay as they are, null and empty texts too, and so do rows without doc_id.
    """
    shorter = passages.remove_repeats(_apart(docs)).where("size(removed) = 0 or text rlike '[^ \\\\t-\\\\r]'")
    if "n_chars" in docs.columns:
        length = F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("others.n_chars"))
        shorter = shorter.withColumn("others", F.col("others").withField("n_chars", length.cast(docs.schema["n_chars"].dataType)))
    return _together(shorter, docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without an item of the benchmark; those without text or doc_id stay."""
    return _without(docs, decontamination.leaked_items(docs, spark.read.parquet(table_path(data_dir, "benchmark"))))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of 1024 tokens; a null text is one end token."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("repeated passages", first_passages),
    ("benchmark leaks", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, writing each result to the shared folder."""
    folder = warc.new_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
