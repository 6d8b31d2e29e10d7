"""The operators applied to a folder of tables: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecs.llm import (
    collocations, decontamination, embedding_dedup, exact_dedup, html_text, jaccard, language_id, language_model, packing, passages, quality,
    warc,
)
from sparkrecs.sources.tables import table_path

#: What ``exact_copies`` returns, as plain SQL over the documents.
EXACT_COPIES_SQL = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars, regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER same AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
    doc_id = first_value(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM bodies
WINDOW same AS (PARTITION BY body ORDER BY chars DESC, doc_id)
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few training sequences of 1024 tokens as possible."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, with copies as revisits, and read back."""
    path = warc.new_folder(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.archived_pages(warc.read_archives(spark, path, payloads=False))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by at least 80%."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that stand in an earlier document."""
    return passages.remove_repeats(_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    return decontamination.leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among embeddings with a cosine of at least 0.9."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels of two thirds of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~_held_out(3, 1))
    model = quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned from three quarters of those with a known one."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~_held_out(4, 2)))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents by models of six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    scored = language_model.score_texts(docs, docs.where(~_held_out(7, 2)))
    return scored.withColumn("held_out", _held_out(7, 2))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.mark_copies(_table(spark, data_dir, "documents"))


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
