"""Bounded samples of labelled rows for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, size: int, even: bool = False) -> DataFrame:
    """About ``size`` rows of (doc_id, label), chosen by a hash of doc_id.

    With ``even``, each label gets an equal share, and rare ones are kept whole;
    otherwise labels keep their proportions. Only counts per label reach the driver.
    """
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    total = sum(counts.values()) or 1
    share = {k: size / len(counts) / n if even else size / total for k, n in counts.items()}
    rule = F.lit(False)
    place = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    for label, part in share.items():
        rule = rule | ((F.col("label") == F.lit(label)) & (place < F.lit(part)))
    return rows.where(rule)
