"""Session helpers: where jobs keep durable intermediate state and outputs.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is the only
place every executor and the driver can see, so jobs put checkpoints, model
directories and default output folders below it. Nothing here invents a
machine-local folder: if the session names no checkpoint folder, the caller
must pass explicit paths.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, failing if none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder for job state: set spark.checkpoint.dir or pass output paths"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path under the shared checkpoint folder for a job's outputs.

    Outputs are kept apart per input folder, so jobs run over different
    inputs in one session never read or overwrite each other's state.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "sparkrecs", tag, *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where a result feeds several later stages or where recomputation would
    not be deterministic (for example ids assigned by partition position).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
