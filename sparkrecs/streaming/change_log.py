"""A keyed table kept as a log of changes, merged on reading and compacted now and then.

A micro-batch writes only the rows it changes, to a folder of its own, and reads
nothing. A reader takes the newest compacted state and the changes after it, and
keeps the latest row of each key. Every few batches both are written out as a new
state. A folder counts once Spark has marked it complete, so readers never see
half a batch or half a compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 16


class ChangeLog:
    """The table at ``path`` with one current row per combination of ``keys``.

    Folders that a compaction replaces stay until the next one, for readers that
    have just begun, and then go if this object wrote them; those of earlier runs
    are left alone. Batch numbers must grow, as those of one stream checkpoint do:
    a stream that starts over needs a new path.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], compact_every: int = COMPACT_EVERY):
        self.spark, self.path, self.keys, self.compact_every = spark, path.rstrip("/"), keys, compact_every
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def _folder(self, name: str = ""):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def live(self) -> list[tuple[str, int]]:
        """The complete folders that make up the table now: (name, batch), the state first."""
        path, files = self._folder()
        if not files.exists(path):
            return []
        names = [s.getPath().getName() for s in files.listStatus(path)]
        done = []
        for name in names:
            kind, _, batch = name.partition("-")
            mark, _ = self._folder(f"{name}/_SUCCESS")
            if kind in ("state", "changes") and files.exists(mark):
                done.append((name, kind, int(batch)))
        last = max((batch for _, kind, batch in done if kind == "state"), default=-1)
        chosen = [(name, batch) for name, kind, batch in done if (kind == "state" and batch == last) or (kind == "changes" and batch > last)]
        return sorted(chosen, key=lambda f: (f[0].startswith("changes"), f[1]))

    def read(self) -> DataFrame | None:
        """The latest row of every key, or None if nothing was written yet."""
        parts = [self.spark.read.parquet(f"{self.path}/{name}").withColumn("_batch", F.lit(batch)) for name, batch in self.live()]
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        values = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values if c != "_batch"])

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch, at most one per key; the same batch again changes nothing."""
        self._write(batch, f"changes-{batch_id}")
        if len(self.live()) > self.compact_every:
            merged = {name for name, _ in self.live()}
            self._write(self.read(), f"state-{batch_id}")
            for name in self._replaced:
                path, files = self._folder(name)
                files.delete(path, True)
            self._written -= self._replaced
            self._replaced = merged & self._written

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}")
        self._written.add(name)
