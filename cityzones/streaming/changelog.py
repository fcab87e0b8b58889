"""A changelog sink: per-batch folders of updated rows, compacted into periodic snapshots.

Each micro-batch's rows go to ``<root>/<name>/batch_id=<id>`` in overwrite mode, so a batch
replayed after a restart replaces its own output. Every ``compact_every`` batches the latest row
per key is written to ``<root>/<name>-snapshots/batch_id=<id>``. The current result is the
newest complete snapshot plus the batches after it, so reading it costs the size of the result
and of the recent batches, not of the whole history.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest(changes: DataFrame, keys: Iterable[str]) -> DataFrame:
    """The row of the highest batch id for every key, by a max over (batch_id, row)."""
    keys = list(keys)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    best = changes.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class Changelog:
    """Updated rows of a streaming result keyed by ``keys``, with the value ``schema``."""

    def __init__(self, root: str, name: str, keys: Iterable[str], schema: str | T.StructType,
                 compact_every: int = 50):
        self.root = root.rstrip("/")
        self.name = name
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    @property
    def changes_path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/{self.name}-snapshots"

    def _struct(self, spark: SparkSession) -> T.StructType:
        base = self.schema if isinstance(self.schema, T.StructType) else \
            spark.createDataFrame([], self.schema).schema
        return T.StructType(list(base.fields) + [T.StructField("batch_id", T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows, then compact when the batch closes a period."""
        df.write.mode("overwrite").parquet(f"{self.changes_path}/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(df.sparkSession, batch_id)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        self.write(df, batch_id)

    def last_snapshot(self, spark: SparkSession, upto: int | None = None) -> int | None:
        """Batch id of the newest complete snapshot (one with a success marker), if any."""
        fs, path = _fs(spark, self.snapshots_path)
        if not fs.exists(path):
            return None
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("batch_id=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                bid = int(name.split("=", 1)[1])
                if upto is None or bid <= upto:
                    found.append(bid)
        return max(found) if found else None

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The latest row per key up to batch ``upto`` (all batches by default), from the newest
        snapshot before it and the batches after that snapshot."""
        struct = self._struct(spark)
        snap = self.last_snapshot(spark, None if upto is None else upto - 1)
        fs, path = _fs(spark, self.changes_path)
        if fs.exists(path):
            changes = spark.read.schema(struct).parquet(self.changes_path)
        else:
            changes = spark.createDataFrame([], struct)
        if upto is not None:
            changes = changes.where(F.col("batch_id") <= upto)
        if snap is not None:
            base = spark.read.schema(struct).parquet(self.snapshots_path) \
                .where(F.col("batch_id") == snap)
            changes = base.unionByName(changes.where(F.col("batch_id") > snap))
        return latest(changes, self.keys)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the latest rows up to ``batch_id`` as a snapshot; it is built from older
        snapshots only, so a replayed compaction never reads what it overwrites."""
        self.current(spark, upto=batch_id).write.mode("overwrite") \
            .parquet(f"{self.snapshots_path}/batch_id={batch_id}")
