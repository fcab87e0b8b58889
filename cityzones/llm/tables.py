"""Reading the text tables, and storing intermediate tables where every executor can read them."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the text of every row, a null text as an empty one."""
    return docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage so that a lost executor costs only its running tasks. The table read
    back also joins through a fresh shuffle, whose large partitions Spark can split."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession):
    """Queries that run inside leave no shuffle files behind; their results must be whole by then."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


class Workspace:
    """Intermediate tables of one run, each removed as soon as a later one has taken its place."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def store(self, name: str, *parts: DataFrame) -> DataFrame:
        """Write ``parts`` one after the other into one table and read it back.

        The shuffle files of each go before the next one starts, and an earlier table ``name`` at the end."""
        path = scratch_path(self.spark, name)
        with brief_shuffles(self.spark):
            for part in parts:
                part.write.mode("append").parquet(path)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(parts[0].schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove the tables of these names that this run has written."""
        for path in filter(None, (self.paths.pop(name, None) for name in names)):
            place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
