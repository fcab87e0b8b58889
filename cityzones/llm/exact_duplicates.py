"""Exact duplicates of documents, found by a stream with keyed state on disk.

Texts are equal when they are identical after each run of ASCII white space is replaced by one
space; a null text is an empty one. The stream keeps, for every digest ever seen, the smallest
document id, the file that holds it and the number of copies. The state lies in RocksDB below the
checkpoint folder and never expires, so a later delivery is held against all earlier ones.

A digest that was hit more than once is then checked on the full texts: each document is
compared with the one that stays. Should different texts share a digest, they are grouped anew
by their full text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.llm import tables
from cityzones.session import scratch_path

# State on disk. Each partition has a small store of its own, so no room is set aside in advance.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started and states opened inside use ``STATE_SETTINGS``."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def update_state(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Add the files of table ``path`` that the state in folder ``state`` has not seen yet."""
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    # As a pattern, the path may name one file or a folder of files.
    arriving = spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")
    seen = arriving.select("doc_id", digest(normalised()).alias("digest"), F.col("_metadata.file_path").alias("file")) \
        .groupBy("digest").agg(F.min(F.struct("doc_id", "file")).alias("first"), F.count("*").alias("copies"))
    with state_on_disk(spark):
        seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state) \
            .trigger(availableNow=True).start().awaitTermination()


def read_state(spark: SparkSession, state: str) -> DataFrame:
    """What the state holds: digest, keep_id, file, group_size."""
    with state_on_disk(spark):
        held = spark.read.format("statestore").load(state)
    kept = held.select("key.*", "value.*").toDF("digest", "first", "group_size")
    return kept.select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.file").alias("file"), "group_size")


def mark_duplicates(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group of every document: doc_id, digest, keep_id, group_size, kept.

    ``groups`` is the state after ``docs`` have gone through it. Rows that repeat a document id
    count as copies, and are all kept if the id is."""
    groups = tables.stored(groups, "groups")
    texts = docs.select("doc_id", normalised().alias("text")).withColumn("digest", digest(F.col("text")))
    # Only the texts of groups with several rows are looked at again.
    marked = tables.stored(texts.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.when(F.col("group_size") > 1, F.col("text")).alias("text")), "hits")
    hits = marked.where("group_size > 1")
    kept = hits.where("doc_id = keep_id").select("digest", F.col("text").alias("kept_text")).dropDuplicates(["digest"])
    shared = tables.stored(hits.join(tables.stored(kept, "kept"), "digest").where("text != kept_text")
                           .select("digest").distinct(), "shared-digests")
    apart = marked.join(shared, "digest", "left_semi")
    regrouped = apart.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    exact = apart.drop("keep_id", "group_size").join(regrouped, ["digest", "text"])
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    return marked.join(shared, "digest", "left_anti").select(columns).union(exact.select(columns)) \
        .withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-copy group of every row of ``documents``."""
    path, state = f"{data_dir.rstrip('/')}/documents.parquet", scratch_path(spark, "seen-documents")
    update_state(spark, path, state)
    return mark_duplicates(spark.read.parquet(path), read_state(spark, state)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
