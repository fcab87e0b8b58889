"""Streaming ingestion of raw day-file lines: good rows and quarantined lines per batch."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cityzones.operators import ingest


def changelog_path(root: str, name: str, batch_id: int) -> str:
    """One folder per micro-batch; a replayed batch overwrites its own folder."""
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def _sink(root: str):
    def sink(lines: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_activity_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ingest.good_activity_rows(parsed).write.mode("overwrite") \
                .parquet(changelog_path(root, "activity", batch_id))
            ingest.quarantined_lines(parsed).write.mode("overwrite") \
                .parquet(changelog_path(root, "quarantine", batch_id))
        finally:
            parsed.unpersist()
    return sink


def start_ingest(lines: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Append typed rows to ``<root>/activity`` and bad lines to ``<root>/quarantine``."""
    writer = lines.writeStream.foreachBatch(_sink(root)).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/activity").drop("batch_id")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine").drop("batch_id")
