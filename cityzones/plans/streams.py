"""Streaming jobs run to completion over a table folder.

Each job reads its table as a file stream, runs with an available-now trigger (every file
present is processed, in as many micro-batches as the source makes), and returns the current
result read back from its changelog. State, progress and output live in a new folder below the
session's checkpoint folder; pass ``root`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityzones.session import scratch_path
from cityzones.sources.tables import ACTIVITY_LINES_SCHEMA, ACTIVITY_SCHEMA, SENSOR_READINGS_SCHEMA
from cityzones.streaming import activity as act_stream
from cityzones.streaming import ingest as ingest_stream
from cityzones.streaming import pollution as pol_stream
from cityzones.streaming.activity import read_stream


def _activity_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None):
    return read_stream(spark, data_dir, ACTIVITY_SCHEMA, "activity.parquet", max_files_per_trigger)


def streaming_daily_work_share(spark: SparkSession, data_dir: str, root: str | None = None,
                               late_hours: int = 72) -> DataFrame:
    """Daily working-hour shares maintained by a stream over the activity table."""
    root = root or scratch_path(spark, "stream-daily-share")
    act_stream.start_daily_work_share(_activity_stream(spark, data_dir), root, late_hours) \
        .awaitTermination()
    return act_stream.current_daily_shares(spark, root)


def streaming_slot_activity(spark: SparkSession, data_dir: str, root: str | None = None,
                            late_hours: int = 72) -> DataFrame:
    """Ten-minute slot activity maintained by a stream over the activity table."""
    root = root or scratch_path(spark, "stream-slots")
    act_stream.start_slot_activity(_activity_stream(spark, data_dir), root, late_hours) \
        .awaitTermination()
    return act_stream.current_slots(spark, root)


def streaming_zone_classes(spark: SparkSession, data_dir: str, root: str | None = None,
                           late_hours: int = 72) -> DataFrame:
    """Zone classes kept up to date by a stream over the activity table."""
    root = root or scratch_path(spark, "stream-zones")
    act_stream.start_zone_classes(_activity_stream(spark, data_dir), root, late_hours) \
        .awaitTermination()
    return act_stream.current_classes(spark, root)


def streaming_sensor_means(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running sensor means maintained by a stream over the readings table."""
    root = root or scratch_path(spark, "stream-means")
    source = read_stream(spark, data_dir, SENSOR_READINGS_SCHEMA, "sensor_readings.parquet")
    pol_stream.start_sensor_means(source, root).awaitTermination()
    return pol_stream.current_sensor_means(spark, root)


def streaming_ingest_activity_lines(spark: SparkSession, data_dir: str,
                                    root: str | None = None) -> DataFrame:
    """Raw lines parsed by a stream into typed rows and a quarantine."""
    root = root or scratch_path(spark, "stream-ingest")
    source = read_stream(spark, data_dir, ACTIVITY_LINES_SCHEMA, "activity_lines.parquet")
    ingest_stream.start_ingest(source, root).awaitTermination()
    return ingest_stream.ingested_rows(spark, root)


# Reference SQL for DuckDB: once the whole table is read, each stream equals its batch job.
def _batch_sql():
    from cityzones.plans import activity, pollution, quality, zoning
    return (zoning.DAILY_WORK_SHARE_SQL, activity.SLOT_ACTIVITY_SQL, zoning.CLASSIFY_ZONES_SQL,
            pollution.SENSOR_MEANS_SQL, quality.INGEST_ACTIVITY_LINES_SQL)


(STREAMING_DAILY_WORK_SHARE_SQL, STREAMING_SLOT_ACTIVITY_SQL, STREAMING_ZONE_CLASSES_SQL,
 STREAMING_SENSOR_MEANS_SQL, STREAMING_INGEST_ACTIVITY_LINES_SQL) = _batch_sql()
