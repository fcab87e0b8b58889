"""Streaming jobs over activity rows: daily working-hour shares, ten-minute slots and zones.

Event time is the wall clock of the city: a TIMESTAMP whose UTC reading is the local time, so
one-day windows are exactly local dates and ten-minute windows are local slots. The watermark
delay is the allowed lateness plus two hours, which covers the change of UTC offset across a
daylight-saving switch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityzones import settings
from cityzones.functions import clock
from cityzones.operators.activity import activity_sum, with_local_time
from cityzones.operators.zoning import classify, mean_work_share, share
from cityzones.streaming import changelog

DAILY_SCHEMA = "cell_id bigint, local_date date, work_activity double, total_activity double, work_share double"
SLOT_SCHEMA = "cell_id bigint, local_date date, hhmm string, n_rows bigint, activity double"
CLASS_SCHEMA = "cell_id bigint, n_days bigint, mean_share double, zone string"


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files in ``folder`` (optionally only names matching the glob).

    A matching name may be a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        # The source takes a single file only by a pattern, so a plain name is made one.
        folder = f"{folder.rstrip('/')}/{file_glob if '*' in file_glob else f'{file_glob[:-1]}[{file_glob[-1]}]'}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def wall_clock_event_time(local_ts: Column) -> Column:
    """A TIMESTAMP whose UTC reading is the given wall-clock TIMESTAMP_NTZ."""
    wall_ms = F.timestamp_diff("MILLISECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), local_ts)
    return F.timestamp_millis(wall_ms)


def with_event_time(rows: DataFrame, late_hours: int, tz: str = settings.LOCAL_TZ) -> DataFrame:
    out = with_local_time(rows, tz).withColumn("event_wall", wall_clock_event_time(F.col("local_ts")))
    return out.withWatermark("event_wall", f"{int(late_hours) + 2} hours")


def daily_work_share_updates(rows: DataFrame, late_hours: int = 72, tz: str = settings.LOCAL_TZ,
                             holidays: Iterable[str] = settings.HOLIDAYS,
                             work_hours: Iterable[int] = settings.WORK_HOURS) -> DataFrame:
    """Streaming daily shares per cell and working local date (one-day event-time windows)."""
    r = with_event_time(rows, late_hours, tz) \
        .where(clock.is_working_date(F.col("local_date"), holidays))
    act = activity_sum()
    agg = r.groupBy("cell_id", F.window("event_wall", "1 day"), "local_date").agg(
        F.sum(F.when(clock.is_working_time(F.col("local_ts"), work_hours), act).otherwise(0.0))
        .alias("work_activity"),
        F.sum(act).alias("total_activity"))
    return agg.select("cell_id", "local_date", "work_activity", "total_activity",
                      share(F.col("work_activity"), F.col("total_activity")).alias("work_share"))


def slot_activity_updates(rows: DataFrame, late_hours: int = 72,
                          tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Streaming activity per cell and ten-minute local slot (ten-minute event-time windows)."""
    r = with_event_time(rows, late_hours, tz)
    agg = r.groupBy("cell_id", F.window("event_wall", "10 minutes"), "local_date",
                    clock.minute_of_day(F.col("local_ts")).alias("minute")) \
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(activity_sum()).alias("activity"))
    return agg.select("cell_id", "local_date", clock.minute_label(F.col("minute")).alias("hhmm"),
                      "n_rows", "activity")


def _start(updates: DataFrame, sink, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_log(root: str, compact_every: int = 50) -> changelog.Changelog:
    return changelog.Changelog(root, "daily", ["cell_id", "local_date"], DAILY_SCHEMA, compact_every)


def slot_log(root: str, compact_every: int = 50) -> changelog.Changelog:
    return changelog.Changelog(root, "slots", ["cell_id", "local_date", "hhmm"], SLOT_SCHEMA, compact_every)


def class_log(root: str, compact_every: int = 50) -> changelog.Changelog:
    return changelog.Changelog(root, "classes", ["cell_id"], CLASS_SCHEMA, compact_every)


def start_daily_work_share(rows: DataFrame, root: str, late_hours: int = 72,
                           available_now: bool = True, processing_time: str | None = None,
                           compact_every: int = 50) -> StreamingQuery:
    """Keep ``<root>/daily`` up to date; state and progress live in ``<root>/checkpoint``."""
    return _start(daily_work_share_updates(rows, late_hours), daily_log(root, compact_every),
                  f"{root}/checkpoint", available_now, processing_time)


def start_slot_activity(rows: DataFrame, root: str, late_hours: int = 72,
                        available_now: bool = True, processing_time: str | None = None,
                        compact_every: int = 50) -> StreamingQuery:
    """Keep ``<root>/slots`` up to date; state and progress live in ``<root>/checkpoint``."""
    return _start(slot_activity_updates(rows, late_hours), slot_log(root, compact_every),
                  f"{root}/checkpoint", available_now, processing_time)


def _zone_sink(root: str, lower: float, upper: float, compact_every: int):
    daily, classes_log = daily_log(root, compact_every), class_log(root, compact_every)

    def sink(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            daily.write(updates, batch_id)
            touched = updates.select("cell_id").distinct()
            shares = daily.current(spark, upto=batch_id).join(touched, "cell_id", "left_semi")
            classes_log.write(classify(mean_work_share(shares), lower, upper), batch_id)
        finally:
            updates.unpersist()
    return sink


def start_zone_classes(rows: DataFrame, root: str, late_hours: int = 72,
                       lower: float = settings.RELAX_THRESHOLD, upper: float = settings.WORK_THRESHOLD,
                       available_now: bool = True, processing_time: str | None = None,
                       compact_every: int = 50) -> StreamingQuery:
    """Keep daily shares and the zone classes of touched cells up to date after every batch."""
    return _start(daily_work_share_updates(rows, late_hours),
                  _zone_sink(root, lower, upper, compact_every),
                  f"{root}/checkpoint", available_now, processing_time)


def current_daily_shares(spark: SparkSession, root: str) -> DataFrame:
    return daily_log(root).current(spark)


def current_slots(spark: SparkSession, root: str) -> DataFrame:
    return slot_log(root).current(spark)


def current_classes(spark: SparkSession, root: str) -> DataFrame:
    return class_log(root).current(spark)


