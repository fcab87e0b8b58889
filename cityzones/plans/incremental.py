"""Incremental merge of day-file deliveries into a stored table of daily working-hour shares.

Layout below the store folder:

* ``contributions/local_date=<date>/delivery_id=<sha256 of the file name>``  per-cell sums that one
  delivery gave to one date; loading a delivery again overwrites exactly its own partitions;
* ``daily/local_date=<date>``  the stored shares, rebuilt for the dates a delivery touches or
  touched, by summing every delivery's contribution to them;
* ``classes``  the zone classes, refreshed from the stored shares at the end of a merge;
* ``deliveries/delivery_id=<id>``  the dates of each delivery and whether its merge is complete.
  The old and new dates are recorded as incomplete before anything is overwritten, so after a stop
  the next merge takes the delivery again and rebuilds all of them.

``merge_all`` reads the rows once: every pending delivery's sums are staged in one aggregation,
partitioned by delivery, and each merge then reads only its own staged partition and the
contributions to the dates it touches.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.functions import clock
from cityzones.operators.activity import activity_sum, with_local_time
from cityzones.operators.zoning import classify, mean_work_share, share
from cityzones.plans.common import activity
from cityzones.session import scratch_path

DAILY_COLUMNS = ("cell_id", "local_date", "work_activity", "total_activity", "work_share")
SUM_COLUMNS = ("cell_id", "local_date", "work_activity", "total_activity")
CONTRIBUTION_SCHEMA = ("cell_id bigint, work_activity double, total_activity double, "
                       "local_date date, delivery_id string")
DAILY_SCHEMA = ("cell_id bigint, work_activity double, total_activity double, work_share double, "
                "local_date date")
DELIVERY_SCHEMA = "delivery string, local_date date, complete boolean, delivery_id string"


def delivery_id(delivery: str) -> str:
    """Path-safe partition value of a delivery name (hex SHA-256, as Spark's ``sha2``)."""
    return hashlib.sha256(delivery.encode("utf-8")).hexdigest()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (the staging folder of ``merge_all``)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _sums(rows: DataFrame, keys: list, tz: str, holidays: Iterable[str],
          work_hours: Iterable[int]) -> DataFrame:
    r = with_local_time(rows, tz)
    act = activity_sum()
    out = r.groupBy(*keys, "cell_id", "local_date").agg(
        F.sum(F.when(clock.is_working_time(F.col("local_ts"), work_hours), act).otherwise(0.0))
        .alias("work_activity"),
        F.sum(act).alias("total_activity"))
    return out.where(clock.is_working_date(F.col("local_date"), holidays))


def delivery_contribution(rows: DataFrame, tz: str = settings.LOCAL_TZ,
                          holidays: Iterable[str] = settings.HOLIDAYS,
                          work_hours: Iterable[int] = settings.WORK_HOURS) -> DataFrame:
    """Per (cell, working local date): the working-hour and total activity of the given rows."""
    return _sums(rows, [], tz, holidays, work_hours).select(*SUM_COLUMNS)


def init_store(spark: SparkSession, store: str) -> None:
    """Create the store's datasets, empty and typed, where they do not exist yet."""
    for name, schema, parts in (("contributions", CONTRIBUTION_SCHEMA, ["local_date", "delivery_id"]),
                                ("daily", DAILY_SCHEMA, ["local_date"]),
                                ("deliveries", DELIVERY_SCHEMA, ["delivery_id"])):
        path = f"{store}/{name}"
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(*parts).parquet(path)


def _deliveries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{store}/deliveries")


def merged_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """Names of the deliveries whose last merge is complete."""
    return _deliveries(spark, store).where("complete").select("delivery").distinct()


def _record(spark: SparkSession, store: str, delivery: str, dates: set, complete: bool) -> None:
    """Replace a delivery's record; one without working dates keeps a row with a null date."""
    rows = [(delivery, day, complete) for day in sorted(dates)] or [(delivery, None, complete)]
    spark.createDataFrame(rows, "delivery string, local_date date, complete boolean").coalesce(1) \
        .write.mode("overwrite").parquet(f"{store}/deliveries/delivery_id={delivery_id(delivery)}")


def _dates_of(spark: SparkSession, store: str, delivery: str) -> set:
    """Local dates recorded for a delivery (a few per day file); reads only its record."""
    record = _deliveries(spark, store).where(F.col("delivery_id") == delivery_id(delivery))
    return {r["local_date"] for r in record.collect()} - {None}


def _overwrite_dates(rows: DataFrame, path: str, parts: list[str]) -> None:
    """Replace exactly the partitions that ``rows`` fills."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def merge_delivery(spark: SparkSession, rows: DataFrame, delivery: str, store: str) -> None:
    """Merge one delivery's rows into the store, replacing its earlier contribution."""
    init_store(spark, store)
    merge_contribution(spark, delivery_contribution(rows), delivery, store)
    refresh_classes(spark, store)


def merge_contribution(spark: SparkSession, contribution: DataFrame, delivery: str, store: str) -> None:
    """Merge one delivery's (cell, date) sums into the store, replacing its earlier ones.

    Every step overwrites its own partitions, so a merge that was stopped can simply run again."""
    key = delivery_id(delivery)
    new = {r["local_date"] for r in contribution.select("local_date").distinct().collect()}
    touched = _dates_of(spark, store, delivery) | new
    _record(spark, store, delivery, touched, complete=False)
    _overwrite_dates(contribution.select(*SUM_COLUMNS, F.lit(key).alias("delivery_id")),
                     f"{store}/contributions", ["local_date", "delivery_id"])
    for day in touched - new:
        spark.createDataFrame([], "cell_id bigint, work_activity double, total_activity double") \
            .write.mode("overwrite").parquet(f"{store}/contributions/local_date={day}/delivery_id={key}")
    if touched:
        _rebuild_dates(spark, store, touched, may_be_empty=touched - new)
    _record(spark, store, delivery, new, complete=True)


def _rebuild_dates(spark: SparkSession, store: str, dates: set, may_be_empty: set) -> None:
    """Sum all contributions to ``dates`` into the stored shares; a date that lost all its rows
    gets an empty partition."""
    rebuilt = spark.read.schema(CONTRIBUTION_SCHEMA).parquet(f"{store}/contributions") \
        .where(F.col("local_date").isin(sorted(dates))).groupBy("cell_id", "local_date").agg(
            F.sum("work_activity").alias("work_activity"), F.sum("total_activity").alias("total_activity"))
    rebuilt = rebuilt.withColumn("work_share", share(F.col("work_activity"), F.col("total_activity")))
    _overwrite_dates(rebuilt.select(*DAILY_COLUMNS), f"{store}/daily", ["local_date"])
    if may_be_empty:
        kept = {r["local_date"] for r in rebuilt.where(F.col("local_date").isin(sorted(may_be_empty)))
                .select("local_date").distinct().collect()}
        for day in may_be_empty - kept:
            spark.createDataFrame([], DAILY_SCHEMA).drop("local_date").write.mode("overwrite") \
                .parquet(f"{store}/daily/local_date={day}")


def stored_daily_shares(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{store}/daily").select(*DAILY_COLUMNS)


def refresh_classes(spark: SparkSession, store: str) -> None:
    """Recompute the zone classes from the stored shares."""
    classify(mean_work_share(stored_daily_shares(spark, store))) \
        .write.mode("overwrite").parquet(f"{store}/classes")


def merge_all(spark: SparkSession, rows: DataFrame, store: str, reload: bool = False,
              tz: str = settings.LOCAL_TZ, holidays: Iterable[str] = settings.HOLIDAYS,
              work_hours: Iterable[int] = settings.WORK_HOURS) -> None:
    """Merge every delivery of ``rows`` not merged yet, one delivery at a time.

    The pending deliveries' sums are staged in one pass in a new folder of this run, which is
    removed at the end; ``reload`` merges every delivery again."""
    init_store(spark, store)
    pending = rows if reload else rows.join(
        merged_deliveries(spark, store).withColumnRenamed("delivery", "source_file"), "source_file", "left_anti")
    staging = f"{store}/staging-{uuid.uuid4().hex}"
    _sums(pending, ["source_file"], tz, holidays, work_hours).select(*SUM_COLUMNS, "source_file") \
        .withColumn("delivery_id", F.sha2(F.col("source_file"), 256)) \
        .write.partitionBy("delivery_id").parquet(staging)
    staged = spark.read.schema("cell_id bigint, local_date date, work_activity double, total_activity double, "
                               "source_file string, delivery_id string").parquet(staging)
    try:
        # One name per day file; each is merged in its own few jobs.
        for (name,) in pending.select("source_file").distinct().orderBy("source_file").collect():
            merge_contribution(spark, staged.where(F.col("delivery_id") == delivery_id(name)), name, store)
        refresh_classes(spark, store)
    finally:
        _remove_own_folder(spark, staging)


def upsert_daily_shares(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the activity table's deliveries into a stored share table and return the table."""
    store = store or scratch_path(spark, "daily-store")
    merge_all(spark, activity(spark, data_dir), store)
    return stored_daily_shares(spark, store)


def upserted_zone_classes(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/classes")


def _reference_sql():
    from cityzones.plans.zoning import DAILY_WORK_SHARE_SQL
    return DAILY_WORK_SHARE_SQL


# Reference SQL for DuckDB: after every delivery is merged the store equals the batch shares.
UPSERT_DAILY_SHARES_SQL = _reference_sql()
