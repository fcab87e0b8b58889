"""A stored activity table with one current row per key, kept up to date as day files arrive.

Day files overlap: a file can repeat a key of an earlier one with corrected measures, or hold late
rows of the day before. The current row of a key is the one from the latest file that holds it, by
the date in the file's name. Below the store folder lie:

* ``files/delivery_id=<sha256 of the file name>``  each file's best row per key; merging a file again
  replaces exactly its own partition;
* ``current/day=<UTC day>``  the table, rebuilt from all files for the days that a merge touches;
* ``unfinished/run=<id>``  the days a merge is about to touch, emptied when it is done. After a stop,
  the next merge rebuilds these days too, and merging the same files again completes their partitions.

The best row is a maximum over all rows of a key, so the order of merges makes no difference.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.functions import clock
from cityzones.plans.common import activity
from cityzones.session import scratch_path
from cityzones.sources.tables import ACTIVITY_SCHEMA

KEY = ("cell_id", "epoch_ms", "country_id")
DAY_MS = 86_400_000
_ROW = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ACTIVITY_SCHEMA)
FILES_SCHEMA = f"{_ROW}, delivery_id string"
CURRENT_SCHEMA = f"{_ROW}, day bigint"
UNFINISHED_SCHEMA = "day bigint, run string"


def best_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key, copied whole: from the latest file, then the greatest by its measures.

    Null measures are below every number, NaN above. ``keys`` split the rows further."""
    rank = F.struct(clock.file_date(F.col("source_file")).alias("date"), *settings.MEASURES, "source_file")
    return rows.groupBy(*KEY, *keys).agg(F.max(rank).alias("row")) \
        .select(*KEY, *[f"row.{m}" for m in settings.MEASURES], "row.source_file", *keys)


def _day(epoch: str = "epoch_ms"):
    return F.floor(F.col(epoch) / DAY_MS)


def _stored(spark: SparkSession, store: str, name: str, schema: str, partition: str) -> DataFrame:
    """A dataset of the store, created empty on first use."""
    path = f"{store}/{name}"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _replace(rows: DataFrame, path: str, partition: str) -> None:
    """Replace exactly the partitions that ``rows`` fills."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def merge_files(spark: SparkSession, rows: DataFrame, store: str) -> None:
    """Merge all rows of one or more day files into the store; a file must come whole."""
    files = _stored(spark, store, "files", FILES_SCHEMA, "delivery_id")
    unfinished = _stored(spark, store, "unfinished", UNFINISHED_SCHEMA, "run")
    _stored(spark, store, "current", CURRENT_SCHEMA, "day")
    rows = rows.select(*ACTIVITY_SCHEMA.names, F.sha2("source_file", 256).alias("delivery_id"))
    # One name per day file and a few days for each: what these files hold, and held before.
    names = [r[0] for r in rows.select("delivery_id").distinct().collect()]
    before = files.where(F.col("delivery_id").isin(names))
    days = sorted(r[0] for r in rows.select(_day()).union(before.select(_day())).union(unfinished.select("day")).distinct().collect())
    if not days:
        return
    run = f"{store}/unfinished/run={uuid.uuid4().hex}"
    spark.createDataFrame([(d,) for d in days], "day bigint").coalesce(1).write.parquet(run)
    earlier = [r[0] for r in unfinished.select("run").distinct().collect()]
    _replace(best_rows(rows, "delivery_id"), f"{store}/files", "delivery_id")
    _rebuild(spark, store, days)
    for done in (run, *[f"{store}/unfinished/run={r}" for r in earlier]):
        spark.createDataFrame([], "day bigint").write.mode("overwrite").parquet(done)


def _rebuild(spark: SparkSession, store: str, days: list[int]) -> None:
    """Rebuild the current rows of some days from all files; a day without rows becomes empty."""
    # The bounds on the time reach the scan, which skips files and row groups of other days.
    rows = spark.read.schema(FILES_SCHEMA).parquet(f"{store}/files") \
        .where((F.col("epoch_ms") >= days[0] * DAY_MS) & (F.col("epoch_ms") < (days[-1] + 1) * DAY_MS) & _day().isin(days))
    _replace(best_rows(rows).withColumn("day", _day()), f"{store}/current", "day")
    filled = {r[0] for r in rows.select(_day()).distinct().collect()}
    for day in set(days) - filled:
        spark.createDataFrame([], _ROW).write.mode("overwrite").parquet(f"{store}/current/day={day}")


def current_activity(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: the columns of the activity table, one row per key."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{store}/current").select(*ACTIVITY_SCHEMA.names)


def merge_resent_activity(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the day files of the activity table into a store (a new one by default); return its table."""
    store = store or scratch_path(spark, "current-activity")
    merge_files(spark, activity(spark, data_dir), store)
    return current_activity(spark, store)


# Reference SQL for DuckDB (views named after the tables).
MERGE_RESENT_ACTIVITY_SQL = """SELECT * FROM activity
QUALIFY row_number() OVER (PARTITION BY cell_id, epoch_ms, country_id
  ORDER BY regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.txt$', 1) DESC, sms_in DESC NULLS LAST, sms_out DESC NULLS LAST,
    calls_in DESC NULLS LAST, calls_out DESC NULLS LAST, internet DESC NULLS LAST) = 1"""
