"""Data-quality reports over the raw tables: repeats, re-sent keys, odd dates, legend and
reading-file problems, and removal of exact repeats.

Exact distinct counts need one shuffle keyed by the whole row; the per-file or per-key totals
that follow are aggregates of that much smaller result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.functions import clock
from cityzones.functions.joins import join_null_safe
from cityzones.functions.text import DECIMAL_RE, parse_decimal, parse_integer, strip_ws
from cityzones.operators.activity import with_local_time
from cityzones.operators.pollution import type_legend

ACTIVITY_ALL = ("cell_id", "epoch_ms", "country_id", *settings.MEASURES, "source_file")
KEY = ("cell_id", "epoch_ms", "country_id")


def dedup_activity(activity: DataFrame) -> DataFrame:
    """One copy of every distinct activity row over all nine columns (nulls equal)."""
    return activity.select(*ACTIVITY_ALL).dropDuplicates()


def activity_file_quality(activity: DataFrame, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Per source file: rows, distinct rows, repeats, rows of another local date, time bounds.

    Distinct rows need one shuffle keyed by the whole row; everything after it runs on
    (file, local date) groups, so the file-name date is parsed once per group, not per row."""
    copies = activity.groupBy(*ACTIVITY_ALL).agg(F.count(F.lit(1)).alias("n"))
    per_date = with_local_time(copies, tz).groupBy("source_file", "local_date").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("epoch_ms").alias("lo"), F.max("epoch_ms").alias("hi"))
    per_date = per_date.withColumn("file_date", clock.file_date(F.col("source_file")))
    other = ~F.col("local_date").eqNullSafe(F.col("file_date"))
    per_file = per_date.groupBy("source_file").agg(
        F.first("file_date").alias("file_date"), F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct"),
        F.sum(F.when(other, F.col("n_rows")).otherwise(0)).alias("n_other_date"),
        F.min("lo").alias("min_epoch_ms"), F.max("hi").alias("max_epoch_ms"))
    return per_file.select("source_file", "file_date", "n_rows", "n_distinct",
                           (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
                           F.col("n_other_date").cast("bigint"), "min_epoch_ms", "max_epoch_ms")


def conflicting_activity_keys(activity: DataFrame) -> DataFrame:
    """Activity keys delivered with two or more distinct measure tuples (nulls equal).

    Keys delivered more than once are found by a plain count first; only their rows, a small part
    of the table, are gathered into sets."""
    repeated = activity.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    per_key = join_null_safe(activity, repeated.select(*KEY), list(KEY), "left_semi").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set(F.struct(*settings.MEASURES)).alias("_versions"),
        F.collect_set("source_file").alias("_files"))
    return per_key.where(F.size("_versions") >= 2).select(
        *KEY, F.size("_versions").cast("bigint").alias("n_versions"), "n_rows",
        F.array_sort("_files").alias("files"))


def legend_quality_report(legend: DataFrame) -> DataFrame:
    """Per parsed sensor id (and one row for null ids): rows, distinct raw rows, rows with an
    unreadable position, and whether the id has conflicting entries."""
    raw = legend.columns
    rows = legend.select(*raw, parse_integer(F.col("sensor_id")).alias("_id"),
                         (parse_decimal(F.col("latitude")).isNull()
                          | parse_decimal(F.col("longitude")).isNull()).alias("_bad"))
    copies = rows.groupBy("_id", *raw).agg(F.count(F.lit(1)).alias("n"),
                                           F.max("_bad").alias("_bad"))
    out = copies.groupBy("_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(F.col("_bad"), F.col("n")).otherwise(0)).alias("n_bad_position"))
    return out.select(F.col("_id").alias("sensor_id"), "n_rows", "n_distinct",
                      F.col("n_bad_position").cast("bigint"),
                      (F.col("n_distinct") > 1).alias("conflicting"))


def readings_quality_report(readings: DataFrame, legend: DataFrame,
                            start: str = settings.SPAN_START, end: str = settings.SPAN_END) -> DataFrame:
    """Per reading file: empty and unreadable values, repeats, foreign ids, rows outside the
    span, and whether the file's sensor is in the legend."""
    cols = ("sens_id", "obs_time", "val", "file_name")
    file_sensor = parse_integer(F.regexp_extract("file_name", r"mi_pollution_([0-9]+)\.csv$", 1),
                                allow_plus=False)
    val = strip_ws(F.coalesce(F.col("val"), F.lit("")))
    inside = F.coalesce(F.to_date(clock.reading_time(F.col("obs_time")))
                        .between(F.lit(start).cast("date"), F.lit(end).cast("date")), F.lit(False))
    copies = readings.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    flagged = copies.select(
        "file_name", "n", file_sensor.alias("file_sensor"),
        (val == "").alias("_empty"),
        ((val != "") & ~val.rlike(DECIMAL_RE)).alias("_unreadable"),
        (~strip_ws(F.col("sens_id")).eqNullSafe(file_sensor.cast("string"))).alias("_foreign"),
        (~inside).alias("_outside"))

    def count_of(flag: str):
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).cast("bigint").alias(f"n{flag}")

    per_file = flagged.groupBy("file_name").agg(
        F.first("file_sensor").alias("file_sensor"), F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("_n_distinct"), count_of("_empty"), count_of("_unreadable"),
        count_of("_foreign"), count_of("_outside"))
    ids = type_legend(legend).where(F.col("sensor_id").isNotNull()) \
        .select(F.col("sensor_id").alias("file_sensor"), F.lit(True).alias("_in")).distinct()
    j = per_file.join(ids, "file_sensor", "left")
    return j.select("file_name", "file_sensor", "n_rows", "n_empty", "n_unreadable", (F.col("n_rows") - F.col("_n_distinct")).alias("n_repeats"),
                    F.col("n_foreign"), F.col("n_outside"),
                    F.coalesce(F.col("_in"), F.lit(False)).alias("in_legend"))
