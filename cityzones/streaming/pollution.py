"""Streaming sensor means: per-sensor row count and sum, state bounded by the number of sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityzones.operators.pollution import parse_readings
from cityzones.streaming import changelog

MEANS_SCHEMA = "sens_id bigint, n_rows bigint, value double"


def sensor_means_updates(readings: DataFrame) -> DataFrame:
    agg = parse_readings(readings).groupBy("sens_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("val"), F.lit(0.0)).alias("_sum"))
    return agg.select("sens_id", "n_rows", (F.col("_sum") / F.col("n_rows")).alias("value"))


def means_log(root: str, compact_every: int = 50) -> changelog.Changelog:
    return changelog.Changelog(root, "means", ["sens_id"], MEANS_SCHEMA, compact_every)


def start_sensor_means(readings: DataFrame, root: str, available_now: bool = True,
                       compact_every: int = 50) -> StreamingQuery:
    writer = sensor_means_updates(readings).writeStream.outputMode("update") \
        .foreachBatch(means_log(root, compact_every)) \
        .option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_sensor_means(spark: SparkSession, root: str) -> DataFrame:
    return means_log(root).current(spark)
