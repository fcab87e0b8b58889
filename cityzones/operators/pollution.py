"""Air-quality sensors: typed legend and readings, sensor means, placement in zone cells, and
the reports built on them.

Readings are the large side. The reports sum them per sensor first, combined map-side, and only
then join the sums to the sensors that the legend places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.functions.clock import reading_time
from cityzones.functions.joins import join_null_safe
from cityzones.functions.text import parse_decimal, parse_integer, strip_ws
from cityzones.operators.grid import locate_points

REPORT_COLUMNS = ("id", "sensor_id", "street", "type", "uom", "value")


def type_legend(legend: DataFrame) -> DataFrame:
    """Typed legend: trimmed integer id, decimal-point coordinates, other text unchanged.

    Text that is not a number gives null."""
    return legend.select(
        parse_integer(F.col("sensor_id")).alias("sensor_id"), "street",
        parse_decimal(F.col("latitude")).alias("latitude"),
        parse_decimal(F.col("longitude")).alias("longitude"), "type", "uom", "time_int")


def placed_legend(legend: DataFrame) -> DataFrame:
    """Typed legend rows with an id and both coordinates."""
    return type_legend(legend).where(F.col("sensor_id").isNotNull() & F.col("latitude").isNotNull()
                                     & F.col("longitude").isNotNull())


def parse_readings(readings: DataFrame) -> DataFrame:
    """Reading rows with an integer sensor id; ``val`` is null when it holds no number."""
    return readings.select(parse_integer(F.col("sens_id")).alias("sens_id"),
                           parse_decimal(F.col("val")).alias("val"), "obs_time", "file_name") \
        .where(F.col("sens_id").isNotNull())


def type_readings(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Readings of legend sensors only: sensor id, value and file name."""
    ids = type_legend(legend).where(F.col("sensor_id").isNotNull()) \
        .select(F.col("sensor_id").alias("sens_id")).distinct()
    return parse_readings(readings).join(ids, "sens_id", "left_semi") \
        .select("sens_id", "val", "file_name")


def sensor_means(readings: DataFrame) -> DataFrame:
    """Per sensor: rows, and the sum of its numbers over the row count (no number counts as 0).

    ``readings`` is already parsed (``parse_readings`` or ``type_readings``)."""
    return readings.groupBy("sens_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("val"), F.lit(0.0)).alias("_sum")) \
        .select("sens_id", "n_rows", (F.col("_sum") / F.col("n_rows")).alias("value"))


def sensor_means_skip_nulls(readings: DataFrame) -> DataFrame:
    """Per sensor: rows, rows with a number, and the mean of its numbers (null without any)."""
    return readings.groupBy("sens_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("val").alias("n_values"),
        F.avg("val").alias("value"))


def approx_sensor_median(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each sensor's numbers (sensors with at least one)."""
    return readings.where(F.col("val").isNotNull()).groupBy("sens_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("val", 0.5, accuracy).alias("median"))


def sensor_daily_means(readings: DataFrame) -> DataFrame:
    """Per sensor and local date of the reading: rows and sum of numbers over rows.

    Rows whose time is not a valid 'yyyy/MM/dd HH:mm' are dropped."""
    dated = readings.withColumn("obs_date", F.to_date(reading_time(F.col("obs_time")))) \
        .where(F.col("obs_date").isNotNull())
    return dated.groupBy("sens_id", "obs_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("val"), F.lit(0.0)).alias("_sum")) \
        .select("sens_id", "obs_date", "n_rows", (F.col("_sum") / F.col("n_rows")).alias("value"))


def locate_sensors(cells: DataFrame, legend: DataFrame, reference_bounds: bool = False,
                   bin_deg: float = settings.BIN_DEG) -> DataFrame:
    """Every (cell, legend row) where the sensor lies strictly inside the cell's box.

    ``cells`` has ``id`` and the corner columns (and optionally ``zone``); ``legend`` is raw."""
    located = locate_points(placed_legend(legend), cells, strict=True,
                            reference_bounds=reference_bounds, bin_deg=bin_deg)
    extra = ["zone"] if "zone" in cells.columns else []
    return located.select(*extra, "id", "sensor_id", "street", "type", "uom")


def attach_sensor_means(located: DataFrame, means: DataFrame) -> DataFrame:
    """Inner join of located sensors to their means; sensors without readings drop out."""
    return located.join(means.select(F.col("sens_id").alias("sensor_id"), "value"), "sensor_id") \
        .where(F.col("value").isNotNull())


def pollution_report(cells: DataFrame, legend: DataFrame, means: DataFrame,
                     reference_bounds: bool = False, bin_deg: float = settings.BIN_DEG) -> DataFrame:
    """Each sensor located in one of ``cells`` with its mean reading."""
    located = locate_sensors(cells, legend, reference_bounds, bin_deg)
    extra = ["zone"] if "zone" in cells.columns else []
    return attach_sensor_means(located, means).select(*extra, *REPORT_COLUMNS)


def report_preview(report: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` report rows in a repeatable order, ranked from 1.

    ``orderBy().limit()`` is planned as a top-k, so no full sort of the report happens."""
    order = [F.asc_nulls_first(c) for c in REPORT_COLUMNS]
    top = report.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *REPORT_COLUMNS)


def zone_mean_pollution(class_report: DataFrame) -> DataFrame:
    """Per zone and trimmed pollutant type: distinct sensors and the mean, min and max of their
    values, each sensor counted once."""
    per_sensor = class_report.select("zone", strip_ws(F.col("type")).alias("type"), "sensor_id",
                                     "value").dropDuplicates(["zone", "type", "sensor_id"])
    return per_sensor.groupBy("zone", "type").agg(
        F.count(F.lit(1)).alias("n_sensors"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def dense_rank_desc(df: DataFrame, group: str, value: str, buckets: int = 64,
                    accuracy: int = 10_000) -> DataFrame:
    """``df`` with ``rank``: the dense rank of ``value`` within ``group``, highest first.

    A window over a whole group would put the group in one task. Instead the group's distinct
    values are cut into ``buckets`` ranges at approximate quantiles; each (group, range) is
    ranked on its own and shifted by the number of distinct values in the higher ranges (a
    prefix sum over at most ``buckets`` rows per group). Equal values always share a range, so
    the rank is exact whatever the quantiles' error."""
    distinct = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    probs = [i / buckets for i in range(1, buckets)]
    bounds = distinct.groupBy(group).agg(F.percentile_approx(value, probs, accuracy).alias("_bounds"))
    bucketed = join_null_safe(distinct, bounds, [group]).withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value)))).drop("_bounds")
    local = bucketed.withColumn("_local", F.row_number().over(
        Window.partitionBy(group, "_bucket").orderBy(F.desc(value))))
    sizes = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(group).orderBy(F.desc("_bucket")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(higher), F.lit(0)))
    ranks = join_null_safe(local, offsets, [group, "_bucket"]) \
        .select(group, value, (F.col("_offset") + F.col("_local")).cast("int").alias("rank"))
    return join_null_safe(df, ranks, [group, value], "left")


def zone_pollution_rank(report: DataFrame) -> DataFrame:
    """Dense rank of distinct (sensor, trimmed type, value) by value within each type."""
    triples = report.select(strip_ws(F.col("type")).alias("type"), "sensor_id", "value").distinct()
    ranked = dense_rank_desc(triples, "type", "value")
    sizes = triples.groupBy("type").agg(F.countDistinct("sensor_id").alias("n_in_type"))
    return join_null_safe(ranked, sizes, ["type"]).select("type", "sensor_id", "value", "rank", "n_in_type")


def sensor_pairs(assignment: DataFrame, legend: DataFrame, means: DataFrame,
                 classes: DataFrame) -> DataFrame:
    """(type, sensor, x = cell mean share, y = sensor value) for each distinct (sensor id,
    trimmed type) assigned to a cell; a sensor id with several cells keeps the smallest."""
    typed = placed_legend(legend).select("sensor_id", "latitude", "longitude",
                                         strip_ws(F.col("type")).alias("type"))
    cells = assignment.where(F.col("cell_id").isNotNull()) \
        .select("sensor_id", "latitude", "longitude", "cell_id").distinct()
    assigned = typed.join(cells, ["sensor_id", "latitude", "longitude"])
    smallest = assigned.groupBy("sensor_id").agg(F.min("cell_id").alias("cell_id"))
    per = assigned.select("sensor_id", "type").distinct().join(smallest, "sensor_id")
    j = per.join(classes.select("cell_id", F.col("mean_share").alias("x")), "cell_id") \
        .join(means.select(F.col("sens_id").alias("sensor_id"), F.col("value").alias("y")), "sensor_id")
    return j.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def pollution_activity_correlation(pairs: DataFrame) -> DataFrame:
    """Pearson correlation of (x, y) per type; null below two pairs or with a constant side."""
    stats = pairs.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.try_divide(F.col("cxy"), F.sqrt(F.col("vx") * F.col("vy")))
    return stats.select("type", "n", F.when(ok, r).alias("pearson"))


def pollution_activity_regression(pairs: DataFrame) -> DataFrame:
    """Least-squares line y = intercept + slope * x per type, with its r2."""
    stats = pairs.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    r2 = F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))
    return stats.select(
        "type", "n", F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit, slope).alias("slope"), F.when(fit & (F.col("vy") > 0), r2).alias("r2"))



def zone_hourly_pollution(class_report: DataFrame, readings: DataFrame) -> DataFrame:
    """Mean reading per zone class, trimmed pollutant type and local hour of the reading.

    Each (zone, type, sensor) counts once however many legend rows or cells give it; readings
    without a number or with an unreadable time are left out."""
    hourly = readings.where(F.col("val").isNotNull()) \
        .select(F.col("sens_id").alias("sensor_id"), "val",
                F.hour(reading_time(F.col("obs_time"))).alias("hour")) \
        .where(F.col("hour").isNotNull()).groupBy("sensor_id", "hour") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("val").alias("total"))
    sensors = class_report.select("zone", strip_ws(F.col("type")).alias("type"), "sensor_id").distinct()
    return sensors.join(hourly, "sensor_id").groupBy("zone", "type", "hour").agg(
        F.count(F.lit(1)).alias("n_sensors"), F.sum("n").alias("n_readings"),
        (F.sum("total") / F.sum("n")).alias("mean_value"))
