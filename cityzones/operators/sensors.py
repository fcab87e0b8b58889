"""One clean entry per sensor, and what its trusted readings tell: daily levels, breaches of legal
limits, forecasts, and the activity around each reading.

``readings`` are always the clean ones (``operators.readings.clean_readings``): sens_id, obs_ts, value.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cityzones import settings
from cityzones.functions.text import parse_decimal, parse_integer, strip_ws
from cityzones.operators.activity import activity_sum, in_span, with_local_time
from cityzones.operators.grid import assign_points

TEXT_COLUMNS = ("street", "type", "uom", "time_int")
# Legal limits of the daily mean, in µg/m³, by lower-case pollutant name.
DAILY_LIMITS = {"pm10": 50.0, "biossido di zolfo": 125.0}
LEAST_DATES = 8
CHECKED_DATES = 7
FORECAST_DATES = 7


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form (NFC), for which Spark has no function of its own."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def tidy_text(text: Column) -> Column:
    """Composed Unicode text with single spaces and none around it."""
    return strip_ws(F.regexp_replace(composed(text), r"\s+", " "))


def sensor_directory(legend: DataFrame) -> DataFrame:
    """One row per sensor id, taken whole from one of its legend entries.

    Entries are legend rows that differ once tidied. Of several, one with both coordinates wins,
    then the most frequent, then the greatest by its texts and coordinates. ``n_rows`` and
    ``n_entries`` tell how many rows and entries the sensor has. Rows without an id are left out."""
    texts = {c: tidy_text(F.col(c)) for c in TEXT_COLUMNS}
    texts["uom"] = F.translate(texts["uom"], "μ", "µ")  # Greek mu to the micro sign
    latitude, longitude = (parse_decimal(F.translate(c, ",", ".")).alias(c) for c in ("latitude", "longitude"))
    rows = legend.select(parse_integer(F.col("sensor_id")).alias("sensor_id"), latitude, longitude,
                         *[t.alias(c) for c, t in texts.items()]).where("sensor_id is not null")
    columns = (*TEXT_COLUMNS, "latitude", "longitude")
    entries = rows.groupBy("sensor_id", *columns).agg(F.count("*").alias("n"))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    best = entries.groupBy("sensor_id").agg(
        F.max(F.struct(placed.alias("placed"), "n", *columns)).alias("e"), F.sum("n").alias("n_rows"), F.count("*").alias("n_entries"))
    return best.select("sensor_id", "e.street", "e.latitude", "e.longitude", "e.type", "e.uom", "e.time_int", "n_rows", "n_entries")


def sensor_cells(directory: DataFrame, corners: DataFrame) -> DataFrame:
    """The smallest cell that strictly contains each sensor: sens_id, cell_id. Others have no row."""
    placed = directory.where("latitude is not null and longitude is not null").select("sensor_id", "latitude", "longitude")
    return assign_points(placed, corners, ["sensor_id", "latitude", "longitude"]).where("cell_id is not null") \
        .select(F.col("sensor_id").alias("sens_id"), "cell_id")


def readings_with_activity(readings: DataFrame, cells: DataFrame, activity: DataFrame, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Every reading of a sensor in a cell, with the cell's activity since the reading before.

    Activity is summed per cell and time slot first. Each sensor then walks through its cell's
    slots from the last to the first, and a slot belongs to the next reading after it. So a sensor's
    task holds as many rows as there are slots and readings, however busy the cell is."""
    rows = readings.join(cells, "sens_id")
    slots = with_local_time(activity, tz).groupBy("cell_id", "local_ts").agg(
        F.sum(activity_sum()).alias("activity"), F.count("*").alias("n_rows"))
    around = cells.join(readings.select("sens_id").distinct(), "sens_id", "left_semi").join(slots, "cell_id")
    nothing = F.lit(None)
    events = rows.select("sens_id", "cell_id", F.col("obs_ts").alias("at"), "obs_ts", "value",
                         F.lit(0).cast("long").alias("n_rows"), F.lit(0.0).alias("activity")).union(
        around.select("sens_id", "cell_id", "local_ts", nothing.cast("timestamp_ntz"), nothing.cast("double"), "n_rows", "activity"))
    # A slot that starts with a reading counts for the next one, so it comes before that reading here.
    back = Window.partitionBy("sens_id").orderBy(F.desc("at"), F.asc_nulls_first("obs_ts"))
    owner = F.last("obs_ts", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = events.withColumn("owner", owner).where("owner is not null").groupBy("sens_id", F.col("owner").alias("obs_ts")).agg(
        F.max("value").alias("value"), F.max("cell_id").alias("cell_id"), F.sum("n_rows").alias("n"), F.sum("activity").alias("a"))
    before = F.lag("obs_ts").over(Window.partitionBy("sens_id").orderBy("obs_ts"))
    return summed.withColumn("prev_ts", before).select(
        "sens_id", "obs_ts", "value", "cell_id", "prev_ts", F.when(F.col("prev_ts").isNotNull(), F.col("n")).alias("n_rows"),
        F.when(F.col("prev_ts").isNotNull(), F.col("a")).alias("activity"))


def daily_levels(readings: DataFrame, start: str = settings.SPAN_START, end: str = settings.SPAN_END) -> DataFrame:
    """Mean reading of every sensor on each date of the span that has one: sens_id, obs_date, level."""
    date = F.to_date("obs_ts")
    return readings.where(in_span(date, start, end)).groupBy("sens_id", date.alias("obs_date")).agg(F.avg("value").alias("level"))


def limit_breaches(levels: DataFrame, directory: DataFrame, zones: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Days over the legal limit of each sensor whose pollutant has one, and its longest episode.

    ``zones`` has the class of each sensor's cell (sens_id, zone), where there is one. An episode is
    a row of calendar dates that are all over the limit; a date without a level ends it."""
    limit = F.create_map(*[F.lit(x) for pair in (limits or DAILY_LIMITS).items() for x in pair])[F.lower("type")]
    listed = directory.select(F.col("sensor_id").alias("sens_id"), "type", limit.alias("limit")).where("limit is not null")
    days = levels.join(listed, "sens_id").withColumn("over", F.col("level") > F.col("limit"))
    # Consecutive dates keep the same distance from their rank among the dates over the limit.
    rank = F.row_number().over(Window.partitionBy("sens_id", "over").orderBy("obs_date"))
    episodes = days.withColumn("episode", F.when(F.col("over"), F.date_sub("obs_date", rank))) \
        .groupBy("sens_id", "type", "episode").agg(
            F.count("*").alias("n"), F.count_if("over").alias("n_over"), F.max("level").alias("level"))
    return episodes.groupBy("sens_id", "type").agg(
        F.sum("n").alias("n_days"), F.sum("n_over").alias("n_over"), F.max("level").alias("max_level"),
        F.max("n_over").alias("longest_episode")) \
        .join(zones, "sens_id", "left").select(
            F.col("sens_id").alias("sensor_id"), "type", "zone", "n_days", "n_over", "max_level", "longest_episode")


def forecast_levels(levels: DataFrame) -> DataFrame:
    """The level expected on the day after each sensor's last one: the mean of its latest levels.

    The same forecast is made for the last dates that have a level, each from earlier dates only;
    ``model_error`` is its mean absolute error, and ``naive_error`` that of repeating the level
    before. Sensors with fewer than ``LEAST_DATES`` dates are left out."""
    dates = Window.partitionBy("sens_id").orderBy("obs_date")
    earlier = F.avg("level").over(dates.rowsBetween(-FORECAST_DATES, -1))
    latest = F.avg("level").over(dates.rowsBetween(1 - FORECAST_DATES, 0))
    from_end = F.row_number().over(Window.partitionBy("sens_id").orderBy(F.desc("obs_date")))
    checked = F.col("from_end") <= CHECKED_DATES
    return levels.select("sens_id", "obs_date", earlier.alias("expected"), latest.alias("next"), "level",
                         F.lag("level").over(dates).alias("before"), from_end.alias("from_end")) \
        .groupBy("sens_id").agg(
            F.count("*").alias("n"), F.date_add(F.max("obs_date"), 1).alias("forecast_date"),
            F.max(F.when(F.col("from_end") == 1, F.col("next"))).alias("forecast"),
            F.avg(F.when(checked, F.abs(F.col("level") - F.col("before")))).alias("naive_error"),
            F.avg(F.when(checked, F.abs(F.col("level") - F.col("expected")))).alias("model_error")) \
        .where(F.col("n") >= LEAST_DATES).drop("n")
