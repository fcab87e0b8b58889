"""Raw sensor readings made trustworthy: one value per sensor and time, and a reporting calendar."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.functions import clock
from cityzones.functions.text import parse_decimal, parse_integer, strip_ws
from cityzones.operators.activity import in_span
from cityzones.operators.pollution import parse_readings, type_legend


def check_readings(readings: DataFrame) -> DataFrame:
    """Every raw row with its typed ``id``, ``obs_ts`` and ``number``, and a ``reason`` (null when
    the row is usable).

    A usable row carries the sensor id of its file, a valid time and a number of at least 0, whose
    fraction may follow a point or a comma."""
    sensor = parse_integer(F.col("sens_id"))
    of_file = F.regexp_extract(strip_ws(F.col("file_name")), r"^mi_pollution_([0-9]+)\.csv\z", 1).try_cast("bigint")
    time = clock.reading_time(strip_ws(F.col("obs_time")))
    number = parse_decimal(F.translate("val", ",", "."))
    reason = F.when(sensor.isNull(), "bad sens_id") \
        .when(~sensor.eqNullSafe(of_file), "sens_id of another file") \
        .when(time.isNull(), "bad obs_time") \
        .when(number.isNull(), "val is no number") \
        .when(number < 0, "negative val")
    return readings.select("*", sensor.alias("id"), time.alias("obs_ts"), number.alias("number"), reason.alias("reason"))


def clean_readings(checked: DataFrame) -> DataFrame:
    """One row per sensor and time: its usable rows, and the mean of their distinct numbers."""
    numbers = checked.where("reason is null").groupBy("id", "obs_ts", "number").agg(F.count("*").alias("n"))
    return numbers.groupBy(F.col("id").alias("sens_id"), "obs_ts").agg(
        F.sum("n").alias("n_rows"), F.avg("number").alias("value"))


def readings_calendar(readings: DataFrame, legend: DataFrame, start: str = settings.SPAN_START,
                      end: str = settings.SPAN_END, holidays: Iterable[str] = settings.HOLIDAYS) -> DataFrame:
    """Rows and numbers that every sensor reported on each date of the span; a date without a
    number is a gap.

    Sensors come from the readings and the legend, so one that never reports has gaps only."""
    date = F.to_date(clock.reading_time(F.col("obs_time")))
    counts = parse_readings(readings).groupBy("sens_id", F.when(in_span(date, start, end), date).alias("obs_date")) \
        .agg(F.count("*").alias("n_rows"), F.count("val").alias("n_values"))
    listed = type_legend(legend).where("sensor_id is not null").select(
        F.col("sensor_id").alias("sens_id"), F.lit(None).cast("date").alias("obs_date"),
        F.lit(0).cast("long").alias("n_rows"), F.lit(0).cast("long").alias("n_values"))
    # A sensor has at most one entry per date of the span.
    entry = F.when(F.col("obs_date").isNotNull(), F.struct("obs_date", F.struct("n_rows", "n_values")))
    dates = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    days = counts.union(listed).groupBy("sens_id").agg(F.map_from_entries(F.collect_list(entry)).alias("on")) \
        .select("sens_id", "on", F.explode(dates).alias("obs_date"))
    found = F.col("on")[F.col("obs_date")]
    n_values = F.coalesce(found["n_values"], F.lit(0).cast("long"))
    return days.select("sens_id", "obs_date", clock.is_working_date(F.col("obs_date"), holidays).alias("is_working"),
                       F.coalesce(found["n_rows"], F.lit(0).cast("long")).alias("n_rows"),
                       n_values.alias("n_values"), (n_values == 0).alias("is_gap"))
