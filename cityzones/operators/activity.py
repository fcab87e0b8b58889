"""Steps over telecom activity rows: local time, summed activity and per-cell statistics.

Every aggregation here groups on cell and date keys, so Spark combines rows map-side before the
shuffle; a busy cell costs one partial aggregate per input partition, not one hot task.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.functions import clock


def activity_sum(measures: Iterable[str] = settings.MEASURES) -> Column:
    """Unweighted sum of the measures, a null measure counting as 0."""
    total = None
    for m in measures:
        term = F.coalesce(F.col(m), F.lit(0.0))
        total = term if total is None else total + term
    return total


def with_local_time(activity: DataFrame, tz: str = settings.LOCAL_TZ, shift_ms: int = 0,
                    labels: bool = False) -> DataFrame:
    """Add ``local_ts`` (TIMESTAMP_NTZ) and ``local_date``; with ``labels`` also
    ``weekday``, ``mmdd`` and ``hhmm``."""
    out = activity.withColumn("local_ts", clock.local_ts("epoch_ms", tz, shift_ms)) \
                  .withColumn("local_date", F.to_date("local_ts"))
    if labels:
        out = out.withColumn("weekday", clock.weekday_name(F.col("local_date"))) \
                 .withColumn("mmdd", clock.mmdd(F.col("local_date"))) \
                 .withColumn("hhmm", clock.hhmm(F.col("local_ts")))
    return out


def activity_local_time(activity: DataFrame, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Every activity row with its local time labels and summed activity."""
    return with_local_time(activity, tz, labels=True).select(
        "cell_id", "epoch_ms", "country_id", "source_file", "local_ts", "local_date",
        "weekday", "mmdd", "hhmm", activity_sum().alias("activity"))


def epoch_bounds(start: str, end: str, tz: str = settings.LOCAL_TZ) -> tuple[int, int]:
    """UTC epoch milliseconds of local midnight on ``start`` and on the day after ``end``.

    A filter on these bounds reaches the Parquet scan; the exact local-date test stays after it."""
    zone = ZoneInfo(tz)
    lo = datetime.datetime.combine(datetime.date.fromisoformat(start), datetime.time(), zone)
    hi = datetime.datetime.combine(datetime.date.fromisoformat(end) + datetime.timedelta(days=1),
                                   datetime.time(), zone)
    return int(lo.timestamp() * 1000), int(hi.timestamp() * 1000)


def restrict_local_dates(activity: DataFrame, start: str | None, end: str | None,
                         tz: str = settings.LOCAL_TZ, shift_ms: int = 0) -> DataFrame:
    """Keep rows whose local date lies in [start, end]; a no-op without bounds."""
    if start is None and end is None:
        return activity
    lo, hi = epoch_bounds(start or "1970-01-01", end or "9999-12-30", tz)
    out = activity.where((F.col("epoch_ms") >= lo - shift_ms - 86_400_000)
                         & (F.col("epoch_ms") < hi - shift_ms + 86_400_000))
    d = F.to_date(clock.local_ts("epoch_ms", tz, shift_ms))
    if start is not None:
        out = out.where(d >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(d <= F.lit(end).cast("date"))
    return out


def working_day_calendar(activity: DataFrame, tz: str = settings.LOCAL_TZ,
                         holidays: Iterable[str] = settings.HOLIDAYS) -> DataFrame:
    """One row per local date with rows: weekday, MM-dd, working flag, rows and files."""
    daily = with_local_time(activity.select("epoch_ms", "source_file"), tz) \
        .groupBy("local_date") \
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("source_file").alias("n_files"))
    d = F.col("local_date")
    return daily.select(d, clock.weekday_name(d).alias("weekday"), clock.mmdd(d).alias("mmdd"),
                        clock.is_working_date(d, holidays).alias("is_working"), "n_rows", "n_files")


def slot_activity(activity: DataFrame, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Activity per cell, local date and ten-minute 'HH:mm' slot, summed over countries."""
    return slot_minutes(activity, tz).select(
        "cell_id", "local_date", clock.minute_label(F.col("minute")).alias("hhmm"), "n_rows", "activity")


def slot_minutes(activity: DataFrame, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Activity per cell, local date and slot, the slot as its minute of the day."""
    return with_local_time(activity, tz) \
        .groupBy("cell_id", "local_date", clock.minute_of_day(F.col("local_ts")).alias("minute")) \
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(activity_sum()).alias("activity"))


def hour_share(activity: DataFrame, in_hours: Column, name: str, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Share of each cell's daily activity whose local time satisfies ``in_hours``.

    ``in_hours`` may refer to ``local_ts``; every date takes part."""
    rows = with_local_time(activity, tz).withColumn("activity", activity_sum())
    out = rows.groupBy("cell_id", "local_date").agg(
        F.sum(F.when(in_hours, F.col("activity")).otherwise(0.0)).alias(f"{name}_activity"),
        F.sum("activity").alias("total_activity"))
    return out.withColumn(f"{name}_share", F.when(F.col("total_activity") != 0,
                                                  F.col(f"{name}_activity") / F.col("total_activity")))


def rest_hour_share(activity: DataFrame, tz: str = settings.LOCAL_TZ,
                    work_hours: Iterable[int] = settings.WORK_HOURS) -> DataFrame:
    return hour_share(activity, clock.is_rest_time(F.col("local_ts"), work_hours), "rest", tz)


def carry_hour_share(activity: DataFrame, tz: str = settings.LOCAL_TZ,
                     carry_hours: Iterable[int] = settings.CARRY_HOURS) -> DataFrame:
    return hour_share(activity, clock.is_carry_time(F.col("local_ts"), carry_hours), "carry", tz)


def _measure_sums() -> list[Column]:
    return [F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in settings.MEASURES]


def cell_daily_totals(activity: DataFrame, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Per cell and local date: rows, distinct countries, the five measure sums and their total."""
    rows = with_local_time(activity, tz)
    out = rows.groupBy("cell_id", "local_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("country_id").alias("n_countries"),
        *_measure_sums())
    return out.withColumn("total", activity_sum())


def country_activity_totals(activity: DataFrame) -> DataFrame:
    """Per caller country: rows, distinct cells, the five measure sums and their total."""
    out = activity.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("cell_id").alias("n_cells"),
        *_measure_sums())
    return out.withColumn("total", activity_sum())


def measure_mix_per_cell(activity: DataFrame) -> DataFrame:
    """Share of each measure in a cell's total activity."""
    sums = activity.groupBy("cell_id").agg(*_measure_sums()).withColumn("total", activity_sum())
    shares = [F.when(F.col("total") != 0, F.col(m) / F.col("total")).alias(f"{m}_share")
              for m in settings.MEASURES]
    return sums.select("cell_id", "total", *shares)


def _span_dates(start: str, end: str) -> Column:
    return F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))


def in_span(date: Column, start: str, end: str) -> Column:
    return date.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def day_counts(start: str, end: str, holidays: Iterable[str]) -> tuple[int, int]:
    """Number of working and other dates in the span; a function of the parameters alone."""
    first, last = datetime.date.fromisoformat(start), datetime.date.fromisoformat(end)
    hol = set(holidays)
    n_working = n_other = 0
    day = first
    while day <= last:
        if day.weekday() < 5 and day.strftime("%m-%d") not in hol:
            n_working += 1
        else:
            n_other += 1
        day += datetime.timedelta(days=1)
    return n_working, n_other


def hourly_activity_profile(activity: DataFrame, tz: str = settings.LOCAL_TZ,
                            holidays: Iterable[str] = settings.HOLIDAYS,
                            start: str = settings.SPAN_START, end: str = settings.SPAN_END) -> DataFrame:
    """Average activity per cell and local hour, over the span's working and other dates.

    Dates without rows count as zero, so the divisors are the span's date counts. Every cell with
    any row gets all 24 hours."""
    rows = with_local_time(activity, tz)
    span = in_span(F.col("local_date"), start, end)
    working = clock.is_working_date(F.col("local_date"), holidays)
    act = activity_sum()
    per_hour = rows.groupBy("cell_id", F.hour("local_ts").alias("hour")).agg(
        F.sum(F.when(span & working, act).otherwise(0.0)).alias("working_sum"),
        F.sum(F.when(span & ~working, act).otherwise(0.0)).alias("other_sum"))
    # Every cell gets 24 hours: its (at most 24) hourly sums are gathered into a map and the
    # hours are generated from it, so the raw rows are scanned once and nothing is joined.
    sums = densify(per_hour, "cell_id", "hour", F.sequence(F.lit(0), F.lit(23)),
                   ["working_sum", "other_sum"])
    n_working, n_other = day_counts(start, end, holidays)
    return sums.select(
        "cell_id", F.col("hour").cast("int").alias("hour"),
        F.try_divide(F.coalesce(F.col("working_sum"), F.lit(0.0)), F.lit(float(n_working))).alias("working_avg"),
        F.try_divide(F.coalesce(F.col("other_sum"), F.lit(0.0)), F.lit(float(n_other))).alias("other_avg"))


def densify(df: DataFrame, key: str, position: str, positions: Column, values: list[str]) -> DataFrame:
    """One row per ``key`` and every value of the array ``positions``, with ``values`` taken from
    ``df`` (null where ``df`` has no row). Each key's rows are gathered into a map; a key has
    at most as many rows as there are positions, so the map is bounded."""
    entries = F.map_from_entries(F.collect_list(F.struct(F.col(position), F.struct(*values))))
    gathered = df.groupBy(key).agg(entries.alias("_m"))
    expanded = gathered.select(key, "_m", F.explode(positions).alias(position))
    found = F.col("_m")[F.col(position)]
    return expanded.select(key, position, *[found[v].alias(v) for v in values])


def working_vs_rest_day_activity(activity: DataFrame, tz: str = settings.LOCAL_TZ,
                                 holidays: Iterable[str] = settings.HOLIDAYS,
                                 start: str = settings.SPAN_START,
                                 end: str = settings.SPAN_END) -> DataFrame:
    """Average daily activity per cell on working dates and on other dates of the span."""
    rows = with_local_time(restrict_local_dates(activity, start, end, tz), tz)
    working = clock.is_working_date(F.col("local_date"), holidays)
    act = activity_sum()
    sums = rows.groupBy("cell_id").agg(
        F.sum(F.when(working, act).otherwise(0.0)).alias("working_sum"),
        F.sum(F.when(working, 0.0).otherwise(act)).alias("other_sum"))
    n_working, n_other = day_counts(start, end, holidays)
    out = sums.select(
        "cell_id", F.try_divide(F.col("working_sum"), F.lit(float(n_working))).alias("working_day_avg"),
        F.try_divide(F.col("other_sum"), F.lit(float(n_other))).alias("other_day_avg"))
    return out.withColumn("ratio", F.when(F.col("other_day_avg") != 0,
                                          F.col("working_day_avg") / F.col("other_day_avg")))


def daily_cell_activity(activity: DataFrame, tz: str = settings.LOCAL_TZ) -> DataFrame:
    rows = with_local_time(activity, tz)
    return rows.groupBy("cell_id", "local_date").agg(F.sum(activity_sum()).alias("activity"))


def top_cells_daily(activity: DataFrame, k: int = 10, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """The ``k`` busiest cells of every local date (ties by smaller cell_id).

    The rank filter lets Spark keep only the top rows per date before the window's shuffle."""
    daily = daily_cell_activity(activity, tz)
    w = Window.partitionBy("local_date").orderBy(F.desc("activity"), F.asc("cell_id"))
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("local_date", F.col("rank").cast("int"), "cell_id", "activity")


def peak_slot_per_cell(activity: DataFrame, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """The busiest ten-minute slot of each cell and date, ties to the earliest slot.

    A max over (activity, -minute of day) picks the peak inside the aggregation, with no sort."""
    best = slot_minutes(activity, tz).groupBy("cell_id", "local_date").agg(
        F.max(F.struct(F.col("activity"), (-F.col("minute")).alias("neg_minute"))).alias("peak"),
        F.sum("activity").alias("day_activity"))
    return best.select("cell_id", "local_date",
                       clock.minute_label(-F.col("peak.neg_minute")).alias("peak_hhmm"),
                       F.col("peak.activity").alias("peak_activity"), "day_activity")


def top_countries_per_cell(activity: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` caller countries with most activity in each cell, with their share of it."""
    per = activity.groupBy("cell_id", "country_id").agg(F.sum(activity_sum()).alias("activity"))
    cell_w = Window.partitionBy("cell_id")
    w = cell_w.orderBy(F.desc("activity"), F.asc("country_id"))
    ranked = per.withColumn("cell_total", F.sum("activity").over(cell_w)) \
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "cell_id", F.col("rank").cast("int"), "country_id", "activity",
        F.when(F.col("cell_total") != 0, F.col("activity") / F.col("cell_total")).alias("share"))


def rolling_7day_activity(activity: DataFrame, tz: str = settings.LOCAL_TZ,
                          start: str = settings.SPAN_START, end: str = settings.SPAN_END,
                          days: int = 7) -> DataFrame:
    """Daily activity of each cell over every date of the span, with a trailing mean.

    The mean covers the date and the ``days - 1`` dates before it, from the span's start on."""
    rows = with_local_time(restrict_local_dates(activity, start, end, tz), tz)
    daily = rows.groupBy("cell_id", "local_date").agg(F.sum(activity_sum()).alias("daily_total"))
    filled = densify(daily, "cell_id", "local_date", _span_dates(start, end), ["daily_total"]) \
        .withColumn("daily_total", F.coalesce(F.col("daily_total"), F.lit(0.0)))
    w = Window.partitionBy("cell_id").orderBy("local_date").rowsBetween(-(days - 1), 0)
    return filled.select("cell_id", "local_date", "daily_total",
                         F.avg("daily_total").over(w).alias("rolling_avg"))


def activity_anomalies(activity: DataFrame, tz: str = settings.LOCAL_TZ, holidays: Iterable[str] = settings.HOLIDAYS,
                       start: str = settings.SPAN_START, end: str = settings.SPAN_END, times: float = 3.0) -> DataFrame:
    """Hours in which a cell's activity lies over ``times`` standard deviations above its mean for
    that hour on dates of the same kind (working or not). An hour without rows counts as 0.

    The windows run over hourly sums, at most one per date of the span."""
    rows = with_local_time(restrict_local_dates(activity, start, end, tz), tz)
    hourly = rows.groupBy("cell_id", "local_date", F.hour("local_ts").alias("hour")) \
        .agg(F.sum(activity_sum()).alias("activity")) \
        .withColumn("working", clock.is_working_date(F.col("local_date"), holidays))
    n_working, n_other = day_counts(start, end, holidays)
    n = F.when(F.col("working"), F.lit(n_working)).otherwise(F.lit(n_other))
    alike = Window.partitionBy("cell_id", "hour", "working")
    usual = F.col("usual")
    squares = F.sum((F.col("activity") - usual) ** 2).over(alike) + (n - F.count("*").over(alike)) * usual ** 2
    out = hourly.withColumn("usual", F.sum("activity").over(alike) / n) \
        .withColumn("spread", F.sqrt(F.try_divide(squares, n - 1)))
    return out.where(F.col("activity") > usual + times * F.col("spread")).select(
        "cell_id", "local_date", "hour", "activity", "usual", "spread",
        F.try_divide(F.col("activity") - usual, F.col("spread")).alias("score"))
