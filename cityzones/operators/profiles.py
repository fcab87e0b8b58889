"""Cell activity profiles: land-use clusters beyond the three classes, and next-day forecasts.

Profiles are built by one aggregation to (cell, local hour) and a pivot over the 24 known hour
values; k-means runs in Spark MLlib, so training is distributed over the cells.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.functions import clock
from cityzones.operators.activity import (
    activity_sum, day_counts, densify, restrict_local_dates, with_local_time)

HOURS = list(range(24))


def hourly_profiles(activity: DataFrame, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Per cell: total activity and the share of it in each local hour (h00 .. h23)."""
    per_hour = with_local_time(activity, tz).groupBy("cell_id", F.hour("local_ts").alias("hour")) \
        .agg(F.sum(activity_sum()).alias("activity"))
    wide = per_hour.groupBy("cell_id").pivot("hour", HOURS).agg(F.first("activity"))
    total = None
    for h in HOURS:
        term = F.coalesce(F.col(str(h)), F.lit(0.0))
        total = term if total is None else total + term
    wide = wide.withColumn("total", total)
    shares = [F.coalesce(F.try_divide(F.col(str(h)), F.col("total")), F.lit(0.0)).alias(f"h{h:02d}")
              for h in HOURS]
    return wide.select("cell_id", "total", *shares)


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50,
                     work_hours: Iterable[int] = settings.WORK_HOURS) -> DataFrame:
    """k-means clusters of the hourly share profiles, with each cell's peak hour and the share
    of its activity in working hours."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cols = [f"h{h:02d}" for h in HOURS]
    features = VectorAssembler(inputCols=cols, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    peak = F.array_position(F.array(*[F.col(c) for c in cols]),
                            F.array_max(F.array(*[F.col(c) for c in cols]))) - 1
    work = None
    for h in work_hours:
        work = F.col(f"h{h:02d}") if work is None else work + F.col(f"h{h:02d}")
    return clustered.select("cell_id", F.col("cluster").cast("int"), peak.cast("int").alias("peak_hour"),
                            work.alias("work_hour_share"), "total")


def hourly_totals_on(activity: DataFrame, day: datetime.date, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Per cell and local hour, the activity on one date; the date reaches the scan."""
    rows = with_local_time(restrict_local_dates(activity, day.isoformat(), day.isoformat(), tz), tz)
    return rows.groupBy("cell_id", F.hour("local_ts").alias("hour")) \
        .agg(F.sum(activity_sum()).alias("activity"))


def seasonal_forecast(activity: DataFrame, target: datetime.date,
                      first: datetime.date = datetime.date.fromisoformat(settings.SPAN_START),
                      tz: str = settings.LOCAL_TZ, holidays: Iterable[str] = settings.HOLIDAYS) -> DataFrame:
    """Forecast of each cell's activity per local hour on ``target``: the mean of that hour over
    all dates from ``first`` to the day before of the same kind (working or not) as ``target``.

    A date without rows counts as zero. Every cell with any row in that time gets its 24 hours."""
    last = target - datetime.timedelta(days=1)
    rows = with_local_time(restrict_local_dates(activity, first.isoformat(), last.isoformat(), tz), tz)
    target_works = day_counts(target.isoformat(), target.isoformat(), holidays)[0] == 1
    n_working, n_other = day_counts(first.isoformat(), last.isoformat(), holidays)
    n_days = n_working if target_works else n_other
    same_kind = clock.is_working_date(F.col("local_date"), holidays) == F.lit(target_works)
    sums = rows.groupBy("cell_id", F.hour("local_ts").alias("hour")).agg(
        F.sum(F.when(same_kind, activity_sum()).otherwise(0.0)).alias("s"))
    dense = densify(sums, "cell_id", "hour", F.sequence(F.lit(0), F.lit(23)), ["s"])
    return dense.select(
        "cell_id", F.lit(target).alias("forecast_date"), F.col("hour").cast("int"),
        (F.coalesce(F.col("s"), F.lit(0.0)) / F.lit(float(max(n_days, 1)))).alias("forecast"),
        F.lit(n_days).cast("int").alias("n_history_days"))


def naive_forecast(activity: DataFrame, target: datetime.date, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Persistence baseline: the previous date's activity in the same hour."""
    return hourly_totals_on(activity, target - datetime.timedelta(days=1), tz) \
        .withColumnRenamed("activity", "forecast")


def forecast_backtest(activity: DataFrame, target: datetime.date,
                      first: datetime.date = datetime.date.fromisoformat(settings.SPAN_START),
                      tz: str = settings.LOCAL_TZ,
                      holidays: Iterable[str] = settings.HOLIDAYS) -> DataFrame:
    """Mean absolute error on a held-out date of the seasonal forecast and of the persistence
    baseline, over the cells and hours of the seasonal forecast (missing actuals as zero)."""
    actual = hourly_totals_on(activity, target, tz).select("cell_id", "hour", F.col("activity").alias("y"))
    seasonal = seasonal_forecast(activity, target, first, tz, holidays) \
        .select("cell_id", "hour", F.col("forecast").alias("f_seasonal"))
    naive = naive_forecast(activity, target, tz).select("cell_id", "hour", F.col("forecast").alias("f_naive"))
    j = seasonal.join(actual, ["cell_id", "hour"], "left").join(naive, ["cell_id", "hour"], "left")
    y = F.coalesce(F.col("y"), F.lit(0.0))
    return j.agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(F.col("f_seasonal") - y)).alias("mae_seasonal"),
                 F.avg(F.abs(F.coalesce(F.col("f_naive"), F.lit(0.0)) - y)).alias("mae_naive"))
