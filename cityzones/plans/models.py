"""Model-based jobs over the activity table: land-use clusters and next-day forecasts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.operators import profiles
from cityzones.operators.activity import with_local_time
from cityzones.plans.common import activity


def cell_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cells clustered by the shape of their 24-hour activity profile (k-means)."""
    return profiles.cluster_profiles(profiles.hourly_profiles(activity(spark, data_dir)), k=k)


def local_date_range(rows: DataFrame) -> tuple[datetime.date, datetime.date]:
    """The first and last local date of the rows (one aggregate row), or of the span without any."""
    first, last = with_local_time(rows.select("epoch_ms")).agg(F.min("local_date"), F.max("local_date")).first()
    return first or datetime.date.fromisoformat(settings.SPAN_START), last or datetime.date.fromisoformat(settings.SPAN_END)


def activity_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's activity per local hour forecast for the day after the data's last date."""
    rows = activity(spark, data_dir)
    first, last = local_date_range(rows)
    return profiles.seasonal_forecast(rows, last + datetime.timedelta(days=1), first)


def activity_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out check of the forecast on the data's last date, against persistence."""
    rows = activity(spark, data_dir)
    first, last = local_date_range(rows)
    return profiles.forecast_backtest(rows, last, first)
