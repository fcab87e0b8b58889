"""Jobs over the activity table: local time, slots, shares of hours, totals and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.operators import activity as ops
from cityzones.plans.common import LOCAL_ROWS_SQL, WORK_HOUR_SQL, WORKING_DATE_SQL, activity


def activity_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity row with local wall-clock time, date, weekday, slot labels and activity."""
    return ops.activity_local_time(activity(spark, data_dir))


def slot_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per cell and ten-minute local slot, summed over countries."""
    return ops.slot_activity(activity(spark, data_dir))


def rest_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cell's daily activity outside working hours."""
    return ops.rest_hour_share(activity(spark, data_dir))


def carry_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cell's daily activity in the carry hours after midnight."""
    return ops.carry_hour_share(activity(spark, data_dir))


def working_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each local date with rows, marked working or not."""
    return ops.working_day_calendar(activity(spark, data_dir))


def cell_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measure totals per cell."""
    return ops.cell_daily_totals(activity(spark, data_dir))


def country_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure totals per caller country."""
    return ops.country_activity_totals(activity(spark, data_dir))


def measure_mix_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each measure in a cell's activity."""
    return ops.measure_mix_per_cell(activity(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average activity per cell and local hour on working and other days."""
    return ops.hourly_activity_profile(activity(spark, data_dir))


def working_vs_rest_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily activity per cell on working versus other days."""
    return ops.working_vs_rest_day_activity(activity(spark, data_dir))


def top_cells_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest cells of every local date."""
    return ops.top_cells_daily(activity(spark, data_dir))


def peak_slot_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest ten-minute slot of each cell and date."""
    return ops.peak_slot_per_cell(activity(spark, data_dir))


def top_countries_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three countries with most activity in each cell."""
    return ops.top_countries_per_cell(activity(spark, data_dir))


def rolling_7day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity per cell with its trailing seven-day mean."""
    return ops.rolling_7day_activity(activity(spark, data_dir))


def approx_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and the number of caller countries per cell.

    A cell sees a few hundred countries at most, so counting its (cell, country) pairs is exact
    and moves less than a sketch per cell would."""
    pairs = activity(spark, data_dir).groupBy("cell_id", "country_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("cell_id").agg(F.sum("n").alias("n_rows"),
                                        F.count("country_id").alias("approx_countries"))


def approx_top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with most activity rows.

    Country ids are few, so the per-country counts are exact at the cost of a sketch: the
    aggregation combines map-side and shuffles one row per country and partition."""
    counts = activity(spark, data_dir).groupBy("country_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    top = counts.orderBy(F.desc("approx_rows"), F.asc("country_id")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("approx_rows"), F.asc("country_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country_id", "approx_rows")


# Reference SQL for DuckDB (views named after the tables).
ACTIVITY_LOCAL_TIME_SQL = f"""WITH {LOCAL_ROWS_SQL}
SELECT cell_id, epoch_ms, country_id, source_file, local_ts, local_date,
  strftime(local_date, '%A') AS weekday, strftime(local_date, '%m-%d') AS mmdd,
  strftime(local_ts, '%H:%M') AS hhmm, act AS activity
FROM rows"""

SLOT_ACTIVITY_SQL = f"""WITH {LOCAL_ROWS_SQL}
SELECT cell_id, local_date, strftime(local_ts, '%H:%M') AS hhmm, count(*) AS n_rows,
  sum(act) AS activity
FROM rows GROUP BY ALL"""

REST_HOUR_SHARE_SQL = f"""WITH {LOCAL_ROWS_SQL}
SELECT cell_id, local_date,
  sum(CASE WHEN NOT {WORK_HOUR_SQL} THEN act ELSE 0 END) AS rest_activity,
  sum(act) AS total_activity,
  CASE WHEN sum(act) <> 0 THEN sum(CASE WHEN NOT {WORK_HOUR_SQL} THEN act ELSE 0 END) / sum(act) END
    AS rest_share
FROM rows GROUP BY cell_id, local_date"""

CARRY_HOUR_SHARE_SQL = f"""WITH {LOCAL_ROWS_SQL}
SELECT cell_id, local_date,
  sum(CASE WHEN hour(local_ts) < 3 THEN act ELSE 0 END) AS carry_activity,
  sum(act) AS total_activity,
  CASE WHEN sum(act) <> 0 THEN sum(CASE WHEN hour(local_ts) < 3 THEN act ELSE 0 END) / sum(act) END
    AS carry_share
FROM rows GROUP BY cell_id, local_date"""

WORKING_DAY_CALENDAR_SQL = f"""WITH {LOCAL_ROWS_SQL}
SELECT local_date, strftime(local_date, '%A') AS weekday, strftime(local_date, '%m-%d') AS mmdd,
  {WORKING_DATE_SQL} AS is_working, count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM rows GROUP BY local_date"""

_MEASURE_SUMS_SQL = ("sum(coalesce(sms_in, 0)) AS sms_in, sum(coalesce(sms_out, 0)) AS sms_out, "
                     "sum(coalesce(calls_in, 0)) AS calls_in, sum(coalesce(calls_out, 0)) AS calls_out, "
                     "sum(coalesce(internet, 0)) AS internet")
_TOTAL_SQL = "sms_in + sms_out + calls_in + calls_out + internet"

CELL_DAILY_TOTALS_SQL = f"""WITH {LOCAL_ROWS_SQL},
t AS (SELECT cell_id, local_date, count(*) AS n_rows, count(DISTINCT country_id) AS n_countries,
        {_MEASURE_SUMS_SQL} FROM rows GROUP BY cell_id, local_date)
SELECT *, {_TOTAL_SQL} AS total FROM t"""

COUNTRY_ACTIVITY_TOTALS_SQL = f"""WITH
t AS (SELECT country_id, count(*) AS n_rows, count(DISTINCT cell_id) AS n_cells,
        {_MEASURE_SUMS_SQL} FROM activity GROUP BY country_id)
SELECT *, {_TOTAL_SQL} AS total FROM t"""

MEASURE_MIX_PER_CELL_SQL = f"""WITH
t AS (SELECT cell_id, {_MEASURE_SUMS_SQL} FROM activity GROUP BY cell_id),
u AS (SELECT *, {_TOTAL_SQL} AS total FROM t)
SELECT cell_id, total,
  CASE WHEN total <> 0 THEN sms_in / total END AS sms_in_share,
  CASE WHEN total <> 0 THEN sms_out / total END AS sms_out_share,
  CASE WHEN total <> 0 THEN calls_in / total END AS calls_in_share,
  CASE WHEN total <> 0 THEN calls_out / total END AS calls_out_share,
  CASE WHEN total <> 0 THEN internet / total END AS internet_share
FROM u"""

_SPAN_SQL = "local_date BETWEEN DATE '2013-11-01' AND DATE '2013-12-31'"

HOURLY_ACTIVITY_PROFILE_SQL = f"""WITH {LOCAL_ROWS_SQL},
cells AS (SELECT DISTINCT cell_id FROM activity),
hours AS (SELECT range::INTEGER AS hour FROM range(24)),
agg AS (SELECT cell_id, hour(local_ts) AS hour,
          sum(CASE WHEN {WORKING_DATE_SQL} THEN act ELSE 0 END) AS w,
          sum(CASE WHEN NOT {WORKING_DATE_SQL} THEN act ELSE 0 END) AS o
        FROM rows WHERE {_SPAN_SQL} GROUP BY ALL)
SELECT c.cell_id, h.hour, coalesce(a.w, 0) / 40.0 AS working_avg, coalesce(a.o, 0) / 21.0 AS other_avg
FROM cells c CROSS JOIN hours h LEFT JOIN agg a ON a.cell_id = c.cell_id AND a.hour = h.hour"""

WORKING_VS_REST_DAY_ACTIVITY_SQL = f"""WITH {LOCAL_ROWS_SQL},
agg AS (SELECT cell_id,
          sum(CASE WHEN {WORKING_DATE_SQL} THEN act ELSE 0 END) / 40.0 AS working_day_avg,
          sum(CASE WHEN NOT {WORKING_DATE_SQL} THEN act ELSE 0 END) / 21.0 AS other_day_avg
        FROM rows WHERE {_SPAN_SQL} GROUP BY cell_id)
SELECT *, CASE WHEN other_day_avg <> 0 THEN working_day_avg / other_day_avg END AS ratio FROM agg"""

TOP_CELLS_DAILY_SQL = f"""WITH {LOCAL_ROWS_SQL},
d AS (SELECT local_date, cell_id, sum(act) AS activity FROM rows GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY local_date ORDER BY activity DESC, cell_id)
        AS INTEGER) AS rank FROM d)
SELECT local_date, rank, cell_id, activity FROM r WHERE rank <= 10"""

PEAK_SLOT_PER_CELL_SQL = f"""WITH {LOCAL_ROWS_SQL},
s AS (SELECT cell_id, local_date, strftime(local_ts, '%H:%M') AS hhmm, sum(act) AS activity
      FROM rows GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cell_id, local_date ORDER BY activity DESC, hhmm) AS rn,
        sum(activity) OVER (PARTITION BY cell_id, local_date) AS day_activity FROM s)
SELECT cell_id, local_date, hhmm AS peak_hhmm, activity AS peak_activity, day_activity
FROM r WHERE rn = 1"""

TOP_COUNTRIES_PER_CELL_SQL = f"""WITH {LOCAL_ROWS_SQL},
c AS (SELECT cell_id, country_id, sum(act) AS activity FROM rows GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY cell_id ORDER BY activity DESC, country_id)
        AS INTEGER) AS rank, sum(activity) OVER (PARTITION BY cell_id) AS cell_total FROM c)
SELECT cell_id, rank, country_id, activity,
  CASE WHEN cell_total <> 0 THEN activity / cell_total END AS share
FROM r WHERE rank <= 3"""

ROLLING_7DAY_ACTIVITY_SQL = f"""WITH {LOCAL_ROWS_SQL},
d AS (SELECT cell_id, local_date, sum(act) AS daily_total FROM rows WHERE {_SPAN_SQL} GROUP BY ALL),
cells AS (SELECT DISTINCT cell_id FROM d),
dates AS (SELECT CAST(range AS DATE) AS local_date
          FROM range(DATE '2013-11-01', DATE '2014-01-01', INTERVAL 1 DAY)),
dense AS (SELECT c.cell_id, t.local_date, coalesce(d.daily_total, 0.0) AS daily_total
          FROM cells c CROSS JOIN dates t LEFT JOIN d ON d.cell_id = c.cell_id AND d.local_date = t.local_date)
SELECT *, avg(daily_total) OVER (PARTITION BY cell_id ORDER BY local_date
                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM dense"""


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a cell is far busier than usual, such as during events."""
    return ops.activity_anomalies(activity(spark, data_dir))


ACTIVITY_ANOMALIES_SQL = f"""WITH {LOCAL_ROWS_SQL},
dates AS (SELECT local_date, {WORKING_DATE_SQL} AS working FROM (SELECT CAST(range AS DATE) AS local_date
          FROM range(DATE '2013-11-01', DATE '2014-01-01', INTERVAL 1 DAY))),
hours AS (SELECT range AS hour FROM range(24)),
sums AS (SELECT cell_id, local_date, hour(local_ts) AS hour, sum(act) AS activity FROM rows GROUP BY ALL),
filled AS (SELECT c.cell_id, d.local_date, d.working, h.hour, coalesce(s.activity, 0) AS activity
           FROM (SELECT DISTINCT cell_id FROM rows) c CROSS JOIN dates d CROSS JOIN hours h
           LEFT JOIN sums s ON s.cell_id = c.cell_id AND s.local_date = d.local_date AND s.hour = h.hour),
usual AS (SELECT *, avg(activity) OVER w AS usual, stddev_samp(activity) OVER w AS spread
          FROM filled WINDOW w AS (PARTITION BY cell_id, working, hour))
SELECT cell_id, local_date, CAST(hour AS INTEGER) AS hour, activity, usual, spread, (activity - usual) / spread AS score
FROM usual WHERE activity > usual + 3 * spread"""
