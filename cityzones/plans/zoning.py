"""Jobs that classify cells into work, relax and other zones, and reports on the classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.operators import activity as act_ops
from cityzones.operators import zoning as ops
from cityzones.plans.common import (
    CLASSES_SQL, DAILY_SHARES_SQL, LOCAL_ROWS_SQL, WORK_HOUR_SQL, WORKING_DATE_SQL, activity)


def daily_work_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working-hour share of each cell's activity on every working day."""
    return ops.daily_work_share(activity(spark, data_dir))


def mean_work_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of each cell's daily working-hour shares."""
    return ops.mean_work_share(ops.daily_work_share(activity(spark, data_dir)))


def classify_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone class of every cell with activity on working days."""
    return ops.classify_zones(activity(spark, data_dir))


def classify_zones_december(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone classes from December's working days only; the date bounds reach the scan."""
    return ops.classify_zones(activity(spark, data_dir), start="2013-12-01", end="2013-12-31")


def classify_zones_reference_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone classes from per-file shares with the historical per-file edge effects."""
    return ops.classify_zones_reference_edges(activity(spark, data_dir))


def classify_zones_reference_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical classification as it ran: December files, per-file edge effects."""
    return ops.classify_zones_reference_edges(activity(spark, data_dir), file_month=12)


def zone_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each cell's use shifted most, and whether it turned into another zone class."""
    return ops.zone_change_points(ops.daily_work_share(activity(spark, data_dir)))


def class_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per class over a grid of alternative thresholds."""
    return ops.class_threshold_sweep(ops.mean_work_share(ops.daily_work_share(activity(spark, data_dir))))


def weekday_share_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily working-hour share per class and weekday."""
    return ops.weekday_share_profile(ops.daily_work_share(activity(spark, data_dir)))


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily shares per class."""
    return ops.approx_share_quantiles(ops.daily_work_share(activity(spark, data_dir)))


def monthly_zone_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's class from November alone against that from December alone."""
    return ops.monthly_zone_change(ops.daily_work_share(activity(spark, data_dir)))


def weekly_zone_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's zone class per calendar week, to see how stable a zone is."""
    return ops.weekly_zone_classes(ops.daily_work_share(activity(spark, data_dir)))


def zone_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, null means, average mean share and total activity per class; always three rows.

    One scan: rows are summed per (cell, local date) for both the shares and the totals."""
    rows = act_ops.with_local_time(activity(spark, data_dir))
    from cityzones.functions import clock
    working = clock.is_working_date(F.col("local_date"))
    a = act_ops.activity_sum()
    per_day = rows.groupBy("cell_id", "local_date").agg(
        F.sum(a).alias("all_activity"),
        F.sum(F.when(clock.is_working_time(F.col("local_ts")), a).otherwise(0.0)).alias("work_activity"))
    per_day = per_day.withColumn("is_working", working) \
        .withColumn("work_share", ops.share(F.col("work_activity"), F.col("all_activity")))
    per_cell = per_day.groupBy("cell_id").agg(
        F.sum("all_activity").alias("cell_activity"),
        F.count_if("is_working").alias("n_days"),
        F.count_if(F.col("is_working") & F.col("work_share").isNull()).alias("n_null"),
        F.avg(F.when(F.col("is_working"), F.col("work_share"))).alias("_avg")) \
        .where(F.col("n_days") > 0)
    mean = F.when(F.col("n_null") == 0, F.col("_avg"))
    labelled = per_cell.select("cell_activity", mean.alias("mean_share"),
                               ops.zone_of(mean).alias("zone"))
    summary = labelled.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if(F.col("mean_share").isNull()).alias("n_null_mean"),
        F.avg("mean_share").alias("avg_mean_share"), F.sum("cell_activity").alias("total_activity"))
    zones = spark.createDataFrame([(z,) for z in settings.ZONES], "zone string")
    return zones.join(F.broadcast(summary), "zone", "left").select(
        "zone", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
        F.coalesce("n_null_mean", F.lit(0)).cast("bigint").alias("n_null_mean"), "avg_mean_share",
        F.coalesce("total_activity", F.lit(0.0)).alias("total_activity"))


# Reference SQL for DuckDB (views named after the tables).
DAILY_WORK_SHARE_SQL = f"""WITH {LOCAL_ROWS_SQL},{DAILY_SHARES_SQL}
SELECT * FROM daily"""

MEAN_WORK_SHARE_SQL = f"""WITH {LOCAL_ROWS_SQL},{DAILY_SHARES_SQL}
SELECT cell_id, count(*) AS n_days, count(*) FILTER (WHERE work_share IS NULL) AS n_null_days,
  CASE WHEN count(*) FILTER (WHERE work_share IS NULL) = 0 THEN avg(work_share) END AS mean_share
FROM daily GROUP BY cell_id"""

CLASSIFY_ZONES_SQL = f"""WITH {LOCAL_ROWS_SQL},{DAILY_SHARES_SQL},{CLASSES_SQL}
SELECT * FROM classes"""

CLASSIFY_ZONES_DECEMBER_SQL = f"""WITH {LOCAL_ROWS_SQL.replace('rows AS (', 'all_rows AS (', 1)},
rows AS (SELECT * FROM all_rows WHERE local_date BETWEEN DATE '2013-12-01' AND DATE '2013-12-31'),
{DAILY_SHARES_SQL},{CLASSES_SQL}
SELECT * FROM classes"""

_EDGE_SHARES_SQL = """
f AS (SELECT *, max(cell_id) OVER (PARTITION BY source_file) AS max_cell,
        max(epoch_ms) OVER (PARTITION BY source_file, cell_id) AS last_epoch,
        row_number() OVER (PARTITION BY source_file ORDER BY cell_id, epoch_ms, country_id, act) AS rn
      FROM rows {file_filter}),
firsts AS (SELECT source_file, local_date AS first_date FROM f WHERE rn = 1),
weighted AS (
  SELECT f.*, CASE WHEN epoch_ms = last_epoch THEN 0 WHEN rn = 1 THEN 2 ELSE 1 END AS wt
  FROM f JOIN firsts USING (source_file)
  WHERE cell_id <> max_cell AND {first_working}),
per_file AS (
  SELECT source_file, cell_id, sum(wt * act) AS total,
    sum(CASE WHEN {work_hour} THEN wt * act ELSE 0 END) AS work
  FROM weighted GROUP BY ALL),
daily AS (SELECT cell_id, source_file, CASE WHEN total <> 0 THEN work / total END AS work_share
          FROM per_file)"""

CLASSIFY_ZONES_REFERENCE_EDGES_SQL = f"""WITH {LOCAL_ROWS_SQL},{_EDGE_SHARES_SQL.format(
    file_filter='', first_working=WORKING_DATE_SQL.replace('local_date', 'first_date'),
    work_hour=WORK_HOUR_SQL)},{CLASSES_SQL}
SELECT * FROM classes"""

CLASSIFY_ZONES_REFERENCE_REPLAY_SQL = f"""WITH {LOCAL_ROWS_SQL},{_EDGE_SHARES_SQL.format(
    file_filter="WHERE regexp_extract(source_file, '([0-9]{4})-([0-9]{2})-([0-9]{2})\\.txt$', 2) = '12'",
    first_working=WORKING_DATE_SQL.replace('local_date', 'first_date'), work_hour=WORK_HOUR_SQL)},{CLASSES_SQL}
SELECT * FROM classes"""

CLASS_THRESHOLD_SWEEP_SQL = f"""WITH {LOCAL_ROWS_SQL},{DAILY_SHARES_SQL},{CLASSES_SQL},
lowers AS (SELECT range / 100.0 AS lower FROM range(40, 46)),
uppers AS (SELECT range / 100.0 AS upper FROM range(45, 51)),
pairs AS (SELECT CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper
          FROM lowers CROSS JOIN uppers WHERE lower <= upper)
SELECT p.lower, p.upper,
  count(*) FILTER (WHERE c.mean_share > p.upper) AS n_work,
  count(*) FILTER (WHERE c.mean_share < p.lower) AS n_relax,
  count(*) FILTER (WHERE c.mean_share IS NULL OR NOT (c.mean_share > p.upper OR c.mean_share < p.lower))
    AS n_other
FROM pairs p CROSS JOIN classes c GROUP BY p.lower, p.upper"""

WEEKDAY_SHARE_PROFILE_SQL = f"""WITH {LOCAL_ROWS_SQL},{DAILY_SHARES_SQL},{CLASSES_SQL}
SELECT c.zone, strftime(d.local_date, '%A') AS weekday, count(d.work_share) AS n_shares,
  count(*) FILTER (WHERE d.work_share IS NULL) AS n_null, avg(d.work_share) AS avg_share
FROM daily d JOIN classes c USING (cell_id) GROUP BY ALL"""

MONTHLY_ZONE_CHANGE_SQL = f"""WITH {LOCAL_ROWS_SQL},{DAILY_SHARES_SQL},
m AS (SELECT cell_id, month(local_date) AS month,
        CASE WHEN count(*) FILTER (WHERE work_share IS NULL) = 0 THEN avg(work_share) END AS mean_share
      FROM daily WHERE month(local_date) IN (11, 12) GROUP BY ALL),
z AS (SELECT *, CASE WHEN mean_share > 0.47::DOUBLE THEN 'work' WHEN mean_share < 0.43::DOUBLE THEN 'relax'
                     ELSE 'other' END AS zone FROM m),
n AS (SELECT * FROM z WHERE month = 11), d AS (SELECT * FROM z WHERE month = 12)
SELECT coalesce(n.cell_id, d.cell_id) AS cell_id, n.mean_share AS november_mean, n.zone AS november_zone,
  d.mean_share AS december_mean, d.zone AS december_zone,
  CASE WHEN n.zone IS NOT NULL AND d.zone IS NOT NULL THEN n.zone <> d.zone END AS changed
FROM n FULL OUTER JOIN d ON n.cell_id = d.cell_id"""

ZONE_CLASS_SUMMARY_SQL = f"""WITH {LOCAL_ROWS_SQL},{DAILY_SHARES_SQL},{CLASSES_SQL},
totals AS (SELECT cell_id, sum(act) AS cell_activity FROM rows GROUP BY cell_id),
zones AS (SELECT * FROM (VALUES ('work'), ('relax'), ('other')) t(zone)),
s AS (SELECT c.zone, count(*) AS n_cells, count(*) FILTER (WHERE c.mean_share IS NULL) AS n_null_mean,
        avg(c.mean_share) AS avg_mean_share, sum(t.cell_activity) AS total_activity
      FROM classes c JOIN totals t USING (cell_id) GROUP BY c.zone)
SELECT z.zone, coalesce(s.n_cells, 0) AS n_cells, coalesce(s.n_null_mean, 0) AS n_null_mean,
  s.avg_mean_share, coalesce(s.total_activity, 0.0) AS total_activity
FROM zones z LEFT JOIN s USING (zone)"""

WEEKLY_ZONE_CLASSES_SQL = f"""WITH {LOCAL_ROWS_SQL},{DAILY_SHARES_SQL},
w AS (SELECT cell_id, CAST(local_date - CAST(isodow(local_date) - 1 AS INTEGER) AS DATE) AS week_start, count(*) AS n_days,
        CASE WHEN count(*) FILTER (WHERE work_share IS NULL) = 0 THEN avg(work_share) END AS mean_share
      FROM daily GROUP BY ALL)
SELECT *, CASE WHEN mean_share > 0.47::DOUBLE THEN 'work' WHEN mean_share < 0.43::DOUBLE THEN 'relax'
               ELSE 'other' END AS zone
FROM w"""

ZONE_CHANGE_POINTS_SQL = f"""WITH {LOCAL_ROWS_SQL},{DAILY_SHARES_SQL},
d AS (SELECT cell_id, local_date, work_share AS x FROM daily WHERE work_share IS NOT NULL),
splits AS (SELECT a.cell_id, a.local_date, count(*) FILTER (b.local_date < a.local_date) AS n_before,
    count(*) FILTER (b.local_date >= a.local_date) AS n_after,
    avg(b.x) FILTER (b.local_date < a.local_date) AS before_mean, avg(b.x) FILTER (b.local_date >= a.local_date) AS after_mean,
    var_pop(b.x) FILTER (b.local_date < a.local_date) * count(*) FILTER (b.local_date < a.local_date)
      + var_pop(b.x) FILTER (b.local_date >= a.local_date) * count(*) FILTER (b.local_date >= a.local_date) AS b,
    var_pop(b.x) * count(*) AS t
  FROM d a JOIN d b USING (cell_id) GROUP BY a.cell_id, a.local_date),
best AS (SELECT *, CASE WHEN round(t, 9) <> 0 THEN 1 - b / t END AS strength, n_before + n_after AS n FROM splits
  WHERE n_before >= 5 AND n_after >= 5 QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY round(b, 9), local_date) = 1),
zoned AS (SELECT *, CASE WHEN before_mean > 0.47 THEN 'work' WHEN before_mean < 0.43 THEN 'relax' ELSE 'other' END AS before_zone,
    CASE WHEN after_mean > 0.47 THEN 'work' WHEN after_mean < 0.43 THEN 'relax' ELSE 'other' END AS after_zone FROM best)
SELECT cell_id, local_date AS change_date, n_before, n_after, before_mean, after_mean, before_zone, after_zone, strength,
  coalesce(before_zone <> after_zone AND pow(1 - strength, n) < 1 / pow(n, 3), FALSE) AS changed
FROM zoned"""
