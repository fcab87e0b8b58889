"""Jobs over the raw sensor readings: trusted values, and which sensors report when."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cityzones.operators import readings as ops
from cityzones.plans.common import DEC_TEXT_SQL, INT_TEXT_SQL, LEGEND_SQL, READINGS_SQL, WORKING_DATE_SQL, legend, readings
from cityzones.session import scratch_path


def clean_sensor_readings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One trusted value per sensor and time, written to ``<out_root>/readings`` (a new scratch
    folder by default). Unusable rows go to ``<out_root>/quarantine`` as they are, with a reason."""
    root = out_root or scratch_path(spark, "readings")
    raw = readings(spark, data_dir)
    checked = ops.check_readings(raw).persist(StorageLevel.DISK_ONLY)
    try:
        ops.clean_readings(checked).write.mode("overwrite").parquet(f"{root}/readings")
        checked.where("reason is not null").select(*raw.columns, "reason").write.mode("overwrite") \
            .parquet(f"{root}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{root}/readings")


def sensor_readings_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and date of the span, with gaps marked."""
    return ops.readings_calendar(readings(spark, data_dir), legend(spark, data_dir))


# Reference SQL for DuckDB (views named after the tables).
_TIME_RE = "[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}"

CLEAN_SENSOR_READINGS_SQL = f"""WITH
r AS (SELECT {INT_TEXT_SQL.format(c='sens_id')} AS sens_id,
        TRY_CAST(regexp_extract(trim(file_name), '^mi_pollution_([0-9]+)\\.csv$', 1) AS BIGINT) AS file_sensor,
        CASE WHEN regexp_full_match(trim(obs_time), '{_TIME_RE}')
          THEN try_strptime(trim(obs_time), '%Y/%m/%d %H:%M') END AS obs_ts,
        {DEC_TEXT_SQL.format(c="replace(val, ',', '.')")} AS number
      FROM sensor_readings),
d AS (SELECT sens_id, obs_ts, number, count(*) AS n FROM r
      WHERE sens_id = file_sensor AND obs_ts IS NOT NULL AND number >= 0 GROUP BY ALL)
SELECT sens_id, obs_ts, sum(n) AS n_rows, avg(number) AS value FROM d GROUP BY sens_id, obs_ts"""

SENSOR_READINGS_CALENDAR_SQL = f"""WITH {LEGEND_SQL},{READINGS_SQL},
sensors AS (SELECT sens_id FROM readings UNION SELECT sensor_id FROM legend WHERE sensor_id IS NOT NULL),
dates AS (SELECT CAST(range AS DATE) AS local_date FROM range(DATE '2013-11-01', DATE '2014-01-01', INTERVAL 1 DAY)),
dated AS (SELECT sens_id, val, CAST(try_strptime(obs_time, '%Y/%m/%d %H:%M') AS DATE) AS local_date FROM readings
          WHERE regexp_full_match(obs_time, '{_TIME_RE}')),
counts AS (SELECT sens_id, local_date, count(*) AS n_rows, count(val) AS n_values FROM dated GROUP BY ALL)
SELECT s.sens_id, d.local_date AS obs_date, {WORKING_DATE_SQL.replace('local_date', 'd.local_date')} AS is_working,
  coalesce(n_rows, 0) AS n_rows, coalesce(n_values, 0) AS n_values, coalesce(n_values, 0) = 0 AS is_gap
FROM sensors s CROSS JOIN dates d LEFT JOIN counts c ON c.sens_id = s.sens_id AND c.local_date = d.local_date"""
