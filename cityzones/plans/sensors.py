"""Jobs over sensors and their trusted readings: directory, activity around readings, breaches of
legal limits, forecasts, and a map of every pollutant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.operators import sensors as ops
from cityzones.operators.nearest import nearest_points, weighted_levels
from cityzones.operators.readings import check_readings, clean_readings
from cityzones.plans.common import (CLASSES_SQL, CORNERS_SQL, DAILY_SHARES_SQL, DEC_TEXT_SQL, INT_TEXT_SQL, LOCAL_ROWS_SQL, activity,
                                    classes, corners, legend, readings)
from cityzones.plans.readings import CLEAN_SENSOR_READINGS_SQL

NEAREST_SENSORS = 3


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(check_readings(readings(spark, data_dir)))


def sensor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean entry per sensor from the repeated, conflicting and untidy legend rows."""
    return ops.sensor_directory(legend(spark, data_dir))


def readings_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trusted reading with the telecom activity of the sensor's cell since the one before."""
    cells = ops.sensor_cells(sensor_directory(spark, data_dir), corners(spark, data_dir))
    return ops.readings_with_activity(_clean(spark, data_dir), cells, activity(spark, data_dir))


def daily_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which each sensor exceeds the legal limit of its pollutant, with its zone class."""
    directory = sensor_directory(spark, data_dir)
    zones = ops.sensor_cells(directory, corners(spark, data_dir)).join(classes(spark, data_dir), "cell_id").select("sens_id", "zone")
    return ops.limit_breaches(ops.daily_levels(_clean(spark, data_dir)), directory, zones)


def pollution_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's level expected on the day after its data ends, with the errors of such forecasts."""
    return ops.forecast_levels(ops.daily_levels(_clean(spark, data_dir)))


def cell_pollution_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level of every pollutant in every grid cell, estimated from the nearest sensors."""
    levels = _clean(spark, data_dir).groupBy(F.col("sens_id").alias("sensor_id")).agg(F.avg("value").alias("level"))
    sensors = sensor_directory(spark, data_dir).join(levels, "sensor_id").select(
        F.col("sensor_id").alias("point_id"), F.col("longitude").alias("lon"), F.col("latitude").alias("lat"), "type", "uom", "level") \
        .dropna().checkpoint()
    centre = [(sum(F.col(f"{axis}{i}") for i in range(1, 5)) / 4).alias(axis) for axis in ("lon", "lat")]
    places = corners(spark, data_dir).select(F.col("cell_id").alias("place_id"), *centre)
    near = nearest_points(places, sensors, ["type", "uom"], NEAREST_SENSORS)
    return weighted_levels(near.join(sensors.select("point_id", "level"), "point_id"), ["type", "uom"]).select(
        F.col("place_id").alias("cell_id"), "type", "uom", "value", F.col("n_points").alias("n_sensors"), "nearest_id", "nearest_m")


# Reference SQL for DuckDB (views named after the tables).
_TIDY = "trim(regexp_replace(nfc_normalize({c}), '[ \\t\\n\\v\\f\\r]+', ' ', 'g'))"
DIRECTORY_SQL = f"""tidy AS (
  SELECT {INT_TEXT_SQL.format(c='sensor_id')} AS sensor_id,
    {_TIDY.format(c='street')} AS street, {_TIDY.format(c='type')} AS type,
    replace({_TIDY.format(c='uom')}, chr(956), chr(181)) AS uom, {_TIDY.format(c='time_int')} AS time_int,
    {DEC_TEXT_SQL.format(c="replace(latitude, ',', '.')")} AS latitude,
    {DEC_TEXT_SQL.format(c="replace(longitude, ',', '.')")} AS longitude
  FROM sensor_legend),
entries AS (SELECT *, count(*) AS n FROM tidy WHERE sensor_id IS NOT NULL GROUP BY ALL),
directory AS (
  SELECT sensor_id, street, latitude, longitude, type, uom, time_int,
    CAST(sum(n) OVER (PARTITION BY sensor_id) AS BIGINT) AS n_rows, count(*) OVER (PARTITION BY sensor_id) AS n_entries
  FROM entries
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY latitude IS NOT NULL AND longitude IS NOT NULL DESC, n DESC,
    street DESC NULLS LAST, type DESC NULLS LAST, uom DESC NULLS LAST, time_int DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1)"""
_CLEAN_SQL = f"clean AS ({CLEAN_SENSOR_READINGS_SQL})"
_SENSOR_CELLS_SQL = f"""{CORNERS_SQL},
sensor_cells AS (SELECT sensor_id AS sens_id, min(cell_id) AS cell_id FROM directory JOIN corners
  ON longitude > lon1 AND longitude < lon3 AND latitude > lat3 AND latitude < lat1 GROUP BY sensor_id)"""
_LEVELS_SQL = """levels AS (SELECT sens_id, CAST(obs_ts AS DATE) AS obs_date, avg(value) AS level FROM clean
  WHERE obs_ts >= DATE '2013-11-01' AND obs_ts < DATE '2014-01-01' GROUP BY ALL)"""

SENSOR_DIRECTORY_SQL = f"WITH {DIRECTORY_SQL} SELECT * FROM directory"

READINGS_WITH_ACTIVITY_SQL = f"""WITH {DIRECTORY_SQL},{_SENSOR_CELLS_SQL},{_CLEAN_SQL},{LOCAL_ROWS_SQL},
slots AS (SELECT cell_id, local_ts, sum(act) AS act, count(*) AS n FROM rows GROUP BY ALL),
r AS (SELECT sens_id, obs_ts, value, cell_id, lag(obs_ts) OVER (PARTITION BY sens_id ORDER BY obs_ts) AS prev_ts
      FROM clean JOIN sensor_cells USING (sens_id))
SELECT r.sens_id, r.obs_ts, r.value, r.cell_id, r.prev_ts,
  CASE WHEN r.prev_ts IS NOT NULL THEN CAST(coalesce(sum(s.n), 0) AS BIGINT) END AS n_rows,
  CASE WHEN r.prev_ts IS NOT NULL THEN coalesce(sum(s.act), 0) END AS activity
FROM r LEFT JOIN slots s ON s.cell_id = r.cell_id AND s.local_ts >= r.prev_ts AND s.local_ts < r.obs_ts
GROUP BY r.sens_id, r.obs_ts, r.value, r.cell_id, r.prev_ts"""

DAILY_LIMIT_BREACHES_SQL = f"""WITH {DIRECTORY_SQL},{_SENSOR_CELLS_SQL},{_CLEAN_SQL},{_LEVELS_SQL},
{LOCAL_ROWS_SQL},{DAILY_SHARES_SQL},{CLASSES_SQL},
days AS (SELECT sens_id, type, obs_date, level, level > (CASE lower(type) WHEN 'pm10' THEN 50 ELSE 125 END) AS is_over
  FROM levels JOIN directory ON sensor_id = sens_id WHERE lower(type) IN ('pm10', 'biossido di zolfo')),
streaks AS (SELECT sens_id, max(n) AS n FROM (
  SELECT a.sens_id, a.obs_date, count(*) AS n FROM days a JOIN days b
    ON b.sens_id = a.sens_id AND b.is_over AND b.obs_date >= a.obs_date AND NOT EXISTS (
      SELECT 1 FROM range(DATE '2013-11-01', DATE '2014-01-01', INTERVAL 1 DAY) d(day)
      WHERE day >= a.obs_date AND day <= b.obs_date AND day NOT IN (SELECT obs_date FROM days c WHERE c.sens_id = a.sens_id AND c.is_over))
  WHERE a.is_over GROUP BY ALL) GROUP BY sens_id)
SELECT d.sens_id AS sensor_id, d.type, any_value(c.zone) AS zone, count(*) AS n_days, count(*) FILTER (is_over) AS n_over,
  max(level) AS max_level, coalesce(any_value(s.n), 0) AS longest_episode
FROM days d LEFT JOIN streaks s USING (sens_id) LEFT JOIN sensor_cells USING (sens_id) LEFT JOIN classes c USING (cell_id)
GROUP BY d.sens_id, d.type"""

CELL_POLLUTION_MAP_SQL = f"""WITH {DIRECTORY_SQL},{CORNERS_SQL},{_CLEAN_SQL},
s AS (SELECT sensor_id, latitude, longitude, type, uom, avg(value) AS level FROM directory JOIN clean ON sens_id = sensor_id
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND type IS NOT NULL AND uom IS NOT NULL GROUP BY ALL),
c AS (SELECT cell_id, (lon1 + lon2 + lon3 + lon4) / 4 AS lon, (lat1 + lat2 + lat3 + lat4) / 4 AS lat FROM corners),
d AS (SELECT cell_id, type, uom, sensor_id, level, 2 * 6371000 * asin(sqrt(pow(sin(radians(latitude - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2))) AS m FROM c CROSS JOIN s),
n AS (SELECT *, row_number() OVER (PARTITION BY cell_id, type, uom ORDER BY m, sensor_id) AS k FROM d QUALIFY k <= 3)
SELECT cell_id, type, uom, coalesce(max(level) FILTER (k = 1 AND m = 0), sum(level / nullif(m * m, 0)) / sum(1 / nullif(m * m, 0))) AS value,
  CAST(count(*) AS INTEGER) AS n_sensors, max(sensor_id) FILTER (k = 1) AS nearest_id, min(m) AS nearest_m
FROM n GROUP BY cell_id, type, uom"""
