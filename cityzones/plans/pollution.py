"""Jobs over the sensors: typed inputs, sensor means and the zone pollution reports.

The reports read the activity and grid tables to build the zone cells in the same run, read the
legend and readings as text with declared schemas, and read only readings of legend sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.operators import grid
from cityzones.operators import pollution as ops
from cityzones.plans.common import (
    LEGEND_SQL, READINGS_SQL, ZONE_CELLS_SQL, classes, corners, legend, readings, zone_cells)


def type_sensor_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor legend with named, typed columns."""
    return ops.type_legend(legend(spark, data_dir))


def type_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the legend's sensors."""
    return ops.type_readings(readings(spark, data_dir), legend(spark, data_dir))


def sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per sensor, readings without a number counting as zero."""
    return ops.sensor_means(ops.parse_readings(readings(spark, data_dir)))


def sensor_means_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per sensor over the readings that hold a number."""
    return ops.sensor_means_skip_nulls(ops.parse_readings(readings(spark, data_dir)))


def approx_sensor_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median reading per sensor."""
    return ops.approx_sensor_median(ops.parse_readings(readings(spark, data_dir)))


def sensor_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per sensor and local date of the reading."""
    return ops.sensor_daily_means(ops.parse_readings(readings(spark, data_dir)))


def _work_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_cells(spark, data_dir).where(F.col("zone") == "work").drop("zone")


def locate_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-zone cells that contain each legend sensor."""
    return ops.locate_sensors(_work_cells(spark, data_dir), legend(spark, data_dir))


def zone_pollution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor in a work-zone cell with its mean reading."""
    return ops.pollution_report(_work_cells(spark, data_dir), legend(spark, data_dir),
                                sensor_means(spark, data_dir))


def zone_pollution_report_reference_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work-zone report with the historical containment test (no north bound)."""
    return ops.pollution_report(_work_cells(spark, data_dir), legend(spark, data_dir),
                                sensor_means(spark, data_dir), reference_bounds=True)


def zone_pollution_report_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work-zone report with means over readings that hold a number."""
    return ops.pollution_report(_work_cells(spark, data_dir), legend(spark, data_dir),
                                sensor_means_skip_nulls(spark, data_dir))


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred rows of the work-zone report in a repeatable order."""
    return ops.report_preview(zone_pollution_report(spark, data_dir))


def class_pollution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor in a cell of any class, with the class and its mean reading."""
    return ops.pollution_report(zone_cells(spark, data_dir), legend(spark, data_dir),
                                sensor_means(spark, data_dir))


def zone_mean_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of sensor means per class and pollutant type."""
    return ops.zone_mean_pollution(class_pollution_report(spark, data_dir))


def zone_pollution_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-zone sensors ranked by mean reading within each pollutant type."""
    return ops.zone_pollution_rank(zone_pollution_report(spark, data_dir))


def sensor_cell_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every placed legend row with the cell containing it, the cell's class and an edge flag."""
    placed = ops.placed_legend(legend(spark, data_dir))
    keys = ["sensor_id", "latitude", "longitude"]
    found = grid.assign_points(placed, corners(spark, data_dir), keys)
    cls = classes(spark, data_dir).select("cell_id", "zone")
    per_point = found.join(cls, "cell_id", "left")
    return placed.select(*keys).join(per_point, keys) \
        .select(*keys, "cell_id", "zone", "on_edge")


def sensor_coverage_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per class, those holding an assigned sensor, and distinct sensors; three rows."""
    cells = zone_cells(spark, data_dir).select("zone", F.col("id").alias("cell_id"))
    assigned = sensor_cell_assignment(spark, data_dir).where(F.col("cell_id").isNotNull()) \
        .select("cell_id", "sensor_id")
    per_cell = cells.join(assigned, "cell_id", "left").groupBy("zone", "cell_id").agg(
        F.count("sensor_id").alias("n"))
    per_zone = per_cell.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if(F.col("n") > 0).alias("n_cells_with_sensor"))
    sensors = cells.join(assigned, "cell_id").groupBy("zone") \
        .agg(F.countDistinct("sensor_id").alias("n_sensors"))
    zones = spark.createDataFrame([(z,) for z in settings.ZONES], "zone string")
    return zones.join(F.broadcast(per_zone), "zone", "left").join(F.broadcast(sensors), "zone", "left") \
        .select("zone", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                          for c in ("n_cells", "n_cells_with_sensor", "n_sensors")])


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sensor_pairs(sensor_cell_assignment(spark, data_dir), legend(spark, data_dir),
                            ops.sensor_means(ops.parse_readings(readings(spark, data_dir))),
                            classes(spark, data_dir))


def pollution_activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of sensor means with their cell's working-hour share, per type."""
    return ops.pollution_activity_correlation(_pairs(spark, data_dir))


def pollution_activity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of sensor means on their cell's working-hour share, per type."""
    return ops.pollution_activity_regression(_pairs(spark, data_dir))


# Reference SQL for DuckDB (views named after the tables).
_PLACED_SQL = "placed AS (SELECT * FROM legend WHERE sensor_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)"
_LEGEND_READINGS_SQL = """legend_readings AS (
  SELECT * FROM readings WHERE sens_id IN (SELECT sensor_id FROM legend WHERE sensor_id IS NOT NULL))"""
_MEANS_SQL = """means AS (SELECT sens_id, count(*) AS n_rows, coalesce(sum(val), 0.0) / count(*) AS value
          FROM legend_readings GROUP BY sens_id)"""
_SKIP_MEANS_SQL = """means AS (SELECT sens_id, count(*) AS n_rows, count(val) AS n_values, avg(val) AS value
          FROM legend_readings GROUP BY sens_id)"""
_STRICT_SQL = "p.longitude > z.lon1 AND p.longitude < z.lon3 AND p.latitude > z.lat3 AND p.{north} < z.lat1"
_REPORT_BASE_SQL = f"""WITH {ZONE_CELLS_SQL},{LEGEND_SQL},{READINGS_SQL},{_PLACED_SQL},{_LEGEND_READINGS_SQL},"""


def _report_sql(means_sql: str, zone_filter: str, north: str = "latitude", with_zone: bool = False) -> str:
    zone_col = "z.zone, " if with_zone else ""
    return f"""{_REPORT_BASE_SQL}{means_sql}
SELECT {zone_col}z.id, p.sensor_id, p.street, p.type, p.uom, m.value
FROM zone_cells z JOIN placed p ON {_STRICT_SQL.format(north=north)}
JOIN means m ON m.sens_id = p.sensor_id
WHERE {zone_filter} AND m.value IS NOT NULL"""


TYPE_SENSOR_LEGEND_SQL = f"""WITH {LEGEND_SQL}
SELECT * FROM legend"""

TYPE_SENSOR_READINGS_SQL = f"""WITH {LEGEND_SQL},{READINGS_SQL},{_LEGEND_READINGS_SQL}
SELECT sens_id, val, file_name FROM legend_readings"""

SENSOR_MEANS_SQL = f"""WITH {READINGS_SQL}
SELECT sens_id, count(*) AS n_rows, coalesce(sum(val), 0.0) / count(*) AS value
FROM readings GROUP BY sens_id"""

SENSOR_MEANS_SKIP_NULLS_SQL = f"""WITH {READINGS_SQL}
SELECT sens_id, count(*) AS n_rows, count(val) AS n_values, avg(val) AS value
FROM readings GROUP BY sens_id"""

SENSOR_DAILY_MEANS_SQL = f"""WITH {READINGS_SQL},
dated AS (SELECT *, CAST(try_strptime(obs_time, '%Y/%m/%d %H:%M') AS DATE) AS obs_date FROM readings
          WHERE regexp_full_match(obs_time, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}'))
SELECT sens_id, obs_date, count(*) AS n_rows, coalesce(sum(val), 0.0) / count(*) AS value
FROM dated WHERE obs_date IS NOT NULL GROUP BY ALL"""

LOCATE_SENSORS_SQL = f"""WITH {ZONE_CELLS_SQL},{LEGEND_SQL},{_PLACED_SQL}
SELECT z.id, p.sensor_id, p.street, p.type, p.uom
FROM zone_cells z JOIN placed p ON {_STRICT_SQL.format(north='latitude')}
WHERE z.zone = 'work'"""

ZONE_POLLUTION_REPORT_SQL = _report_sql(_MEANS_SQL, "z.zone = 'work'")
ZONE_POLLUTION_REPORT_REFERENCE_BOUNDS_SQL = _report_sql(_MEANS_SQL, "z.zone = 'work'", north="longitude")
ZONE_POLLUTION_REPORT_SKIP_NULLS_SQL = _report_sql(_SKIP_MEANS_SQL, "z.zone = 'work'")
CLASS_POLLUTION_REPORT_SQL = _report_sql(_MEANS_SQL, "TRUE", with_zone=True)

REPORT_PREVIEW_SQL = f"""WITH r AS ({ZONE_POLLUTION_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, sensor_id NULLS FIRST, street NULLS FIRST,
         type NULLS FIRST, uom NULLS FIRST, value NULLS FIRST) AS INTEGER) AS rank, *
FROM r ORDER BY rank LIMIT 100"""

ZONE_MEAN_POLLUTION_SQL = f"""WITH r AS ({CLASS_POLLUTION_REPORT_SQL}),
s AS (SELECT DISTINCT ON (zone, trim(type, ' \t\n\r\f'), sensor_id) zone,
        trim(type, ' \t\n\r\f') AS type, sensor_id, value FROM r)
SELECT zone, type, count(*) AS n_sensors, avg(value) AS mean_value, min(value) AS min_value,
  max(value) AS max_value
FROM s GROUP BY zone, type"""

ZONE_POLLUTION_RANK_SQL = f"""WITH r AS ({ZONE_POLLUTION_REPORT_SQL}),
t AS (SELECT DISTINCT trim(type, ' \t\n\r\f') AS type, sensor_id, value FROM r),
n AS (SELECT type, count(DISTINCT sensor_id) AS n_in_type FROM t GROUP BY type)
SELECT t.type, t.sensor_id, t.value,
  CAST(dense_rank() OVER (PARTITION BY t.type ORDER BY t.value DESC) AS INTEGER) AS rank, n.n_in_type
FROM t JOIN n USING (type)"""

_ASSIGNMENT_SQL = f"""{ZONE_CELLS_SQL},{LEGEND_SQL},{_PLACED_SQL},
assignment AS (
  SELECT p.sensor_id, p.latitude, p.longitude,
    (SELECT min(g.cell_id) FROM corners g WHERE p.longitude > g.lon1 AND p.longitude < g.lon3
       AND p.latitude > g.lat3 AND p.latitude < g.lat1) AS cell_id,
    EXISTS (SELECT 1 FROM corners g WHERE p.longitude >= g.lon1 AND p.longitude <= g.lon3
       AND p.latitude >= g.lat3 AND p.latitude <= g.lat1) AS in_closed
  FROM placed p)"""

SENSOR_CELL_ASSIGNMENT_SQL = f"""WITH {_ASSIGNMENT_SQL}
SELECT a.sensor_id, a.latitude, a.longitude, a.cell_id, c.zone,
  (a.cell_id IS NULL AND a.in_closed) AS on_edge
FROM assignment a LEFT JOIN classes c ON c.cell_id = a.cell_id"""

SENSOR_COVERAGE_PER_CLASS_SQL = f"""WITH {_ASSIGNMENT_SQL},
zones AS (SELECT * FROM (VALUES ('work'), ('relax'), ('other')) t(zone)),
s AS (SELECT z.zone, count(DISTINCT z.id) AS n_cells,
        count(DISTINCT z.id) FILTER (WHERE a.sensor_id IS NOT NULL) AS n_cells_with_sensor,
        count(DISTINCT a.sensor_id) AS n_sensors
      FROM zone_cells z LEFT JOIN assignment a ON a.cell_id = z.id GROUP BY z.zone)
SELECT zones.zone, coalesce(n_cells, 0) AS n_cells, coalesce(n_cells_with_sensor, 0) AS n_cells_with_sensor,
  coalesce(n_sensors, 0) AS n_sensors
FROM zones LEFT JOIN s USING (zone)"""

_PAIRS_SQL = f"""{_ASSIGNMENT_SQL},{READINGS_SQL},
means AS (SELECT sens_id, coalesce(sum(val), 0.0) / count(*) AS value FROM readings GROUP BY sens_id),
typed AS (SELECT DISTINCT p.sensor_id, trim(p.type, ' \t\n\r\f') AS type, a.cell_id
          FROM placed p JOIN assignment a ON a.sensor_id = p.sensor_id AND a.latitude = p.latitude
            AND a.longitude = p.longitude WHERE a.cell_id IS NOT NULL),
per AS (SELECT DISTINCT t.sensor_id, t.type, m.cell_id FROM typed t
         JOIN (SELECT sensor_id, min(cell_id) AS cell_id FROM typed GROUP BY sensor_id) m USING (sensor_id)),
pairs AS (SELECT per.type, c.mean_share AS x, m.value AS y
          FROM per JOIN classes c ON c.cell_id = per.cell_id JOIN means m ON m.sens_id = per.sensor_id
          WHERE c.mean_share IS NOT NULL AND m.value IS NOT NULL),
stats AS (SELECT type, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
            avg(x) AS mx, avg(y) AS my, corr(x, y) AS r FROM pairs GROUP BY type)"""

POLLUTION_ACTIVITY_CORRELATION_SQL = f"""WITH {_PAIRS_SQL}
SELECT type, n, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r END AS pearson FROM stats"""

POLLUTION_ACTIVITY_REGRESSION_SQL = f"""WITH {_PAIRS_SQL}
SELECT type, n,
  CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM stats"""


def zone_hourly_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per zone class, pollutant type and local hour of the reading."""
    return ops.zone_hourly_pollution(class_pollution_report(spark, data_dir),
                                     ops.parse_readings(readings(spark, data_dir)))


ZONE_HOURLY_POLLUTION_SQL = f"""WITH r AS ({CLASS_POLLUTION_REPORT_SQL}),
s AS (SELECT DISTINCT zone, trim(type, ' \t\n\r\f') AS type, sensor_id FROM r),
{READINGS_SQL},
h AS (SELECT sens_id AS sensor_id, val, hour(try_strptime(obs_time, '%Y/%m/%d %H:%M')) AS hour
      FROM readings WHERE val IS NOT NULL
        AND regexp_full_match(obs_time, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}'))
SELECT s.zone, s.type, h.hour, count(DISTINCT s.sensor_id) AS n_sensors, count(*) AS n_readings,
  avg(h.val) AS mean_value
FROM s JOIN h USING (sensor_id) WHERE h.hour IS NOT NULL GROUP BY ALL"""
