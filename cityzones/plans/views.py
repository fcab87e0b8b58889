"""The zone inputs as SQL views, and the work-zone report written in Spark SQL over them.

``register_views`` exposes ``work_zones`` (cells of one class with corners), ``legend`` (typed
legend rows with a position), ``sensor_means`` (means of legend sensors) and ``located``
(sensors inside the zone's cells). The SQL keeps the binned equi-join: boxes are expanded over
their bins with a generator and joined on the point's bin, so Spark never compares every sensor
with every cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.operators import pollution
from cityzones.plans.common import legend, readings, zone_cells

LOCATED_SQL = """
SELECT z.id, l.sensor_id, l.street, l.type, l.uom
FROM (
  SELECT w.*, bx, by FROM work_zones w
  LATERAL VIEW explode(CASE WHEN lon1 <= lon3 THEN sequence(floor(lon1 / {bin}), floor(lon3 / {bin}))
                            ELSE array() END) x AS bx
  LATERAL VIEW explode(CASE WHEN lat3 <= lat1 THEN sequence(floor(lat3 / {bin}), floor(lat1 / {bin}))
                            ELSE array() END) y AS by
) z
JOIN legend l
  ON floor(l.longitude / {bin}) = z.bx AND floor(l.latitude / {bin}) = z.by
 AND l.longitude > z.lon1 AND l.longitude < z.lon3 AND l.latitude > z.lat3 AND l.latitude < z.lat1
"""

REPORT_SQL = """
SELECT l.id, l.sensor_id, l.street, l.type, l.uom, m.value
FROM located l JOIN sensor_means m ON m.sens_id = l.sensor_id
"""


def register_views(spark: SparkSession, data_dir: str, zone: str = "work",
                   bin_deg: float = settings.BIN_DEG) -> None:
    """Register ``work_zones``, ``legend``, ``sensor_means`` and ``located`` as temporary views."""
    zone_cells(spark, data_dir).where(F.col("zone") == zone).drop("zone") \
        .createOrReplaceTempView("work_zones")
    raw_legend = legend(spark, data_dir)
    pollution.placed_legend(raw_legend).createOrReplaceTempView("legend")
    pollution.sensor_means(pollution.type_readings(readings(spark, data_dir), raw_legend)) \
        .createOrReplaceTempView("sensor_means")
    spark.sql(LOCATED_SQL.format(bin=repr(float(bin_deg)) + "D")).createOrReplaceTempView("located")


def zone_pollution_report_sql(spark: SparkSession, data_dir: str, zone: str = "work") -> DataFrame:
    """The zone pollution report as Spark SQL over the registered views."""
    register_views(spark, data_dir, zone)
    return spark.sql(REPORT_SQL)
