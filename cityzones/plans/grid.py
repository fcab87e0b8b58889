"""Jobs over the grid: parsed features, zone export, neighbours and work districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones.functions.text import strip_ws
from cityzones.operators import grid as ops
from cityzones.operators import outlines
from cityzones.operators.pollution import pollution_report
from cityzones.plans.common import (
    CORNERS_SQL, LEGEND_SQL, READINGS_SQL, ZONE_CELLS_SQL, corners, legend, zone_cells)
from cityzones.plans.pollution import sensor_means
from cityzones.session import ensure_checkpoint_dir, scratch_path
from cityzones.sources import zones as zone_io
from cityzones.sources.tables import read_table


def parse_grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per grid feature with its cell key and four corners; bad features fail."""
    return ops.grid_corners(read_table(spark, data_dir, "grid_features"))


def build_zones(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Classify cells, attach their corners, write ``zones-coords/{work,relax,other}`` below
    ``out_root`` (a new scratch folder by default) and return the written datasets.

    Fails when a day file of the span delivered no row or a key is null."""
    root = out_root or scratch_path(spark, "zones")
    zone_io.write_zones(zone_cells(spark, data_dir), root)
    return zone_io.read_zones(spark, root)


def export_zones_geojson(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write each class as GeoJSON below ``out_root`` and return the rings written."""
    root = out_root or scratch_path(spark, "geojson")
    ensure_checkpoint_dir(spark)
    # The checkpoint classifies the cells once, for the files and for the result.
    rings = zone_io.geojson_rings(zone_cells(spark, data_dir)).checkpoint()
    zone_io.write_zones_geojson(rings, root)
    return rings


def grid_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of grid cells that share an edge, with the side of the first cell."""
    return ops.grid_adjacency(corners(spark, data_dir))


def work_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work cells grouped into districts connected through shared edges."""
    return _districts(_stored_work_cells(spark, data_dir))


def _stored_work_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work cells, checkpointed because several steps of a job use them."""
    ensure_checkpoint_dir(spark)
    return zone_cells(spark, data_dir).where(F.col("zone") == "work").drop("zone").checkpoint()


def _districts(work: DataFrame) -> DataFrame:
    ids = work.select(F.col("id"))
    edges = ops.grid_adjacency(work.select(F.col("id").alias("cell_id"), *ops.CORNER_COLUMNS)) \
        .select(F.col("cell_a").alias("src"), F.col("cell_b").alias("dst"))
    comp = ops.connected_components(ids, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("district_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("cell_id"), F.col("component").alias("district_id"), "district_size")


def district_outlines(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Draw each work district as one polygon with its holes, write them as GeoJSON below
    ``out_root`` (a new scratch folder by default) and return them."""
    work = _stored_work_cells(spark, data_dir)
    cells = _districts(work).join(work.withColumnRenamed("id", "cell_id"), "cell_id") \
        .select("district_id", "district_size", *ops.CORNER_COLUMNS)
    drawn = outlines.district_outlines(cells).checkpoint()
    zone_io.write_outlines_geojson(drawn, out_root or scratch_path(spark, "outlines"))
    return drawn


def work_district_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sensor reading per work district and trimmed pollutant type."""
    work = _stored_work_cells(spark, data_dir)
    districts = _districts(work)
    report = pollution_report(work, legend(spark, data_dir), sensor_means(spark, data_dir)) \
        .select(F.col("id").alias("cell_id"), "sensor_id", strip_ws(F.col("type")).alias("type"),
                "value")
    per_sensor = report.join(districts, "cell_id") \
        .dropDuplicates(["district_id", "type", "sensor_id"])
    return per_sensor.groupBy("district_id", "type").agg(
        F.first("district_size").alias("district_size"), F.count(F.lit(1)).alias("n_sensors"),
        F.avg("value").alias("mean_value"))


# Reference SQL for DuckDB (views named after the tables).
PARSE_GRID_FEATURES_SQL = f"""WITH {CORNERS_SQL}
SELECT * FROM corners"""

BUILD_ZONES_SQL = f"""WITH {ZONE_CELLS_SQL}
SELECT * FROM zone_cells"""

EXPORT_ZONES_GEOJSON_SQL = f"""WITH {ZONE_CELLS_SQL}
SELECT zone, id AS cell_id,
  [[lon1, lat1], [lon2, lat2], [lon3, lat3], [lon4, lat4], [lon1, lat1]] AS ring
FROM zone_cells"""

_ADJACENCY_SQL = """
points AS (
  SELECT cell_id, 0 AS corner, lon1 AS lon, lat1 AS lat FROM {src}
  UNION ALL SELECT cell_id, 1, lon2, lat2 FROM {src}
  UNION ALL SELECT cell_id, 2, lon3, lat3 FROM {src}
  UNION ALL SELECT cell_id, 3, lon4, lat4 FROM {src}),
shared AS (
  SELECT a.cell_id AS cell_a, b.cell_id AS cell_b, list_sort(list_distinct(list(a.corner))) AS corners
  FROM points a JOIN points b ON a.lon = b.lon AND a.lat = b.lat AND a.cell_id < b.cell_id
  GROUP BY ALL),
adjacency AS (
  SELECT cell_a, cell_b, CASE WHEN corners = [0, 1] THEN 'north' WHEN corners = [1, 2] THEN 'east'
                              WHEN corners = [2, 3] THEN 'south' WHEN corners = [0, 3] THEN 'west' END AS side
  FROM shared WHERE len(corners) >= 2)"""

GRID_ADJACENCY_SQL = f"""WITH {CORNERS_SQL},{_ADJACENCY_SQL.format(src='corners')}
SELECT * FROM adjacency WHERE side IS NOT NULL"""

_DISTRICTS_SQL = f"""{ZONE_CELLS_SQL},
work AS (SELECT id AS cell_id, lon1, lat1, lon2, lat2, lon3, lat3, lon4, lat4 FROM zone_cells
         WHERE zone = 'work'),{_ADJACENCY_SQL.format(src='work')},
edges AS (SELECT cell_a AS src, cell_b AS dst FROM adjacency WHERE side IS NOT NULL
          UNION SELECT cell_b, cell_a FROM adjacency WHERE side IS NOT NULL),
reach AS (SELECT * FROM edges),
districts AS (
  SELECT w.cell_id, least(w.cell_id, coalesce(min(r.dst), w.cell_id)) AS district_id
  FROM work w LEFT JOIN reach_all r ON r.src = w.cell_id GROUP BY w.cell_id),
sized AS (SELECT cell_id, district_id, count(*) OVER (PARTITION BY district_id) AS district_size
          FROM districts)"""

WORK_DISTRICTS_SQL = f"""WITH RECURSIVE {_DISTRICTS_SQL.replace(
    'reach AS (SELECT * FROM edges),',
    'reach_all(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach_all r '
    'JOIN edges e ON e.src = r.dst),')}
SELECT * FROM sized"""

WORK_DISTRICT_POLLUTION_SQL = f"""WITH RECURSIVE {_DISTRICTS_SQL.replace(
    'reach AS (SELECT * FROM edges),',
    'reach_all(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach_all r '
    'JOIN edges e ON e.src = r.dst),')},
{LEGEND_SQL},{READINGS_SQL},
placed AS (SELECT * FROM legend WHERE sensor_id IS NOT NULL AND latitude IS NOT NULL
           AND longitude IS NOT NULL),
legend_readings AS (SELECT * FROM readings WHERE sens_id IN (SELECT sensor_id FROM legend
                    WHERE sensor_id IS NOT NULL)),
means AS (SELECT sens_id, coalesce(sum(val), 0.0) / count(*) AS value FROM legend_readings GROUP BY sens_id),
report AS (
  SELECT z.id AS cell_id, p.sensor_id, trim(p.type, ' \t\n\r\f') AS type, m.value
  FROM zone_cells z JOIN placed p ON p.longitude > z.lon1 AND p.longitude < z.lon3
    AND p.latitude > z.lat3 AND p.latitude < z.lat1
  JOIN means m ON m.sens_id = p.sensor_id WHERE z.zone = 'work'),
per_sensor AS (SELECT DISTINCT ON (s.district_id, r.type, r.sensor_id) s.district_id, r.type, r.sensor_id,
                 r.value, s.district_size
               FROM report r JOIN sized s USING (cell_id))
SELECT district_id, type, any_value(district_size) AS district_size, count(*) AS n_sensors,
  avg(value) AS mean_value
FROM per_sensor GROUP BY district_id, type"""
