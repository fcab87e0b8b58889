"""The two end-to-end jobs over raw deliveries instead of tables.

``build_zones_from_files`` reads the tab-separated day files of a date range (failing with the
missing dates) and a GeoJSON grid, classifies the cells and writes ``zones-coords``.
``zone_pollution_report_from_files`` reads those zone datasets, the headerless legend and the
``mi_pollution_<id>.csv`` reading files of legend sensors, and lists each sensor of a zone's
cells with its mean reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.functions.text import parse_integer
from cityzones.operators import grid, pollution, zoning
from cityzones.sources import files
from cityzones.sources import zones as zone_io


def build_zones_from_files(spark: SparkSession, day_root: str, grid_path: str, out_root: str,
                           first: str = settings.SPAN_START, last: str = settings.SPAN_END,
                           **classify_options) -> DataFrame:
    """Classify the cells from the day files of [first, last], write one zone dataset per class
    below ``out_root`` and return the written datasets."""
    rows = files.read_activity_range(spark, day_root, first, last)
    corners = grid.grid_corners(files.read_grid(spark, grid_path))
    cells = grid.zone_cells(zoning.classify_zones(rows, **classify_options), corners)
    zone_io.write_zones(cells, out_root)
    return zone_io.read_zones(spark, out_root)


def legend_sensor_readings(readings: DataFrame, legend: DataFrame) -> DataFrame:
    """Readings from files of legend sensors only: a semi join on the id in the file name."""
    file_sensor = parse_integer(F.regexp_extract("file_name", r"mi_pollution_([0-9]+)\.csv$", 1),
                                allow_plus=False)
    ids = pollution.type_legend(legend).where(F.col("sensor_id").isNotNull()) \
        .select(F.col("sensor_id").alias("_file_sensor")).distinct()
    return readings.withColumn("_file_sensor", file_sensor) \
        .join(ids, "_file_sensor", "left_semi").drop("_file_sensor")


def zone_pollution_report_from_files(spark: SparkSession, zones_root: str, legend_path: str,
                                     readings_dir: str, zone: str = "work",
                                     reference_bounds: bool = False,
                                     skip_nulls: bool = False) -> DataFrame:
    """Each legend sensor inside a cell of ``zone`` with its mean reading."""
    cells = zone_io.read_zones(spark, zones_root, [zone]).drop("zone")
    legend = files.read_legend(spark, legend_path)
    readings = pollution.parse_readings(
        legend_sensor_readings(files.read_readings(spark, readings_dir), legend))
    readings = readings.join(pollution.type_legend(legend).where(F.col("sensor_id").isNotNull())
                             .select(F.col("sensor_id").alias("sens_id")).distinct(), "sens_id", "left_semi")
    means = pollution.sensor_means_skip_nulls(readings) if skip_nulls else pollution.sensor_means(readings)
    return pollution.pollution_report(cells, legend, means, reference_bounds=reference_bounds)


def require_delivered(audit: DataFrame) -> None:
    """Fail, naming the dates, when the audit of a range shows day files without any line.

    Only the missing dates are gathered (at most the days of the range)."""
    missing = [str(r["local_date"]) for r in audit.where(~F.col("present"))
               .select("local_date").orderBy("local_date").collect()]
    if missing:
        raise FileNotFoundError(f"day files missing for dates: {', '.join(missing)}")


def classify_zones_from_lines(spark: SparkSession, data_dir: str, first: str = "2013-12-01",
                              last: str = "2013-12-31", **classify_options) -> DataFrame:
    """Zone classes from the raw day-file lines of [first, last]: the delivery is audited first,
    so a missing day stops the build; bad lines are left out (they go to quarantine on ingest)."""
    from cityzones.operators import ingest
    from cityzones.sources.tables import read_table

    lines = read_table(spark, data_dir, "activity_lines")
    require_delivered(ingest.activity_file_audit(lines, first, last))
    expected = ingest.expected_day_files(spark, first, last).select("file_name")
    rows = ingest.good_activity_rows(ingest.parse_activity_lines(
        lines.join(F.broadcast(expected), "file_name", "left_semi")))
    return zoning.classify_zones(rows.withColumnRenamed("file_name", "source_file"), **classify_options)
