"""Shared inputs of the jobs: the tables of a data folder and the zone cells built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.operators import grid, zoning
from cityzones.sources.files import day_file_relpaths, reject_null_keys
from cityzones.sources.tables import read_table


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity")


def require_day_files(activity_rows: DataFrame, first: str = settings.SPAN_START,
                      last: str = settings.SPAN_END) -> None:
    """Fail, naming the dates, when a day file of [first, last] delivered no row.

    Only the distinct file names are gathered (one per day of the range at most)."""
    from cityzones.operators.ingest import expected_day_files
    expected = expected_day_files(activity_rows.sparkSession, first, last)
    present = activity_rows.select(F.col("source_file").alias("file_name")).distinct()
    missing = expected.join(present, "file_name", "left_anti").orderBy("local_date") \
        .select("local_date").collect()
    if missing:
        dates = ", ".join(str(r["local_date"]) for r in missing)
        raise FileNotFoundError(f"day files missing for dates: {dates}")


def checked_activity(spark: SparkSession, data_dir: str, first: str = settings.SPAN_START,
                     last: str = settings.SPAN_END) -> DataFrame:
    """Activity rows of the day files of [first, last]; a missing file or a null key fails."""
    rows = activity(spark, data_dir)
    require_day_files(rows, first, last)
    expected = [name for _, name in day_file_relpaths(first, last)]
    return reject_null_keys(rows.where(F.col("source_file").isin(expected)))


def corners(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.grid_corners(read_table(spark, data_dir, "grid_features"))


def legend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_legend")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return zoning.classify_zones(activity(spark, data_dir))


def zone_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corners of every classified cell with a grid feature: zone, id, lon1 .. lat4."""
    return grid.zone_cells(zoning.classify_zones(checked_activity(spark, data_dir)),
                           corners(spark, data_dir))


# Reference SQL pieces for DuckDB, over views named after the tables. Local time is the UTC
# instant of epoch_ms shown in Europe/Rome; activity sums the five measures, null as 0.
LOCAL_ROWS_SQL = """
rows AS (
  SELECT *,
    (epoch_ms(epoch_ms) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Rome' AS local_ts,
    CAST((epoch_ms(epoch_ms) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Rome' AS DATE) AS local_date,
    coalesce(sms_in, 0) + coalesce(sms_out, 0) + coalesce(calls_in, 0)
      + coalesce(calls_out, 0) + coalesce(internet, 0) AS act
  FROM activity
)"""
# Monday to Friday except the holidays 11-10, 12-08, 12-25, 12-26 and 12-31.
WORKING_DATE_SQL = ("(isodow(local_date) <= 5 AND strftime(local_date, '%m-%d') NOT IN "
                    "('11-10', '12-08', '12-25', '12-26', '12-31'))")
WORK_HOUR_SQL = "(hour(local_ts) BETWEEN 9 AND 17)"
DAILY_SHARES_SQL = f"""
daily AS (
  SELECT cell_id, local_date,
    sum(CASE WHEN {WORK_HOUR_SQL} THEN act ELSE 0 END) AS work_activity,
    sum(act) AS total_activity,
    CASE WHEN sum(act) <> 0 THEN sum(CASE WHEN {WORK_HOUR_SQL} THEN act ELSE 0 END) / sum(act) END
      AS work_share
  FROM rows WHERE {WORKING_DATE_SQL}
  GROUP BY cell_id, local_date
)"""
CLASSES_SQL = """
classes AS (
  SELECT cell_id, count(*) AS n_days,
    CASE WHEN count(*) FILTER (WHERE work_share IS NULL) = 0 THEN avg(work_share) END AS mean_share,
    CASE WHEN (CASE WHEN count(*) FILTER (WHERE work_share IS NULL) = 0 THEN avg(work_share) END)
              > 0.47::DOUBLE THEN 'work'
         WHEN (CASE WHEN count(*) FILTER (WHERE work_share IS NULL) = 0 THEN avg(work_share) END)
              < 0.43::DOUBLE THEN 'relax'
         ELSE 'other' END AS zone
  FROM daily GROUP BY cell_id
)"""
CORNERS_SQL = """
corners AS (
  SELECT CAST(properties.cellId AS BIGINT) AS cell_id, id AS feature_id,
    geometry.coordinates[1][1][1] AS lon1, geometry.coordinates[1][1][2] AS lat1,
    geometry.coordinates[1][2][1] AS lon2, geometry.coordinates[1][2][2] AS lat2,
    geometry.coordinates[1][3][1] AS lon3, geometry.coordinates[1][3][2] AS lat3,
    geometry.coordinates[1][4][1] AS lon4, geometry.coordinates[1][4][2] AS lat4,
    CAST(len(geometry.coordinates[1]) AS INTEGER) AS n_positions
  FROM grid_features
)"""
ZONE_CELLS_SQL = f"""{LOCAL_ROWS_SQL},{DAILY_SHARES_SQL},{CLASSES_SQL},{CORNERS_SQL},
zone_cells AS (
  SELECT c.zone, g.cell_id AS id, g.lon1, g.lat1, g.lon2, g.lat2, g.lon3, g.lat3, g.lon4, g.lat4
  FROM corners g JOIN classes c ON c.cell_id = g.cell_id
)"""
# Legend and readings parsed as the library does: trimmed integer ids, decimal-point numbers.
INT_TEXT_SQL = "CASE WHEN regexp_matches(trim({c}, ' \t\n\r\f'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({c}, ' \t\n\r\f') AS BIGINT) END"
DEC_TEXT_SQL = ("CASE WHEN regexp_matches(trim({c}, ' \t\n\r\f'), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
                "THEN TRY_CAST(trim({c}, ' \t\n\r\f') AS DOUBLE) END")
LEGEND_SQL = f"""
legend AS (
  SELECT {INT_TEXT_SQL.format(c='sensor_id')} AS sensor_id, street,
    {DEC_TEXT_SQL.format(c='latitude')} AS latitude, {DEC_TEXT_SQL.format(c='longitude')} AS longitude,
    type, uom, time_int
  FROM sensor_legend
)"""
READINGS_SQL = f"""
readings AS (
  SELECT {INT_TEXT_SQL.format(c='sens_id')} AS sens_id, {DEC_TEXT_SQL.format(c='val')} AS val,
    obs_time, file_name
  FROM sensor_readings
  WHERE {INT_TEXT_SQL.format(c='sens_id')} IS NOT NULL
)"""
