"""Declared schemas of the stored tables and a reader for a folder of Parquet tables.

A table folder holds one ``<name>.parquet`` dataset per table. Reading with a declared schema
keeps the types fixed whatever the files say, and lets the scan prune columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("cell_id", T.LongType()),
    T.StructField("epoch_ms", T.LongType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("sms_in", T.DoubleType()),
    T.StructField("sms_out", T.DoubleType()),
    T.StructField("calls_in", T.DoubleType()),
    T.StructField("calls_out", T.DoubleType()),
    T.StructField("internet", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

ACTIVITY_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

GEOMETRY_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
])

GRID_FEATURES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("geometry", GEOMETRY_TYPE),
    T.StructField("properties", T.StructType([T.StructField("cellId", T.DoubleType())])),
])

SENSOR_LEGEND_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("sensor_id", "street", "latitude", "longitude", "type", "uom", "time_int")
])

SENSOR_READINGS_SCHEMA = T.StructType([
    T.StructField("sens_id", T.StringType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("val", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

SCHEMAS = {
    "activity": ACTIVITY_SCHEMA,
    "activity_lines": ACTIVITY_LINES_SCHEMA,
    "activity_lines_late": ACTIVITY_LINES_SCHEMA,
    "grid_features": GRID_FEATURES_SCHEMA,
    "sensor_legend": SENSOR_LEGEND_SCHEMA,
    "sensor_readings": SENSOR_READINGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
