"""The zone datasets: one Parquet dataset of cell corners per class, and GeoJSON for mapping."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityzones import settings
from cityzones.operators.grid import CORNER_COLUMNS

ZONE_SCHEMA = T.StructType([T.StructField("id", T.LongType())]
                           + [T.StructField(c, T.DoubleType()) for c in CORNER_COLUMNS])


def zone_path(root: str, zone: str) -> str:
    return f"{root.rstrip('/')}/zones-coords/{zone}"


def write_zones(zones: DataFrame, root: str) -> None:
    """Replace ``zones-coords/{work,relax,other}`` below ``root`` with the cells of each class.

    The labelled cells are persisted once, so the classification runs once for the three writes.
    Each class is written in overwrite mode, so a rerun after a stop replaces every dataset
    whole; an empty class still writes a dataset with its schema."""
    labelled = zones.select("zone", "id", *CORNER_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for zone in settings.ZONES:
            part = labelled.where(F.col("zone") == zone).drop("zone")
            part.write.mode("overwrite").parquet(zone_path(root, zone))
    finally:
        labelled.unpersist()


def read_zones(spark: SparkSession, root: str, zones=settings.ZONES) -> DataFrame:
    """The zone datasets below ``root``, tagged with their class."""
    parts = [spark.read.schema(ZONE_SCHEMA).parquet(zone_path(root, z)).select(F.lit(z).alias("zone"), "*")
             for z in zones]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def geojson_rings(zones: DataFrame) -> DataFrame:
    """Per cell: zone, cell id and the closed outer ring of its four corners."""
    pos = [F.array(F.col(f"lon{i}"), F.col(f"lat{i}")) for i in (1, 2, 3, 4, 1)]
    return zones.select("zone", F.col("id").alias("cell_id"), F.array(*pos).alias("ring"))


def write_zones_geojson(rings: DataFrame, root: str) -> None:
    """Write each class as one GeoJSON FeatureCollection under ``zones-geojson/<class>``.

    The document is written as text lines: an opening line, one feature per line ordered by cell,
    and a closing line. Joining the class's part files in name order gives the document, however
    many parts it takes, and no task holds more than its own lines. Earlier files of the class
    are replaced."""
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), F.array(F.col("ring")).alias("coordinates"))
        .alias("geometry"),
        F.struct(F.col("cell_id").cast("double").alias("cellId")).alias("properties")))
    copy = F.row_number().over(Window.partitionBy("zone", "cell_id").orderBy("feature"))
    features = rings.select("zone", "cell_id", feature.alias("feature")).withColumn("copy", copy) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first_cell = {r["zone"]: r["cell_id"] for r in
                      features.groupBy("zone").agg(F.min("cell_id").alias("cell_id")).collect()}
        for zone in settings.ZONES:
            is_first = (F.col("cell_id") == F.lit(first_cell.get(zone))) & (F.col("copy") == 1)
            lines = features.where(F.col("zone") == zone).select(
                F.lit(1).alias("part"), "cell_id", "copy",
                F.concat(F.when(is_first, "").otherwise(","), "feature").alias("value"))
            frame = features.sparkSession.createDataFrame(
                [(0, None, None, '{"type":"FeatureCollection","features":['), (2, None, None, "]}")],
                "part int, cell_id bigint, copy int, value string")
            lines.unionByName(frame).orderBy("part", "cell_id", "copy").select("value") \
                .write.mode("overwrite").text(f"{root.rstrip('/')}/zones-geojson/{zone}")
    finally:
        features.unpersist()


def write_outlines_geojson(outlines: DataFrame, root: str) -> None:
    """Replace ``district-outlines`` below ``root`` with one GeoJSON FeatureCollection.

    As with the zones, its part files joined in name order are the document."""
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), F.col("rings").alias("coordinates")).alias("geometry"),
        F.struct("district_id").alias("properties")))
    first = outlines.agg(F.min("district_id")).first()[0]
    lines = outlines.select(F.lit(1).alias("part"), "district_id", F.concat(
        F.when(F.col("district_id") == F.lit(first), "").otherwise(","), feature).alias("value"))
    frame = outlines.sparkSession.createDataFrame(
        [(0, None, '{"type":"FeatureCollection","features":['), (2, None, "]}")], "part int, district_id bigint, value string")
    lines.unionByName(frame).orderBy("part", "district_id").select("value") \
        .write.mode("overwrite").text(f"{root.rstrip('/')}/district-outlines")
