"""Written datasets: zone Parquet round trip, empty classes, reruns, GeoJSON, raw readers."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cityzones.operators import grid
from cityzones.plans import grid as grid_plans
from cityzones.sources import zones as zone_io

from .conftest import data_dir


def test_zone_datasets_round_trip_and_rerun(spark, scratch):
    folder = data_dir("sf0.01")
    written = sorted(grid_plans.build_zones(spark, folder, scratch).collect())
    again = sorted(grid_plans.build_zones(spark, folder, scratch).collect())
    assert written == again
    for zone in ("work", "relax", "other"):
        part = spark.read.parquet(zone_io.zone_path(scratch, zone))
        assert part.columns == ["id", *grid.CORNER_COLUMNS]
    assert len(written) == grid_plans.build_zones(spark, folder, scratch + "-2").count()


def test_empty_class_is_readable(spark, scratch):
    cells = spark.createDataFrame(
        [("work", 1, 9.0, 46.0, 10.0, 46.0, 10.0, 45.0, 9.0, 45.0)],
        "zone string, id bigint, " + ", ".join(f"{c} double" for c in grid.CORNER_COLUMNS))
    zone_io.write_zones(cells, scratch)
    assert spark.read.parquet(zone_io.zone_path(scratch, "relax")).count() == 0
    assert zone_io.read_zones(spark, scratch).count() == 1


def geojson_document(root, zone):
    """The class's part files joined in name order, parsed as one document."""
    folder = os.path.join(root, "zones-geojson", zone)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return json.loads("".join(open(os.path.join(folder, f)).read() for f in parts)), len(parts)


def test_geojson_files(spark, scratch):
    rings = grid_plans.export_zones_geojson(spark, data_dir("sf0.1"), scratch)
    n = {r["zone"]: r["count"] for r in rings.groupBy("zone").count().collect()}
    for zone in ("work", "relax", "other"):
        doc, _ = geojson_document(scratch, zone)
        assert doc["type"] == "FeatureCollection" and len(doc["features"]) == n.get(zone, 0)
        for f in doc["features"]:
            ring = f["geometry"]["coordinates"][0]
            assert ring[0] == ring[-1] and len(ring) == 5 and f["properties"]["cellId"] > 0


def test_geojson_is_one_document_over_many_parts(spark, scratch):
    ring = [[9.0, 46.0], [10.0, 46.0], [10.0, 45.0], [9.0, 45.0], [9.0, 46.0]]
    cells = [*range(1, 301), 1, 1]
    rings = spark.createDataFrame([("relax", c, ring) for c in cells],
                                  "zone string, cell_id bigint, ring array<array<double>>")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        zone_io.write_zones_geojson(rings, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    doc, n_parts = geojson_document(scratch, "relax")
    assert n_parts > 1
    assert [f["properties"]["cellId"] for f in doc["features"]] == sorted(cells)


def test_build_fails_on_missing_day(spark):
    from cityzones.plans.common import require_day_files
    act = spark.read.parquet(os.path.join(data_dir("sf0.001"), "activity.parquet")) \
        .where(~F.col("source_file").contains("12-15"))
    with pytest.raises(FileNotFoundError, match="2013-12-15"):
        require_day_files(act)


def test_all_classes_empty(spark, scratch):
    cells = spark.createDataFrame([], "zone string, id bigint, " +
                                  ", ".join(f"{c} double" for c in grid.CORNER_COLUMNS))
    zone_io.write_zones(cells, scratch)
    assert zone_io.read_zones(spark, scratch).count() == 0
    zone_io.write_zones_geojson(zone_io.geojson_rings(cells), scratch)
    for zone in ("work", "relax", "other"):
        assert geojson_document(scratch, zone)[0] == {"type": "FeatureCollection", "features": []}
