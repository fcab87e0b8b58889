"""The raw-file jobs give the same zones and report as the table jobs, on raw files rebuilt
from the tables (tab-separated day files, GeoJSON, headerless CSV)."""

import csv
import json
import os

import pandas as pd

from cityzones.plans import deliveries, grid, pollution

from .conftest import data_dir
from .helpers import rows_of, same_rows


def _text(v):
    return "" if v is None or (isinstance(v, float) and pd.isna(v)) else repr(v) if isinstance(v, float) else str(v)


def write_raw(folder, out):
    act = pd.read_parquet(os.path.join(folder, "activity.parquet"))
    for name, part in act.groupby("source_file"):
        path = os.path.join(out, "days", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            for r in part.itertuples(index=False):
                fh.write("\t".join(_text(v) for v in (r.cell_id, r.epoch_ms, r.country_id, r.sms_in, r.sms_out,
                                                         r.calls_in, r.calls_out, r.internet)) + "\n")
    feats = pd.read_parquet(os.path.join(folder, "grid_features.parquet"))
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": int(f.id), "properties": {"cellId": float(f.properties["cellId"])},
         "geometry": {"type": "Polygon",
                      "coordinates": [[[float(x) for x in pos] for pos in ring] for ring in f.geometry["coordinates"]]}}
        for f in feats.itertuples(index=False)]}
    with open(os.path.join(out, "grid.geojson"), "w") as fh:
        json.dump(doc, fh, indent=1)
    legend = pd.read_parquet(os.path.join(folder, "sensor_legend.parquet"))
    with open(os.path.join(out, "legend.csv"), "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        for r in legend.itertuples(index=False):
            w.writerow(["" if v is None else v for v in r])
    readings = pd.read_parquet(os.path.join(folder, "sensor_readings.parquet"))
    os.makedirs(os.path.join(out, "readings"))
    for name, part in readings.groupby("file_name"):
        with open(os.path.join(out, "readings", name), "w", newline="") as fh:
            w = csv.writer(fh)
            for r in part.itertuples(index=False):
                w.writerow(["" if v is None else v for v in (r.sens_id, r.obs_time, r.val)])


def test_raw_jobs_match_table_jobs(spark, scratch):
    folder = data_dir("sf0.01")
    write_raw(folder, scratch)
    zones = deliveries.build_zones_from_files(spark, os.path.join(scratch, "days"),
                                              os.path.join(scratch, "grid.geojson"),
                                              os.path.join(scratch, "out"))
    assert same_rows(rows_of(zones), rows_of(grid.build_zones(spark, folder, os.path.join(scratch, "out2"))))
    report = deliveries.zone_pollution_report_from_files(
        spark, os.path.join(scratch, "out"), os.path.join(scratch, "legend.csv"),
        os.path.join(scratch, "readings"))
    assert same_rows(rows_of(report), rows_of(pollution.zone_pollution_report(spark, folder)))
    skip = deliveries.zone_pollution_report_from_files(
        spark, os.path.join(scratch, "out"), os.path.join(scratch, "legend.csv"),
        os.path.join(scratch, "readings"), skip_nulls=True)
    assert same_rows(rows_of(skip), rows_of(pollution.zone_pollution_report_skip_nulls(spark, folder)))


def test_sql_views_report(spark):
    from cityzones.plans import views
    folder = data_dir("sf0.1")
    df = views.zone_pollution_report_sql(spark, folder)
    assert same_rows(rows_of(df), rows_of(pollution.zone_pollution_report(spark, folder)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert {t.name for t in spark.catalog.listTables()} >= {"work_zones", "legend", "sensor_means", "located"}


def test_line_based_build_stops_on_missing_day(spark):
    import pytest
    with pytest.raises(FileNotFoundError, match="2013-12-15"):
        deliveries.classify_zones_from_lines(spark, data_dir("sf0.01"))
    # A range without the missing day builds.
    classes = deliveries.classify_zones_from_lines(spark, data_dir("sf0.01"), "2013-12-01", "2013-12-14")
    assert classes.count() > 0
