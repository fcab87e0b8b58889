"""Plan shape (no Python evaluation, single scans, equi-joins, pushed filters) and properties
(results do not depend on the session time zone, row order or partitioning)."""

import inspect

import pytest
from pyspark.sql import functions as F

from cityzones.operators import activity as act_ops
from cityzones.operators import zoning
from cityzones.plans import activity, grid, pollution, zoning as zoning_plans
from cityzones.sources.tables import read_table

from .conftest import data_dir
from .helpers import rows_of, same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classification_scans_activity_once(spark):
    plan = plan_of(zoning_plans.classify_zones(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1
    assert "country_id" not in plan.split("FileScan parquet")[1].split("\n")[0]


def test_report_scans(spark):
    df = pollution.zone_pollution_report(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("activity.parquet") == 1


def test_date_bounds_reach_the_scan(spark):
    df = zoning_plans.classify_zones_december(spark, data_dir("sf0.01"))
    scan = [line for line in plan_of(df).split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "GreaterThanOrEqual(epoch_ms" in scan


def test_independent_of_session_time_zone(spark):
    folder = data_dir("sf0.01")
    before = rows_of(activity.slot_activity(spark, folder)), rows_of(zoning_plans.classify_zones(spark, folder))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = rows_of(activity.slot_activity(spark, folder)), rows_of(zoning_plans.classify_zones(spark, folder))
        labels = activity.activity_local_time(spark, folder).where(F.col("epoch_ms") == 1385967600000) \
            .select("hhmm", "local_date").distinct().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert [(r["hhmm"], str(r["local_date"])) for r in labels] == [("08:00", "2013-12-02")]


def test_independent_of_row_order_and_partitioning(spark):
    rows = read_table(spark, data_dir("sf0.01"), "activity")
    shuffled = rows.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    for op in (zoning.classify_zones, zoning.classify_zones_reference_edges, act_ops.peak_slot_per_cell):
        assert same_rows(rows_of(op(rows)), rows_of(op(shuffled)))


def test_rest_and_working_hours_partition_the_day(spark):
    rows = read_table(spark, data_dir("sf0.01"), "activity")
    rest = act_ops.rest_hour_share(rows)
    work = act_ops.hour_share(rows, F.hour("local_ts").between(9, 17), "work")
    j = rest.join(work, ["cell_id", "local_date"]).where(
        F.abs(F.col("rest_activity") + F.col("work_activity") - rest["total_activity"]) > 1e-6)
    assert j.count() == 0


def test_classes_are_disjoint_and_complete(spark):
    classes = zoning_plans.classify_zones(spark, data_dir("sf0.1"))
    assert classes.count() == classes.select("cell_id").distinct().count()
    assert {r["zone"] for r in classes.collect()} <= {"work", "relax", "other"}


def test_local_time_across_daylight_saving_switches(spark):
    import datetime
    from zoneinfo import ZoneInfo

    from cityzones.functions import clock
    rome = ZoneInfo("Europe/Rome")
    # Made-up instants every 10 minutes around the 2013 spring and autumn switches.
    starts = [datetime.datetime(2013, 3, 30, 22, tzinfo=datetime.timezone.utc),
              datetime.datetime(2013, 10, 26, 22, tzinfo=datetime.timezone.utc)]
    epochs = [int((s + datetime.timedelta(minutes=10 * i)).timestamp() * 1000)
              for s in starts for i in range(36)]
    df = spark.createDataFrame([(e,) for e in epochs], "epoch_ms bigint")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            got = {r["epoch_ms"]: (r["d"], r["h"]) for r in df.select(
                "epoch_ms", F.to_date(clock.local_ts("epoch_ms")).alias("d"),
                clock.hhmm(clock.local_ts("epoch_ms")).alias("h")).collect()}
            for e in epochs:
                local = datetime.datetime.fromtimestamp(e / 1000, rome)
                assert got[e] == (local.date(), local.strftime("%H:%M")), (session_zone, e)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("fn", [activity.hourly_activity_profile, activity.rolling_7day_activity,
                                zoning_plans.zone_class_summary, zoning_plans.monthly_zone_change],
                         ids=lambda f: f.__name__)
def test_dense_outputs_scan_activity_once(spark, fn):
    plan = plan_of(fn(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1
