"""Small hand-computed cases: daily shares, means and classes, calendar, corners and reports."""

import datetime

from pyspark.sql import functions as F

from cityzones.functions import clock
from cityzones.operators import activity as act_ops
from cityzones.operators import grid, pollution, zoning
from cityzones.sources.tables import ACTIVITY_SCHEMA

DAY_FILE = "DECEMBER/sms-call-internet-mi-2013-12-02.txt"
# One day file of Monday 2013-12-02, as tab-separated lines (| stands for a tab).
LINES = """\
1|1385967600000|0|1||||1
1|1385967600000|39||1|1||
1|1385971200000|39|1|1|1|0.5|0.5
1|1385989200000|39|||||2
1|1386024600000|39|||||10
2|1386003000000|39|||||9
2|1386003600000|39|||||11
2|1386024600000|39|||||
3|1385971200000|39|5||||
4|1385971200000|39|||||
5|1385971200000|39|||3||
5|1386003600000|39||||1|"""


def day_rows(spark):
    rows = []
    for line in LINES.splitlines():
        f = line.split("|")
        measures = [float(x) if x else None for x in f[3:8]]
        rows.append((int(f[0]), int(f[1]), int(f[2]), *measures, DAY_FILE))
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_daily_share_default(spark):
    classes = zoning.classify_zones(day_rows(spark))
    means = as_dict(classes, "cell_id", "mean_share")
    zones = as_dict(classes, "cell_id", "zone")
    assert means[1] == 0.3 and zones[1] == "relax"
    assert abs(means[2] - 0.45) < 1e-12 and zones[2] == "other"
    assert means[3] == 1.0 and zones[3] == "work"
    assert means[4] is None and zones[4] == "other"
    assert means[5] == 0.75 and zones[5] == "work"


def test_daily_share_reference_edges(spark):
    classes = zoning.classify_zones_reference_edges(day_rows(spark))
    means = as_dict(classes, "cell_id", "mean_share")
    zones = as_dict(classes, "cell_id", "zone")
    assert means[1] == 0.5 and zones[1] == "work"
    assert abs(means[2] - 0.45) < 1e-12 and zones[2] == "other"
    assert means[3] is None and zones[3] == "other"
    assert means[4] is None and zones[4] == "other"
    assert 5 not in means


def test_slot_sums(spark):
    slots = act_ops.slot_activity(day_rows(spark)).where(F.col("cell_id") == 1)
    assert as_dict(slots, "hhmm", "activity") == {"08:00": 4.0, "09:00": 4.0, "14:00": 2.0, "23:50": 10.0}


def test_mean_and_class(spark):
    d = datetime.date(2013, 12, 2)
    days = [(1, 9.0, 10.0), (1, 10.0, 100.0), (2, 47.0, 100.0), (3, 43.0, 100.0), (4, 0.0, 10.0),
            (5, 9.0, 10.0), (5, 0.0, 0.0)]
    rows = [(c, d + datetime.timedelta(days=i), w, t) for i, (c, w, t) in enumerate(days)]
    daily = spark.createDataFrame(rows, "cell_id bigint, local_date date, work_activity double, "
                                        "total_activity double") \
        .withColumn("work_share", zoning.share(F.col("work_activity"), F.col("total_activity")))
    classes = zoning.classify(zoning.mean_work_share(daily))
    means, zones = as_dict(classes, "cell_id", "mean_share"), as_dict(classes, "cell_id", "zone")
    assert abs(means[1] - 0.5) < 1e-12 and zones[1] == "work"
    assert means[2] == 0.47 and zones[2] == "other"
    assert means[3] == 0.43 and zones[3] == "other"
    assert means[4] == 0.0 and zones[4] == "relax"
    assert means[5] is None and zones[5] == "other"


def test_calendar(spark):
    assert act_ops.day_counts("2013-11-01", "2013-11-30", ("11-10", "12-08", "12-25", "12-26", "12-31")) == (21, 9)
    assert act_ops.day_counts("2013-12-01", "2013-12-31", ("11-10", "12-08", "12-25", "12-26", "12-31")) == (19, 12)
    dates = spark.createDataFrame([(datetime.date(2013, m, d),) for m, d in
                                   ((11, 1), (12, 24), (12, 7), (12, 25), (12, 26), (12, 31))], "d date")
    got = as_dict(dates.select("d", clock.is_working_date(F.col("d")).alias("w")), "d", "w")
    assert [got[k] for k in sorted(got)] == [True, False, True, False, False, False]


def test_hours(spark):
    times = ["00:00", "02:59", "03:00", "08:59", "09:00", "14:00", "17:59", "18:00", "23:59"]
    df = spark.createDataFrame([(f"2013-12-02 {t}:00",) for t in times], "s string") \
        .select(F.col("s"), F.to_timestamp_ntz("s").alias("ts"))
    flags = df.select(F.substring("s", 12, 5).alias("t"), clock.is_working_time(F.col("ts")).alias("w"),
                      clock.is_rest_time(F.col("ts")).alias("r"), clock.is_carry_time(F.col("ts")).alias("c"))
    got = {r["t"]: (r["w"], r["r"], r["c"]) for r in flags.collect()}
    assert got["00:00"] == got["02:59"] == (False, True, True)
    assert got["03:00"] == got["08:59"] == (False, True, False)
    assert got["09:00"] == got["14:00"] == got["17:59"] == (True, False, False)
    assert got["18:00"] == got["23:59"] == (False, True, False)


def test_corners_of_a_ring(spark):
    feature = [(0, "Feature", ("Polygon", [[[1.0, 11.0], [2.0, 22.0], [3.0, 33.0], [4.0, 44.0, 0.0]]]),
                (5.0,))]
    from cityzones.sources.tables import GRID_FEATURES_SCHEMA
    row = grid.grid_corners(spark.createDataFrame(feature, GRID_FEATURES_SCHEMA)).first()
    assert [row[c] for c in grid.CORNER_COLUMNS] == [1.0, 11.0, 2.0, 22.0, 3.0, 33.0, 4.0, 44.0]
    assert row["cell_id"] == 5 and row["n_positions"] == 4


def _box(zone, cell, lon_w, lat_s):
    return (zone, cell, float(lon_w), float(lat_s + 1), float(lon_w + 1), float(lat_s + 1),
            float(lon_w + 1), float(lat_s), float(lon_w), float(lat_s))


def report_inputs(spark):
    cells = spark.createDataFrame(
        [_box("work", 1, 9, 45), _box("relax", 2, 10, 45), _box("work", 3, 9, 46)],
        "zone string, id bigint, " + ", ".join(f"{c} double" for c in grid.CORNER_COLUMNS))
    # Made-up sensors and readings for the test.
    legend = spark.createDataFrame([
        ("10", "a", "45.5", "9.5", "PM10", "ug", "1h"), ("11", "b", "46.5", "9.5", "PM10", "ug", "1h"),
        ("12", "c", "45.5", "10.0", "PM10", "ug", "1h"), ("13", "d", "45.5", "10.5", "PM10", "ug", "1h"),
        ("14", "e", "45.25", "9.25", "PM10", "ug", "1h")],
        "sensor_id string, street string, latitude string, longitude string, type string, uom string, "
        "time_int string")
    readings = spark.createDataFrame([
        ("10", "t", "10", "f"), ("10", "t", "20", "f"), ("10", "t", "", "f"), ("11", "t", "4", "f"),
        ("11", "t", "n/a", "f"), ("12", "t", "1", "f"), ("13", "t", "7", "f"), ("14", "t", "", "f"),
        ("14", "t", "", "f")], "sens_id string, obs_time string, val string, file_name string")
    return cells, legend, pollution.parse_readings(readings)


def test_sensor_means(spark):
    _, _, readings = report_inputs(spark)
    assert as_dict(pollution.sensor_means(readings), "sens_id", "value") == \
        {10: 10.0, 11: 2.0, 12: 1.0, 13: 7.0, 14: 0.0}
    assert as_dict(pollution.sensor_means_skip_nulls(readings), "sens_id", "value") == \
        {10: 15.0, 11: 4.0, 12: 1.0, 13: 7.0, 14: None}


def test_report_variants(spark):
    cells, legend, readings = report_inputs(spark)
    work = cells.where(F.col("zone") == "work").drop("zone")
    means = pollution.sensor_means(readings)

    def pairs(df):
        return sorted((r["sensor_id"], r["id"]) for r in df.collect())

    assert pairs(pollution.pollution_report(work, legend, means)) == [(10, 1), (11, 3), (14, 1)]
    assert pairs(pollution.pollution_report(work, legend, means, reference_bounds=True)) == \
        [(10, 1), (11, 1), (11, 3), (14, 1)]
    skip = pollution.sensor_means_skip_nulls(readings)
    assert pairs(pollution.pollution_report(work, legend, skip)) == [(10, 1), (11, 3)]
    everywhere = pollution.pollution_report(cells, legend, means)
    assert sorted((r["zone"], r["sensor_id"]) for r in everywhere.collect()) == \
        [("relax", 13), ("work", 10), ("work", 11), ("work", 14)]


def test_correlation_and_regression_rules(spark):
    pairs = spark.createDataFrame(
        [("line", 0.1, 1.0), ("line", 0.2, 3.0), ("line", 0.3, 5.0), ("single", 0.5, 2.0),
         ("flat_y", 0.1, 4.0), ("flat_y", 0.2, 4.0), ("flat_x", 0.3, 1.0), ("flat_x", 0.3, 2.0)],
        "type string, x double, y double")
    corr = {r["type"]: r for r in pollution.pollution_activity_correlation(pairs).collect()}
    fit = {r["type"]: r for r in pollution.pollution_activity_regression(pairs).collect()}
    assert abs(corr["line"]["pearson"] - 1.0) < 1e-12 and corr["line"]["n"] == 3
    assert corr["single"]["pearson"] is None and corr["flat_y"]["pearson"] is None
    assert corr["flat_x"]["pearson"] is None
    assert abs(fit["line"]["slope"] - 20.0) < 1e-9 and abs(fit["line"]["intercept"] + 1.0) < 1e-9
    assert abs(fit["line"]["r2"] - 1.0) < 1e-12
    assert fit["flat_y"]["slope"] == 0.0 and fit["flat_y"]["r2"] is None
    assert fit["flat_x"]["slope"] is None and fit["single"]["intercept"] is None


def test_first_row_tie_goes_to_smaller_activity(spark):
    # Made-up repeat of the first key with a larger activity (5 against 2).
    extra = spark.createDataFrame([(1, 1385967600000, 0, None, None, None, None, 5.0, DAY_FILE)],
                                  ACTIVITY_SCHEMA)
    classes = zoning.classify_zones_reference_edges(day_rows(spark).unionByName(extra))
    means = as_dict(classes, "cell_id", "mean_share")
    assert abs(means[1] - 6.0 / 17.0) < 1e-12


def test_edge_rule_plan_has_no_sort_aggregate(spark):
    plan = zoning.classify_zones_reference_edges(day_rows(spark))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "SortAggregate" not in plan and "Window" not in plan


def test_distributed_dense_rank_matches_window(spark):
    import random
    from pyspark.sql import Window
    rnd = random.Random(11)
    # Made-up values with many ties, in three groups of very different sizes.
    rows = [(g, i, float(rnd.randint(0, size // 3))) for g, size in (("a", 3000), ("b", 40), ("c", 1))
            for i in range(size)]
    df = spark.createDataFrame(rows, "g string, k bigint, v double")
    got = {(r["g"], r["k"]): r["rank"] for r in pollution.dense_rank_desc(df, "g", "v", buckets=16).collect()}
    want = {(r["g"], r["k"]): r["r"] for r in
            df.withColumn("r", F.dense_rank().over(Window.partitionBy("g").orderBy(F.desc("v")))).collect()}
    assert got == want
