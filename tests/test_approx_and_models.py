"""Approximate jobs within their stated bounds; clustering and forecast checked on made-up data
and on a held-out date."""

import datetime
import math
import random

from pyspark.sql import functions as F

from cityzones.operators import profiles
from cityzones.plans import activity, models, pollution, zoning
from cityzones.sources.tables import ACTIVITY_SCHEMA, read_table

from .conftest import data_dir


def test_approx_distinct_countries(spark):
    folder = data_dir("sf0.1")
    exact = {r["cell_id"]: r["n"] for r in read_table(spark, folder, "activity").groupBy("cell_id")
             .agg(F.countDistinct("country_id").alias("n")).collect()}
    got = activity.approx_distinct_countries(spark, folder).collect()
    close = sum(abs(r["approx_countries"] - exact[r["cell_id"]]) <= 0.05 * exact[r["cell_id"]] for r in got)
    assert close >= 0.95 * len(got) and all(r["approx_countries"] >= 1 for r in got)


def test_approx_top_countries(spark):
    folder = data_dir("sf0.1")
    rows = read_table(spark, folder, "activity")
    total = rows.count()
    exact = {r["country_id"]: r["count"] for r in rows.groupBy("country_id").count().collect()}
    got = activity.approx_top_countries(spark, folder).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) <= 10
    ids = {r["country_id"] for r in got}
    assert all(c in ids for c, n in exact.items() if n > 0.01 * total)
    assert all(abs(r["approx_rows"] - exact[r["country_id"]]) <= 0.01 * total for r in got)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_approx_quantiles(spark):
    folder = data_dir("sf0.1")
    from cityzones.operators import zoning as zops
    labelled = zops.label_days_with_class(zops.daily_work_share(read_table(spark, folder, "activity")))
    values = {}
    for r in labelled.where(F.col("work_share").isNotNull()).collect():
        values.setdefault(r["zone"], []).append(r["work_share"])
    for r in zoning.approx_share_quantiles(spark, folder).collect():
        assert r["n_shares"] == len(values[r["zone"]])
        assert _rank_ok(values[r["zone"]], r["p50"], 0.5) and _rank_ok(values[r["zone"]], r["p90"], 0.9)
    readings = {}
    from cityzones.operators import pollution as pops
    for r in pops.parse_readings(read_table(spark, folder, "sensor_readings")).where(F.col("val").isNotNull()).collect():
        readings.setdefault(r["sens_id"], []).append(r["val"])
    for r in pollution.approx_sensor_median(spark, folder).collect():
        assert r["n_values"] == len(readings[r["sens_id"]])
        assert _rank_ok(readings[r["sens_id"]], r["median"], 0.5)


def _made_up_activity(spark, cells_by_shape, days=28, seed=1):
    """Made-up activity: day-time cells peak at 11:00, night-life cells at 22:00, with a weekly
    rhythm and noise."""
    rnd = random.Random(seed)
    rows = []
    start = datetime.datetime(2013, 11, 1, tzinfo=datetime.timezone.utc)
    for cell, shape in cells_by_shape.items():
        for d in range(days):
            day = start + datetime.timedelta(days=d)
            weekend = day.weekday() >= 5
            for h in range(24):
                local_h = (h + 1) % 24
                peak = 11 if shape == "day" else 22
                base = 100 * math.exp(-((local_h - peak) ** 2) / 8) + 5
                base *= 0.4 if (weekend and shape == "day") else 1.0
                value = base * (1 + 0.05 * rnd.uniform(-1, 1))
                epoch = int((day + datetime.timedelta(hours=h)).timestamp() * 1000)
                rows.append((cell, epoch, 39, None, None, None, None, value, "made-up"))
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def test_clusters_separate_profiles(spark):
    shapes = {c: ("day" if c % 2 else "night") for c in range(1, 21)}
    act = _made_up_activity(spark, shapes, days=7)
    got = profiles.cluster_profiles(profiles.hourly_profiles(act), k=2).collect()
    by_cluster = {}
    for r in got:
        by_cluster.setdefault(r["cluster"], set()).add(shapes[r["cell_id"]])
    assert len(by_cluster) == 2 and all(len(s) == 1 for s in by_cluster.values())
    peaks = {shapes[r["cell_id"]]: r["peak_hour"] for r in got}
    assert peaks == {"day": 11, "night": 22}


def test_forecast_beats_persistence_on_held_out_days(spark):
    act = _made_up_activity(spark, {1: "day", 2: "night", 3: "day"}, days=28, seed=4)
    # Monday 2013-11-25 follows a weekend, where persistence is wrong for day-time cells.
    result = profiles.forecast_backtest(act, datetime.date(2013, 11, 25)).first()
    assert result["n"] == 3 * 24
    assert result["mae_seasonal"] < result["mae_naive"]


def test_forecast_job_shape(spark):
    out = models.activity_forecast_next_day(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert {r["forecast_date"] for r in rows} == {datetime.date(2014, 1, 1)}
    cells = {r["cell_id"] for r in rows}
    assert len(rows) == 24 * len(cells) and all(r["forecast"] >= 0 for r in rows)


def test_no_activity_gives_no_forecast(spark, scratch):
    spark.createDataFrame([], ACTIVITY_SCHEMA).write.parquet(f"{scratch}/activity.parquet")
    assert models.activity_forecast_next_day(spark, scratch).isEmpty()
    assert models.activity_forecast_backtest(spark, scratch).first()["n"] == 0
