"""Sensors and their readings on small rows made up for these tests."""

import datetime
import math
import random

import pytest

from cityzones.operators import nearest, sensors
from cityzones.plans import sensors as jobs
from cityzones.sources.tables import ACTIVITY_SCHEMA, SENSOR_LEGEND_SCHEMA

from .conftest import data_dir

READINGS = "sens_id long, obs_ts timestamp_ntz, value double"


def directory(spark, *rows):
    return {r["sensor_id"]: tuple(r)[1:] for r in sensors.sensor_directory(spark.createDataFrame(rows, SENSOR_LEGEND_SCHEMA)).collect()}


def test_directory_tidies_and_merges_equal_entries(spark):
    found = directory(spark, (" 7", " Via  Piè ", "45,5", "9.1", "PM10 ", "μg/m³", "24h"),
                      ("7", "Via Piè", "45.5", "9,1", "PM10", "µg/m³", " 24h"), (None, "lost", "1", "1", "a", "b", "1h"))
    assert found == {7: ("Via Piè", 45.5, 9.1, "PM10", "µg/m³", "24h", 2, 1)}


@pytest.mark.parametrize("winner, loser", [
    # A position beats frequency, frequency beats text, then each column in turn, null lowest.
    ([("A", "1", "1", "t", "u", "i")], [("Z", "1", None, "t", "u", "i")] * 3),
    ([("A", "1", "1", "t", "u", "i")] * 2, [("Z", "1", "1", "t", "u", "i")]),
    ([("b", "1", "1", "a", "u", "i")], [("B", "1", "1", "z", "u", "i")]),
    ([("", "1", "1", "t", "u", "i")], [(None, "1", "1", "z", "u", "i")]),
    ([("A", "1", "1", "t2", "a", "i")], [("A", "1", "1", "t1", "u", "i")]),
    ([("A", "1", "1", "t", "u2", "1h")], [("A", "1", "1", "t", "u1", "8h")]),
    ([("A", "1", "1", "t", "u", "8h")], [("A", "2", "1", "t", "u", "1h")]),
    ([("A", "10", "1", "t", "u", "i")], [("A", "9", "2", "t", "u", "i")]),
    ([("A", "1", "10", "t", "u", "i")], [("A", "1", "9", "t", "u", "i")]),
])
def test_directory_ties(spark, winner, loser):
    (found,) = directory(spark, *[("5", *r) for r in loser + winner]).values()
    street, latitude, longitude, *rest = winner[0]
    assert found == (street, float(latitude), float(longitude), *rest, len(winner + loser), 2)


def at(text):
    return datetime.datetime.fromisoformat(text)


def test_activity_since_the_reading_before(spark):
    readings = spark.createDataFrame([(1, at("2013-12-02 10:00"), 5.0), (1, at("2013-12-02 12:00"), 6.0), (1, at("2013-12-02 18:00"), 7.0),
                                      (2, at("2013-12-02 11:00"), 8.0), (3, at("2013-12-02 11:00"), 9.0)], READINGS)
    nine = 1385971200000  # 2013-12-02 09:00 in Rome
    slots = [(4, nine + m * 60_000, c, 1.0, None, 2.0 ** k, None, None, "f")
             for k, (m, c) in enumerate([(50, 39), (60, 39), (60, 0), (170, 39), (180, 39), (600, 39)])]
    cells = spark.createDataFrame([(1, 4), (2, 4)], "sens_id long, cell_id long")
    found = sensors.readings_with_activity(readings, cells, spark.createDataFrame(slots + slots[:1], ACTIVITY_SCHEMA))
    assert {(r["sens_id"], r["obs_ts"].hour): (r["prev_ts"] and r["prev_ts"].hour, r["n_rows"], r["activity"]) for r in found.collect()} == {
        (1, 10): (None, None, None), (1, 12): (10, 3, 3 + 2.0 + 4.0 + 8.0), (1, 18): (12, 1, 1 + 16.0), (2, 11): (None, None, None)}


def test_gaps_and_values_at_the_limit_end_an_episode(spark):
    levels = {"2013-12-01": 51.0, "2013-12-02": 52.0, "2013-12-03": 50.0, "2013-12-04": 60.0, "2013-12-06": 61.0, "2013-12-07": 70.0,
              "2013-12-08": 51.0, "2013-12-09": 1.0}
    rows = [(1, datetime.date.fromisoformat(d), v) for d, v in levels.items()] + [(2, datetime.date(2013, 12, 1), 124.0),
                                                                               (3, datetime.date(2013, 12, 1), 999.0)]
    listed = spark.createDataFrame([(1, "pm10"), (2, "Biossido di Zolfo"), (3, "Ozono"), (4, "PM10")], "sensor_id long, type string")
    zones = spark.createDataFrame([(1, "work")], "sens_id long, zone string")
    found = sensors.limit_breaches(spark.createDataFrame(rows, "sens_id long, obs_date date, level double"), listed, zones)
    assert sorted(map(tuple, found.collect())) == [(1, "pm10", "work", 8, 6, 70.0, 3), (2, "Biossido di Zolfo", None, 1, 0, 124.0, 0)]


def levels_of(spark, values):
    day = datetime.date(2013, 11, 1)
    return spark.createDataFrame([(1, day + datetime.timedelta(days=2 * i), float(v)) for i, v in enumerate(values)],
                                 "sens_id long, obs_date date, level double")


def test_forecasts_use_earlier_levels_only(spark):
    first = sensors.forecast_levels(levels_of(spark, [5, 1, 2, 3, 4, 5, 6, 7])).first()
    assert (str(first["forecast_date"]), first["forecast"], first["naive_error"]) == ("2013-11-16", 4.0, 10 / 7)
    expected = [5, 3, 8 / 3, 11 / 4, 3, 20 / 6, 26 / 7]
    assert first["model_error"] == pytest.approx(sum(abs(v - e) for v, e in zip(range(1, 8), expected)) / 7)
    # A changed last level moves the last error by as much, and no other forecast.
    changed = sensors.forecast_levels(levels_of(spark, [5, 1, 2, 3, 4, 5, 6, 107])).first()
    assert changed["model_error"] - first["model_error"] == pytest.approx(100 / 7)
    assert sensors.forecast_levels(levels_of(spark, range(7))).isEmpty()


def test_forecasts_beat_repeating_the_last_level(spark):
    rows = [r for r in jobs.pollution_forecast_next_day(spark, data_dir("sf0.1")).collect() if r["naive_error"] > 0]
    assert len(rows) > 10 and sum(r["model_error"] / r["naive_error"] for r in rows) / len(rows) <= 1


def metres(a, b):
    (x, y), (u, v) = [[math.radians(t) for t in p] for p in (a, b)]
    return 2 * 6371000 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))


def test_nearest_points_equal_a_full_comparison(spark):
    draw = random.Random(4)
    places = [(i, 9 + draw.random() * 0.4, 45 + draw.random() * 0.3) for i in range(80)]
    # One kind is crowded in a corner, one is spread out, one has two points only.
    points = [(i, "a", 9.001 + draw.random() * 0.002, 45.001) for i in range(60)] + [(100 + i, "a", 9.001, 45.001) for i in range(20)] + \
        [(200 + i, "b", 8 + draw.random() * 2, 44 + draw.random() * 2) for i in range(60)] + [(300, "c", 9.0, 45.0), (301, "c", 12.0, 46.0)]
    found = nearest.nearest_points(spark.createDataFrame(places, "place_id long, lon double, lat double"),
                                   spark.createDataFrame(points, "point_id long, kind string, lon double, lat double"), ["kind"], 3)
    found = {(r["place_id"], r["kind"], r["rank"]): r["point_id"] for r in found.collect()}
    for i, *place in places:
        for kind in "abc":
            order = sorted((metres(place, p[2:]), p[0]) for p in points if p[1] == kind)[:3]
            assert [found.pop((i, kind, k + 1)) for k in range(len(order))] == [p for _, p in order]
    assert not found


def test_a_sensor_in_the_centre_gives_its_own_level(spark):
    rows = [(1, "a", 7, 0.0, 1, 5.0), (1, "a", 8, 0.0, 2, 50.0), (1, "a", 9, 1.0, 3, 6.0), (2, "a", 7, 1.0, 1, 5.0), (2, "a", 9, 2.0, 2, 10.0)]
    near = spark.createDataFrame(rows, "place_id long, kind string, point_id long, distance_m double, rank int, level double")
    found = sorted(map(tuple, nearest.weighted_levels(near, ["kind"]).collect()))
    assert found == [(1, "a", 5.0, 3, 7, 0.0), (2, "a", (5 + 10 / 4) / 1.25, 2, 7, 1.0)]
