"""Readings and busy hours on small rows made up for these tests."""

import datetime

from cityzones.operators import activity, readings
from cityzones.sources.tables import ACTIVITY_SCHEMA, SENSOR_LEGEND_SCHEMA, SENSOR_READINGS_SCHEMA

FILE = "mi_pollution_7.csv"
ROWS = [
    ("7", "2013/12/02 01:00", "1,5", FILE), (" 7 ", "2013/12/02 01:00", "1.5", FILE), ("7", "2013/12/02 01:00", "2.5", FILE),
    ("8", "2013/12/02 02:00", "1", FILE), ("7", "2013/13/02 02:00", "1", FILE), ("7", "2013/12/02 02:00", "-999", FILE),
    ("7", "2013/12/02 02:00", "n/a", FILE), (None, None, None, FILE), ("7", "2014/01/01 00:00", "4", FILE),
]


def test_unusable_readings_get_a_reason(spark):
    checked = readings.check_readings(spark.createDataFrame(ROWS, SENSOR_READINGS_SCHEMA))
    assert [r["reason"] for r in checked.collect()] == [
        None, None, None, "sens_id of another file", "bad obs_time", "negative val", "val is no number", "bad sens_id", None]
    clean = {r["obs_ts"]: (r["n_rows"], r["value"]) for r in readings.clean_readings(checked).collect()}
    assert clean == {datetime.datetime(2013, 12, 2, 1): (3, 2.0), datetime.datetime(2014, 1, 1): (1, 4.0)}


def test_calendar_marks_gaps(spark):
    legend = spark.createDataFrame([("9", None, None, None, None, None, None)], SENSOR_LEGEND_SCHEMA)
    found = {(r["sens_id"], str(r["obs_date"])): r for r in readings.readings_calendar(
        spark.createDataFrame(ROWS, SENSOR_READINGS_SCHEMA), legend, "2013-12-01", "2013-12-03").collect()}
    assert len(found) == 9
    monday = found[7, "2013-12-02"]
    # The decimal comma and 'n/a' hold no number here; '-999' does.
    assert (monday["n_rows"], monday["n_values"], monday["is_gap"], monday["is_working"]) == (5, 3, False, True)
    assert found[9, "2013-12-01"]["is_gap"] and not found[9, "2013-12-01"]["is_working"]


def test_one_busy_hour_stands_out(spark):
    noon = 1383303600000  # 2013-11-01 12:00 local time, a Friday
    rows = [(1, noon + day * 86_400_000, 39, 100.0 if day == 3 else 1.0, None, None, None, None, "f") for day in range(61)]
    found = activity.activity_anomalies(spark.createDataFrame(rows, ACTIVITY_SCHEMA)).collect()
    assert [(str(r["local_date"]), r["hour"], r["activity"]) for r in found] == [("2013-11-04", 12, 100.0)]
    assert abs(found[0]["usual"] - 139 / 40) < 1e-12
