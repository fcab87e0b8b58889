"""Line-order replay and change points on rows made up for these tests."""

import datetime

import pytest

from cityzones.operators import zoning

MONDAY = datetime.datetime(2013, 12, 2, tzinfo=datetime.timezone(datetime.timedelta(hours=1)))
SUNDAY = MONDAY - datetime.timedelta(days=1)
SCHEMA = "file string, line_no long, cell_id long, epoch_ms long, sms_in double, sms_out double, calls_in double, calls_out double, internet double"


def lines(file, *rows, day=MONDAY):
    return [(file, 3 * i, cell, int((day + datetime.timedelta(minutes=minute)).timestamp() * 1000), float(value), None, None, None, None)
            for i, (cell, minute, value) in enumerate(rows)]


NINE = 9 * 60
FILE = lines(
    "a",
    (1, 0, 1), (1, 0, 2), (1, NINE, 4), (1, NINE + 10, 100),  # first line twice, last slot out: 4 of 8
    (2, NINE, 5), (2, NINE, 5),                               # one slot only: no activity left, null
    (1, 0, 3), (1, NINE, 1), (1, 0, 50),                      # cell 1 again, replaces its share: 1 of 4
    (3, NINE, 6), (3, 0, 2), (3, NINE, 9),                    # 6 of 8
    (2, 0, 1), (2, NINE, 1), (2, 0, 7))                       # the file's last run gives nothing


def shares(cell, values):
    return [(cell, datetime.date(2013, 11, 1) + datetime.timedelta(days=i), v) for i, v in enumerate(values)]


def test_change_points(spark):
    rows = shares(1, [0.3] * 8 + [None] + [0.6] * 7) + shares(2, [0.5] * 12) + shares(3, [0.1] * 9) + \
        shares(4, [0.2, 0.9] * 3 + [0.8, 0.1] * 3) + shares(5, [0.9] + [0.3] * 11)
    found = {r["cell_id"]: r for r in zoning.zone_change_points(
        spark.createDataFrame(rows, "cell_id long, local_date date, work_share double")).collect()}
    assert set(found) == {1, 2, 4, 5}
    one = found[1]
    assert (str(one["change_date"]), one["n_before"], one["n_after"], one["before_zone"], one["after_zone"], one["changed"]) == \
        ("2013-11-10", 8, 7, "relax", "work", True)
    assert one["strength"] == pytest.approx(1) and one["after_mean"] == pytest.approx(0.6)
    # Equal shares: the earliest split, without strength. One odd day cannot stand alone.
    assert (str(found[2]["change_date"]), found[2]["strength"], found[2]["changed"]) == ("2013-11-06", None, False)
    assert found[5]["n_before"] == 5
    values = [v for _, _, v in rows if v is not None][-24:-12]

    def left(k):
        return sum((v - sum(part) / len(part)) ** 2 for part in (values[:k], values[k:]) for v in part)
    best = min(range(5, 8), key=lambda k: round(left(k), 9))
    assert found[4]["n_before"] == best and not found[4]["changed"]
    mean = sum(values) / 12
    assert found[4]["strength"] == pytest.approx(1 - left(best) / sum((v - mean) ** 2 for v in values))
