"""The stored activity table on small day files made up for these tests."""

import itertools

import pytest

from cityzones.plans import current_activity as store_of
from cityzones.sources.tables import ACTIVITY_SCHEMA

NOON = 1385982000000  # 2013-12-02, noon in Rome
DAY = 86_400_000
NAN = float("nan")


def name(date):
    return f"DECEMBER/sms-call-internet-mi-2013-{date}.txt"


def row(file, cell=1, at=NOON, sms_in=None, sms_out=None, internet=None):
    return (cell, at, 39, sms_in, sms_out, None, None, internet, name(file))


FILES = {
    "12-02": [row("12-02", 1, sms_in=9.0), row("12-02", 2, sms_in=1.0, internet=5.0), row("12-02", 2, sms_in=2.0),
              row("12-02", 3, sms_in=1.0, sms_out=None), row("12-02", 3, sms_in=1.0, sms_out=0.0), row("12-02", 4, sms_in=NAN), row("12-02", 4, sms_in=7.0)],
    "12-03": [row("12-03", 1), row("12-03", 5, NOON + DAY, 1.0)],
    "12-10": [row("12-10", 5, NOON + DAY, 3.0), row("12-10", 6, NOON + 8 * DAY, 4.0)],
}
CURRENT = {(1, None, None, "12-03"), (2, 2.0, None, "12-02"), (3, 1.0, 0.0, "12-02"), (4, "nan", None, "12-02"), (5, 3.0, None, "12-10"),
           (6, 4.0, None, "12-10")}


def merge(spark, store, *files):
    rows = [r for f in files for r in (FILES[f] if isinstance(f, str) else f)]
    store_of.merge_files(spark, spark.createDataFrame(rows, ACTIVITY_SCHEMA), store)


def table(spark, store):
    rows = store_of.current_activity(spark, store).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {(r["cell_id"], "nan" if r["sms_in"] != r["sms_in"] else r["sms_in"], r["sms_out"], r["source_file"][-9:-4]) for r in rows}


@pytest.mark.parametrize("order", list(itertools.permutations(FILES))[::2])
def test_any_order_and_repeated_files_give_the_same_table(spark, scratch, order):
    for file in (*order, order[0]):
        merge(spark, scratch, file)
    assert table(spark, scratch) == CURRENT


def test_a_file_sent_again_replaces_its_rows(spark, scratch):
    merge(spark, scratch, *FILES)
    merge(spark, scratch, [row("12-10", 5, NOON + DAY, 0.5)])
    assert table(spark, scratch) == CURRENT - {(5, 3.0, None, "12-10"), (6, 4.0, None, "12-10")} | {(5, 0.5, None, "12-10")}


@pytest.mark.parametrize("step", ["best_rows", "_rebuild"])
def test_a_stop_midway_loses_and_doubles_nothing(spark, scratch, monkeypatch, step):
    merge(spark, scratch, "12-02", "12-03")

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store_of, step, stop)
        merge(spark, scratch, "12-10")
    # Another file comes first; it also repairs the days that the stop left behind.
    merge(spark, scratch, "12-02")
    merge(spark, scratch, "12-10")
    assert table(spark, scratch) == CURRENT


def test_an_empty_delivery(spark, scratch):
    merge(spark, scratch)
    assert table(spark, scratch) == set()
