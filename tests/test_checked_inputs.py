"""Bad deliveries stop the jobs, whichever columns a job reads; null types and empty tables keep their rows."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cityzones.operators import ingest, pollution, profiles, zoning
from cityzones.plans import pollution as pollution_plans
from cityzones.plans.common import checked_activity
from cityzones.sources.tables import ACTIVITY_SCHEMA, read_table

from .conftest import data_dir


def altered_activity(spark, scratch, change):
    """A copy of the small activity table after ``change``, made up for the test."""
    change(read_table(spark, data_dir("sf0.001"), "activity")).write.parquet(f"{scratch}/activity.parquet")
    return scratch


@pytest.mark.parametrize("key", ["cell_id", "epoch_ms", "country_id"])
def test_null_keys_stop_the_build(spark, scratch, key):
    folder = altered_activity(spark, scratch, lambda rows: rows.withColumn(
        key, F.when(F.col("source_file").contains("12-15"), None).otherwise(F.col(key))))
    with pytest.raises(Exception, match="null key"):
        zoning.classify_zones(checked_activity(spark, folder)).collect()


def test_rows_of_other_files_are_left_out(spark, scratch):
    extra = "JANUARY/sms-call-internet-mi-2014-01-01.txt"
    folder = altered_activity(spark, scratch, lambda rows: rows.unionByName(
        rows.limit(5).withColumn("source_file", F.lit(extra))))
    assert checked_activity(spark, folder).where(F.col("source_file") == extra).count() == 0


def test_reports_need_every_day_file(spark, scratch):
    folder = altered_activity(spark, scratch, lambda rows: rows.where(~F.col("source_file").contains("12-16")))
    with pytest.raises(FileNotFoundError, match="2013-12-16"):
        pollution_plans.zone_pollution_report(spark, folder)


def test_lines_are_split_once(spark):
    lines = read_table(spark, data_dir("sf0.001"), "activity_lines")
    good = ingest.good_activity_rows(ingest.parse_activity_lines(lines))
    assert good._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_rank_keeps_sensors_without_a_type(spark):
    report = spark.createDataFrame(
        [(None, 1, 5.0), (None, 2, 7.0), ("PM10", 3, 1.0)], "type string, sensor_id bigint, value double")
    got = {tuple(r) for r in pollution.zone_pollution_rank(report).collect()}
    assert got == {(None, 1, 5.0, 2, 2), (None, 2, 7.0, 1, 2), ("PM10", 3, 1.0, 1, 1)}


def test_threshold_pairs_without_cells(spark):
    means = spark.createDataFrame([], "cell_id bigint, mean_share double")
    rows = zoning.class_threshold_sweep(means).collect()
    assert len(rows) == 36 and all(r["n_work"] == r["n_relax"] == r["n_other"] == 0 for r in rows)


def test_forecast_covers_cells_with_old_or_other_history(spark):
    def at(day):
        return int(datetime.datetime(2013, 11, day, 12, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    rows = spark.createDataFrame(
        [(1, at(4), 39, None, None, None, None, 10.0, "f"), (2, at(2), 39, None, None, None, None, 10.0, "f")],
        ACTIVITY_SCHEMA)
    got = profiles.seasonal_forecast(rows, datetime.date(2013, 11, 29)).collect()
    assert len(got) == 48 and {r["n_history_days"] for r in got} == {20}
    # Cell 1 was active at 13:00 on one of the 20 working dates, cell 2 on a Saturday only.
    assert {(r["cell_id"], r["hour"], r["forecast"]) for r in got if r["forecast"]} == {(1, 13, 0.5)}


def test_reading_time_is_strict_and_zone_less(spark):
    from cityzones.functions.clock import reading_time
    # The third time does not exist in zones that moved their clocks forward that night.
    texts = ["2013/12/01 05:30", "2013/13/01 05:30", "2013/03/31 02:30", "2013-12-01 05:30", "2013/12/01 05:30\n", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(reading_time(F.col("t"))).collect()]
    assert got == [datetime.datetime(2013, 12, 1, 5, 30), None, datetime.datetime(2013, 3, 31, 2, 30), None, None, None]
