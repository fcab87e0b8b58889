"""The command line runs a job over a table folder and the two raw-delivery jobs."""

import os

from cityzones.__main__ import jobs, main

from .conftest import data_dir
from .test_raw_deliveries import write_raw


def test_run_writes_result(spark, scratch):
    out = os.path.join(scratch, "classes")
    main(["run", "classify_zones", "--data", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
    assert "zone_pollution_report" in jobs() and "upsert_daily_shares" in jobs()


def test_raw_commands(spark, scratch, capsys):
    write_raw(data_dir("sf0.001"), scratch)
    zones = os.path.join(scratch, "zones")
    main(["build-zones", "--days", os.path.join(scratch, "days"), "--grid",
          os.path.join(scratch, "grid.geojson"), "--out", zones])
    main(["report", "--zones", zones, "--legend", os.path.join(scratch, "legend.csv"),
          "--readings", os.path.join(scratch, "readings")])
    assert "sensor_id" in capsys.readouterr().out
