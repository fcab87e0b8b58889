"""Command line: run a job over a table folder or over raw deliveries.

    python -m cityzones run zone_pollution_report --data /data/tables --out /data/report
    python -m cityzones build-zones --days /raw/days --grid /raw/grid.geojson --out /data/zones
    python -m cityzones report --zones /data/zones --legend /raw/legend.csv --readings /raw/readings

``run`` writes the job's result as Parquet to ``--out`` (or shows it without ``--out``).
"""

from __future__ import annotations

import argparse
import inspect

from cityzones import settings
from cityzones.plans import (activity, deliveries, grid, incremental, models, pollution, quality,
                             streams, zoning)
from cityzones.session import local_session

PLAN_MODULES = (activity, zoning, pollution, grid, quality, incremental, streams, models)


def jobs() -> dict:
    """Every job of the plans that takes (spark, data_dir), by name."""
    found = {}
    for mod in PLAN_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cityzones")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    build = sub.add_parser("build-zones", help="classify cells from raw day files and a GeoJSON grid")
    build.add_argument("--days", required=True)
    build.add_argument("--grid", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--first", default=settings.SPAN_START)
    build.add_argument("--last", default=settings.SPAN_END)
    report = sub.add_parser("report", help="pollution report from zone datasets and raw sensor files")
    report.add_argument("--zones", required=True)
    report.add_argument("--legend", required=True)
    report.add_argument("--readings", required=True)
    report.add_argument("--zone", default="work", choices=settings.ZONES)
    report.add_argument("--reference-bounds", action="store_true")
    report.add_argument("--skip-nulls", action="store_true")
    args = parser.parse_args(argv)

    spark = local_session() if not _has_session() else _active()
    if args.command == "run":
        df = jobs()[args.job](spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(100, truncate=False)
    elif args.command == "build-zones":
        deliveries.build_zones_from_files(spark, args.days, args.grid, args.out, args.first, args.last) \
            .groupBy("zone").count().show()
    else:
        deliveries.zone_pollution_report_from_files(
            spark, args.zones, args.legend, args.readings, args.zone,
            reference_bounds=args.reference_bounds, skip_nulls=args.skip_nulls) \
            .orderBy("id", "sensor_id").show(100, truncate=False)


def _active():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


def _has_session() -> bool:
    return _active() is not None


if __name__ == "__main__":
    main()
