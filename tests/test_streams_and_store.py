"""Streams and the incremental store: many micro-batches, stops and restarts, reloads."""

import os
import re

import pytest
from pyspark.sql import functions as F

from cityzones.operators import ingest, pollution, zoning
from cityzones.operators.activity import slot_activity
from cityzones.plans import incremental
from cityzones.sources.tables import ACTIVITY_LINES_SCHEMA, ACTIVITY_SCHEMA, SENSOR_READINGS_SCHEMA, read_table
from cityzones.streaming import activity as act_stream
from cityzones.streaming import ingest as ingest_stream
from cityzones.streaming import pollution as pol_stream
from cityzones.streaming.activity import read_stream

from .conftest import data_dir
from .helpers import rows_of, same_rows


def _file_order(name):
    """Day files in date order (the date is in the name); other files by name."""
    found = re.search(r"(\d{4}-\d{2}-\d{2})", name)
    return (found.group(1) if found else "", name)


def split_by_file(df, folder, column, n_parts):
    """Write the table as ``n_parts`` Parquet files, in order of ``column``, under ``folder``."""
    names = sorted((r[0] for r in df.select(column).distinct().collect()), key=_file_order)
    step = -(-len(names) // n_parts)
    for i in range(0, len(names), step):
        df.where(F.col(column).isin(names[i:i + step])).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"part{i:04d}"))
    return sorted(os.path.join(folder, p) for p in os.listdir(folder))


def staged(parts, target, upto):
    """Move the first ``upto`` written parts into the stream's input folder as single files."""
    os.makedirs(target, exist_ok=True)
    for p in parts[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(target, os.path.basename(p) + ".parquet")):
                os.link(os.path.join(p, f), os.path.join(target, os.path.basename(p) + ".parquet"))


def test_activity_streams_survive_restarts(spark, scratch):
    table = read_table(spark, data_dir("sf0.01"), "activity")
    parts = split_by_file(table, os.path.join(scratch, "parts"), "source_file", 12)
    source = os.path.join(scratch, "in")
    daily_root, slot_root, zone_root = (os.path.join(scratch, n) for n in ("daily", "slots", "zones"))
    for upto in (5, 12, 12):
        staged(parts, source, upto)
        rows = read_stream(spark, source, ACTIVITY_SCHEMA, "*.parquet", max_files_per_trigger=2)
        act_stream.start_daily_work_share(rows, daily_root, compact_every=2).awaitTermination()
        act_stream.start_slot_activity(rows, slot_root).awaitTermination()
        act_stream.start_zone_classes(rows, zone_root, compact_every=3).awaitTermination()
    assert os.path.isdir(os.path.join(daily_root, "daily-snapshots"))
    assert same_rows(rows_of(act_stream.current_daily_shares(spark, daily_root)), rows_of(zoning.daily_work_share(table)))
    assert same_rows(rows_of(act_stream.current_slots(spark, slot_root)), rows_of(slot_activity(table)))
    assert same_rows(rows_of(act_stream.current_classes(spark, zone_root)), rows_of(zoning.classify_zones(table)))


def test_reading_and_line_streams(spark, scratch):
    readings = read_table(spark, data_dir("sf0.01"), "sensor_readings")
    parts = split_by_file(readings, os.path.join(scratch, "rparts"), "file_name", 3)
    source, root = os.path.join(scratch, "rin"), os.path.join(scratch, "means")
    for upto in (1, 3):
        staged(parts, source, upto)
        pol_stream.start_sensor_means(read_stream(spark, source, SENSOR_READINGS_SCHEMA, "*.parquet"),
                                      root).awaitTermination()
    want = pollution.sensor_means(pollution.parse_readings(readings))
    assert same_rows(rows_of(pol_stream.current_sensor_means(spark, root)), rows_of(want))

    lines = read_table(spark, data_dir("sf0.01"), "activity_lines")
    parts = split_by_file(lines, os.path.join(scratch, "lparts"), "file_name", 4)
    source, root = os.path.join(scratch, "lin"), os.path.join(scratch, "ingest")
    for upto in (2, 4, 4):
        staged(parts, source, upto)
        ingest_stream.start_ingest(read_stream(spark, source, ACTIVITY_LINES_SCHEMA, "*.parquet",
                                               max_files_per_trigger=1), root).awaitTermination()
    parsed = ingest.parse_activity_lines(lines)
    assert same_rows(rows_of(ingest_stream.ingested_rows(spark, root)), rows_of(ingest.good_activity_rows(parsed)))
    assert same_rows(rows_of(ingest_stream.quarantine(spark, root)), rows_of(ingest.quarantined_lines(parsed)))


def test_store_reload_replaces_and_resume(spark, scratch):
    table = read_table(spark, data_dir("sf0.001"), "activity")
    store = os.path.join(scratch, "store")
    names = sorted((r[0] for r in table.select("source_file").distinct().collect()), key=_file_order)
    first = names[:10]
    for name in first:
        incremental.merge_delivery(spark, table.where(F.col("source_file") == name), name, store)
    # A reload with other contents replaces the first contribution instead of adding to it.
    doubled = table.where(F.col("source_file") == names[3]).withColumn("internet", F.lit(1000.0))
    incremental.merge_delivery(spark, doubled, names[3], store)
    # A reload with no rows removes the delivery's contribution.
    incremental.merge_delivery(spark, table.limit(0), names[3], store)
    assert incremental._dates_of(spark, store, names[3]) == set()
    incremental.merge_delivery(spark, table.where(F.col("source_file") == names[3]), names[3], store)
    # Resume: the rest of the deliveries are merged, none twice.
    incremental.merge_all(spark, table, store)
    assert same_rows(rows_of(incremental.stored_daily_shares(spark, store)), rows_of(zoning.daily_work_share(table)))
    assert same_rows(rows_of(incremental.upserted_zone_classes(spark, store)), rows_of(zoning.classify_zones(table)))


@pytest.mark.parametrize("step", ["_overwrite_dates", "_rebuild_dates", "refresh_classes"])
def test_store_recovers_from_a_stopped_reload(spark, scratch, monkeypatch, step):
    table = read_table(spark, data_dir("sf0.001"), "activity")
    names = sorted((r[0] for r in table.select("source_file").distinct().collect()), key=_file_order)[3:6]
    table = table.where(F.col("source_file").isin(names))
    store = os.path.join(scratch, "store")
    incremental.merge_all(spark, table, store)
    # The new delivery has the same name but covers other dates (made up for the test).
    moved = table.withColumn("epoch_ms", F.when(F.col("source_file") == names[1], F.col("epoch_ms") + 7 * 86_400_000)
                             .otherwise(F.col("epoch_ms")))
    real = getattr(incremental, step)

    def stop_after(*args, **kwargs):
        real(*args, **kwargs)
        raise KeyboardInterrupt

    monkeypatch.setattr(incremental, step, stop_after)
    with pytest.raises(KeyboardInterrupt):
        incremental.merge_delivery(spark, moved.where(F.col("source_file") == names[1]), names[1], store)
    monkeypatch.undo()
    incremental.merge_all(spark, moved, store)
    assert same_rows(rows_of(incremental.stored_daily_shares(spark, store)), rows_of(zoning.daily_work_share(moved)))
    assert same_rows(rows_of(incremental.upserted_zone_classes(spark, store)), rows_of(zoning.classify_zones(moved)))


def test_window_state_is_dropped(spark, scratch):
    table = read_table(spark, data_dir("sf0.001"), "activity")
    parts = split_by_file(table, os.path.join(scratch, "parts"), "source_file", 20)
    source, root = os.path.join(scratch, "in"), os.path.join(scratch, "slots")
    staged(parts, source, 20)
    rows = read_stream(spark, source, ACTIVITY_SCHEMA, "*.parquet", max_files_per_trigger=1)
    query = act_stream.start_slot_activity(rows, root)
    query.awaitTermination()
    progress = [p for p in query.recentProgress if p["stateOperators"]]
    state_rows = progress[-1]["stateOperators"][0]["numRowsTotal"]
    n_slots = slot_activity(table).count()
    assert state_rows < n_slots / 3
    assert same_rows(rows_of(act_stream.current_slots(spark, root)), rows_of(slot_activity(table)))


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    from cityzones.plans import pollution, streams
    readings = spark.read.parquet(f"{data_dir('sf0.001')}/sensor_readings.parquet")
    readings.repartition(3).write.parquet(f"{scratch}/sensor_readings.parquet")
    streamed = {tuple(r) for r in streams.streaming_sensor_means(spark, scratch).select("sens_id").collect()}
    assert streamed and streamed == {tuple(r) for r in pollution.sensor_means(spark, scratch).select("sens_id").collect()}
