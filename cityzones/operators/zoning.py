"""Zoning: daily working-hour shares, their unweighted mean per cell, and the zone classes.

The plan is one activity scan and two aggregations: rows to (cell, local date) with map-side
combining, then the small (cell, date) result to one row per cell.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.functions import clock
from cityzones.operators.activity import activity_sum, restrict_local_dates, with_local_time
from cityzones.session import ensure_checkpoint_dir

CLASS_COLUMNS = ("cell_id", "n_days", "mean_share", "zone")


def daily_work_share(activity: DataFrame, tz: str = settings.LOCAL_TZ,
                     holidays: Iterable[str] = settings.HOLIDAYS,
                     work_hours: Iterable[int] = settings.WORK_HOURS, shift_ms: int = 0,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Per cell and working local date: working-hour activity, all activity and their ratio.

    The ratio is null when the day's activity is 0. Every row counts, repeats included."""
    rows = restrict_local_dates(activity, start, end, tz, shift_ms)
    rows = with_local_time(rows.select("cell_id", "epoch_ms", *settings.MEASURES), tz, shift_ms)
    act = activity_sum()
    # The calendar test runs on the (cell, date) groups after the map-side combine, not per row.
    out = rows.groupBy("cell_id", "local_date").agg(
        F.sum(F.when(clock.is_working_time(F.col("local_ts"), work_hours), act).otherwise(0.0))
        .alias("work_activity"),
        F.sum(act).alias("total_activity"))
    out = out.where(clock.is_working_date(F.col("local_date"), holidays))
    return out.withColumn("work_share", share(F.col("work_activity"), F.col("total_activity")))


def share(part: Column, total: Column) -> Column:
    """part / total, null when total is 0 or null."""
    return F.when(total != 0, part / total)


def mean_work_share(daily: DataFrame, key: str | list[str] = "cell_id") -> DataFrame:
    """Unweighted mean of the daily shares per cell, null when any day's share is null."""
    keys = [key] if isinstance(key, str) else list(key)
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("work_share").isNull()).alias("n_null_days"),
        F.avg("work_share").alias("_avg")) \
        .withColumn("mean_share", F.when(F.col("n_null_days") == 0, F.col("_avg"))) \
        .drop("_avg")


def zone_of(mean_share: Column, lower: float = settings.RELAX_THRESHOLD,
            upper: float = settings.WORK_THRESHOLD) -> Column:
    """'work' above ``upper``, 'relax' below ``lower``, 'other' otherwise (thresholds, null)."""
    m = F.nanvl(mean_share, F.lit(None).cast("double"))
    return F.when(m > F.lit(upper), "work").when(m < F.lit(lower), "relax").otherwise("other")


def classify(means: DataFrame, lower: float = settings.RELAX_THRESHOLD,
             upper: float = settings.WORK_THRESHOLD) -> DataFrame:
    """Label the cells of ``mean_work_share`` with their zone class."""
    return means.select("cell_id", "n_days", "mean_share",
                        zone_of(F.col("mean_share"), lower, upper).alias("zone"))


def classify_zones(activity: DataFrame, tz: str = settings.LOCAL_TZ,
                   holidays: Iterable[str] = settings.HOLIDAYS,
                   work_hours: Iterable[int] = settings.WORK_HOURS,
                   lower: float = settings.RELAX_THRESHOLD, upper: float = settings.WORK_THRESHOLD,
                   shift_ms: int = 0, start: str | None = None, end: str | None = None) -> DataFrame:
    """Zone class of every cell with rows on a working date: activity to shares to classes."""
    daily = daily_work_share(activity, tz, holidays, work_hours, shift_ms, start, end)
    return classify(mean_work_share(daily), lower, upper)


def file_work_share_reference_edges(activity: DataFrame, tz: str = settings.LOCAL_TZ,
                                    holidays: Iterable[str] = settings.HOLIDAYS,
                                    work_hours: Iterable[int] = settings.WORK_HOURS,
                                    shift_ms: int = 0) -> DataFrame:
    """Per day file and cell, the working-hour share with the historical per-file edge effects.

    Within a file: the file's highest cell is left out; rows at their cell's last time slot
    weigh 0; the file's first row by (cell, time, country, activity) weighs 2 unless it weighs 0.
    Only files whose first row falls on a working date count.

    Everything is a hash aggregate over slot, (file, cell) and file keys: the last slot comes
    from ``max_by`` over slots, the first row's cell, time and country from ``min``/``min_by``.
    Only the first row's activity, a tie-break among rows of that exact key, needs the raw rows
    again; they are matched against a table of one row per day file, which Spark broadcasts while
    it is small. No window or sort ever holds a whole file."""
    rows = with_local_time(activity.select("source_file", "cell_id", "epoch_ms", "country_id",
                                           *settings.MEASURES), tz, shift_ms) \
        .withColumn("activity", activity_sum())
    work = clock.is_working_time(F.col("local_ts"), work_hours)
    slots = rows.groupBy("source_file", "cell_id", "epoch_ms").agg(
        F.sum("activity").alias("slot_total"),
        F.sum(F.when(work, F.col("activity")).otherwise(0.0)).alias("slot_work"),
        F.min("country_id").alias("min_country"))
    cells = slots.groupBy("source_file", "cell_id").agg(
        F.sum("slot_total").alias("total"), F.sum("slot_work").alias("work"),
        F.max("epoch_ms").alias("last_epoch"),
        F.max_by("slot_total", "epoch_ms").alias("last_total"),
        F.max_by("slot_work", "epoch_ms").alias("last_work"),
        F.min("epoch_ms").alias("first_epoch"),
        F.min_by("min_country", "epoch_ms").alias("first_country"))
    # The (file, cell) sums feed both the per-file keys and the shares; a checkpoint to the
    # session's shared folder computes them once instead of re-reading the raw rows per use.
    ensure_checkpoint_dir(activity.sparkSession)
    cells = cells.checkpoint()
    files = cells.groupBy("source_file").agg(
        F.max("cell_id").alias("max_cell"), F.min("cell_id").alias("first_cell"),
        F.min_by("first_epoch", "cell_id").alias("first_epoch"),
        F.min_by("first_country", "cell_id").alias("first_country"))
    first_key = files.select("source_file", F.col("first_cell").alias("cell_id"),
                             F.col("first_epoch").alias("epoch_ms"),
                             F.col("first_country").alias("country_id"))
    first_activity = rows.join(first_key, ["source_file", "cell_id", "epoch_ms", "country_id"]) \
        .groupBy("source_file").agg(F.min("activity").alias("first_activity"))
    first_ts = clock.local_ts(F.col("first_epoch"), tz, shift_ms)
    per_file = files.join(first_activity, "source_file") \
        .withColumn("first_is_work", clock.is_working_time(first_ts, work_hours)) \
        .where(clock.is_working_date(F.to_date(first_ts), holidays)) \
        .select("source_file", "max_cell", "first_cell", F.col("first_epoch").alias("file_first_epoch"),
                "first_activity", "first_is_work")
    j = cells.join(per_file, "source_file").where(F.col("cell_id") != F.col("max_cell"))
    doubled = (F.col("cell_id") == F.col("first_cell")) & \
        (F.col("file_first_epoch") != F.col("last_epoch"))
    extra = F.when(doubled, F.col("first_activity")).otherwise(0.0)
    extra_work = F.when(doubled & F.col("first_is_work"), F.col("first_activity")).otherwise(0.0)
    total = F.col("total") - F.col("last_total") + extra
    work_sum = F.col("work") - F.col("last_work") + extra_work
    return j.select("source_file", "cell_id", work_sum.alias("work_activity"),
                    total.alias("total_activity")) \
        .withColumn("work_share", share(F.col("work_activity"), F.col("total_activity")))


def classify_zones_reference_edges(activity: DataFrame, tz: str = settings.LOCAL_TZ,
                                   holidays: Iterable[str] = settings.HOLIDAYS,
                                   work_hours: Iterable[int] = settings.WORK_HOURS,
                                   lower: float = settings.RELAX_THRESHOLD,
                                   upper: float = settings.WORK_THRESHOLD,
                                   shift_ms: int = 0, file_month: int | None = None) -> DataFrame:
    """Zone classes from per-file shares with the historical edge effects.

    ``file_month`` keeps only files whose name carries a date of that month (12 reproduces the
    historical job, which kept December alone)."""
    if file_month is not None:
        activity = activity.where(F.month(clock.file_date(F.col("source_file"))) == file_month)
    shares = file_work_share_reference_edges(activity, tz, holidays, work_hours, shift_ms)
    means = mean_work_share(shares).drop("n_null_days")
    return classify(means, lower, upper)


def threshold_grid(lowers: Iterable[float], uppers: Iterable[float]) -> list[tuple[float, float]]:
    return [(lo, up) for lo in lowers for up in uppers if lo <= up]


DEFAULT_LOWERS = tuple(x / 100 for x in range(40, 46))
DEFAULT_UPPERS = tuple(x / 100 for x in range(45, 51))


def class_threshold_sweep(means: DataFrame, lowers: Iterable[float] = DEFAULT_LOWERS,
                          uppers: Iterable[float] = DEFAULT_UPPERS) -> DataFrame:
    """Cells per class for each (lower, upper) threshold pair, from ``mean_work_share``.

    Each cell row is expanded over the parameter grid by a generator and counted with map-side
    combining, so the shuffle carries one row per pair and partition."""
    pairs = F.array(*[F.struct(F.lit(float(lo)).alias("lower"), F.lit(float(up)).alias("upper"))
                      for lo, up in threshold_grid(lowers, uppers)])
    m = F.col("mean_share")
    grid = means.select(m, F.explode(pairs).alias("p")).select(m, "p.lower", "p.upper")
    counts = grid.groupBy("lower", "upper").agg(
        F.count_if(m > F.col("upper")).alias("n_work"),
        F.count_if(m < F.col("lower")).alias("n_relax"),
        F.count_if(~((m > F.col("upper")) | (m < F.col("lower"))) | m.isNull()).alias("n_other"))
    # Without any cell every pair still gets its row of zeros.
    every_pair = means.sparkSession.range(1).select(F.inline(pairs))
    return every_pair.join(counts, ["lower", "upper"], "left").select(
        "lower", "upper", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_work", "n_relax", "n_other")])


def label_days_with_class(daily: DataFrame, lower: float = settings.RELAX_THRESHOLD,
                          upper: float = settings.WORK_THRESHOLD) -> DataFrame:
    """Add each day's cell class to daily shares, computed over a window on the cell.

    The window needs the rows clustered by cell only, so no join back to the class table."""
    w = Window.partitionBy("cell_id")
    mean = F.when(F.count_if(F.col("work_share").isNull()).over(w) == 0,
                  F.avg("work_share").over(w))
    return daily.withColumn("zone", zone_of(mean, lower, upper))


def weekday_share_profile(daily: DataFrame, lower: float = settings.RELAX_THRESHOLD,
                          upper: float = settings.WORK_THRESHOLD) -> DataFrame:
    """Per class and weekday: non-null shares, their plain mean and null shares."""
    labelled = label_days_with_class(daily, lower, upper)
    return labelled.groupBy("zone", clock.weekday_name(F.col("local_date")).alias("weekday")).agg(
        F.count("work_share").alias("n_shares"),
        F.count_if(F.col("work_share").isNull()).alias("n_null"),
        F.avg("work_share").alias("avg_share"))


def approx_share_quantiles(daily: DataFrame, lower: float = settings.RELAX_THRESHOLD,
                           upper: float = settings.WORK_THRESHOLD,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the non-null daily shares per class."""
    labelled = label_days_with_class(daily, lower, upper).where(F.col("work_share").isNotNull())
    q = F.percentile_approx("work_share", [0.5, 0.9], accuracy)
    return labelled.groupBy("zone").agg(F.count(F.lit(1)).alias("n_shares"), q.alias("q")) \
        .select("zone", "n_shares", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def monthly_zone_change(daily: DataFrame, months: tuple[str, str] = ("2013-11", "2013-12"),
                        lower: float = settings.RELAX_THRESHOLD,
                        upper: float = settings.WORK_THRESHOLD) -> DataFrame:
    """Compare each cell's class from one month's dates ('yyyy-MM') with that from another's.

    One pass: shares are averaged per (cell, month), then the two months are pivoted per cell."""
    first, second = months
    per_month = mean_work_share(daily.withColumn("month", F.date_format("local_date", "yyyy-MM"))
                                .where(F.col("month").isin(first, second)), ["cell_id", "month"])
    per_month = per_month.withColumn("zone", zone_of(F.col("mean_share"), lower, upper))
    pick = {}
    for label, month in (("a", first), ("b", second)):
        pick[f"{label}_has"] = F.max(F.col("month") == month)
        pick[f"{label}_mean"] = F.max(F.when(F.col("month") == month, F.col("mean_share")))
        pick[f"{label}_zone"] = F.max(F.when(F.col("month") == month, F.col("zone")))
    wide = per_month.groupBy("cell_id").agg(*[c.alias(n) for n, c in pick.items()])
    a_zone = F.when(F.col("a_has"), F.col("a_zone"))
    b_zone = F.when(F.col("b_has"), F.col("b_zone"))
    return wide.select(
        "cell_id", F.col("a_mean").alias("november_mean"), a_zone.alias("november_zone"),
        F.col("b_mean").alias("december_mean"), b_zone.alias("december_zone"),
        F.when(a_zone.isNotNull() & b_zone.isNotNull(), a_zone != b_zone).alias("changed"))


def weekly_zone_classes(daily: DataFrame, lower: float = settings.RELAX_THRESHOLD,
                        upper: float = settings.WORK_THRESHOLD) -> DataFrame:
    """Each cell's class per calendar week (Monday start) from that week's daily shares."""
    week = F.date_sub(F.col("local_date"), F.weekday(F.col("local_date")))
    means = mean_work_share(daily.withColumn("week_start", week), ["cell_id", "week_start"])
    return means.select("cell_id", "week_start", "n_days", "mean_share",
                        zone_of(F.col("mean_share"), lower, upper).alias("zone"))


def zone_change_points(daily: DataFrame, least_dates: int = 5, lower: float = settings.RELAX_THRESHOLD,
                       upper: float = settings.WORK_THRESHOLD) -> DataFrame:
    """The date on which each cell's daily shares are best split into an earlier and a later part.

    The best split leaves the smallest squared differences from the means of the two parts, each of
    ``least_dates`` dates or more; to nine decimals, the earliest wins ties. ``strength`` is the part
    of the squared differences that it explains, null when there are none. A cell has ``changed`` when
    the parts' classes differ and chance hardly explains the split. Dates without a share are skipped.

    All splits are judged from one running sum over a cell's dates."""
    cell = Window.partitionBy("cell_id")
    dates = cell.orderBy("local_date")
    known = daily.where("work_share is not null").select(
        "cell_id", "local_date", "work_share", F.count("*").over(cell).alias("n"), F.avg("work_share").over(cell).alias("mean"))
    # Sums of differences from the cell's own mean keep the small numbers exact.
    known = known.withColumn("apart", F.col("work_share") - F.col("mean")) \
        .withColumn("squares", F.sum(F.col("apart") ** 2).over(cell))
    before = dates.rowsBetween(Window.unboundedPreceding, -1)
    splits = known.select("cell_id", "local_date", "n", "mean", "squares", F.count("*").over(before).alias("n_before"),
                          F.sum("apart").over(before).alias("sum")) \
        .withColumn("n_after", F.col("n") - F.col("n_before")).where((F.col("n_before") >= least_dates) & (F.col("n_after") >= least_dates))
    explained = F.col("sum") ** 2 * (1 / F.col("n_before") + 1 / F.col("n_after"))
    rank = F.struct(F.round(F.greatest(F.col("squares") - explained, F.lit(0.0)), 9), "local_date")
    best = splits.groupBy("cell_id").agg(F.min_by(F.struct("*", explained.alias("explained")), rank).alias("s")).select("s.*")
    before_mean, after_mean = F.col("mean") + F.col("sum") / F.col("n_before"), F.col("mean") - F.col("sum") / F.col("n_after")
    strength = F.when(F.round("squares", 9) != 0, F.least(F.col("explained") / F.col("squares"), F.lit(1.0)))
    zones = [zone_of(m, lower, upper) for m in (before_mean, after_mean)]
    rare = (1 - strength) ** F.col("n") < 1 / F.col("n").cast("double") ** 3
    return best.select("cell_id", F.col("local_date").alias("change_date"), "n_before", "n_after", before_mean.alias("before_mean"),
                       after_mean.alias("after_mean"), zones[0].alias("before_zone"), zones[1].alias("after_zone"),
                       strength.alias("strength"), F.coalesce((zones[0] != zones[1]) & rare, F.lit(False)).alias("changed"))
