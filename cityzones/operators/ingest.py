"""Parsing raw tab-separated day-file lines, and auditing the day files of a date range.

A line is cleaned (one trailing carriage return and one leading byte-order mark removed), split
on tabs and checked field by field with regular expressions, all inside Spark's generated code.
Lines that fail get a reason and go to quarantine; blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityzones import settings
from cityzones.functions import clock
from cityzones.functions.text import DECIMAL_RE, INTEGER_RE

KEY_FIELDS = (("cell_id", "bigint"), ("epoch_ms", "bigint"), ("country_id", "int"))
ACTIVITY_COLUMNS = ("cell_id", "epoch_ms", "country_id", *settings.MEASURES)
PARSED_COLUMNS = ("file_name", "line_no", *ACTIVITY_COLUMNS)
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")
# Measure text: a decimal number with optional spaces around it.
MEASURE_RE = r"^ *" + DECIMAL_RE.removeprefix("^").removesuffix(r"\z") + r" *\z"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return, then one leading U+FEFF."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(no_cr.startswith("\ufeff"), no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def check_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``blank``, the typed activity columns and a ``reason`` (null when the
    line is good or blank).

    Fields after the eighth are ignored; keys must be ASCII integers, measures empty (null) or
    decimal numbers with spaces allowed around them."""
    clean = clean_line(F.col("line"))
    out = lines.select("file_name", "line_no", "line", (clean == "").alias("blank"),
                       F.split(clean, "\t", -1).alias("_f"))
    reason = F.when(F.col("blank"), F.lit(None).cast("string")) \
        .when(F.size("_f") < 8, F.lit("fewer than 8 fields"))
    typed = []
    for i, (name, kind) in enumerate(KEY_FIELDS):
        text = F.get(F.col("_f"), i)
        value = F.when(text.rlike(INTEGER_RE), text.try_cast(kind))
        reason = reason.when(value.isNull(), F.lit(f"bad {name}"))
        typed.append(value.alias(name))
    for j, name in enumerate(settings.MEASURES):
        text = F.get(F.col("_f"), 3 + j)
        value = F.when(text.rlike(MEASURE_RE), F.trim(text).try_cast("double"))
        reason = reason.when((text != "") & value.isNull(), F.lit(f"bad {name}"))
        typed.append(F.when(text != "", value).alias(name))
    # As a generator's output the parsed fields are computed once; as plain columns, later filters
    # and projections would each repeat the parsing.
    parsed = F.inline(F.array(F.struct(*typed, reason.alias("reason"))))
    return out.select("file_name", "line_no", "line", "blank", parsed)


def parse_activity_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines, checked: typed columns and ``reason`` (null for a good line)."""
    return check_lines(lines).where(~F.col("blank")).drop("blank")


def good_activity_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines and bad lines, in one pass."""
    checked = check_lines(lines)
    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("blank").alias("n_blank"),
        F.count_if(F.col("reason").isNotNull()).alias("n_bad"))


def expected_day_files(spark, first: str, last: str) -> DataFrame:
    """One row per date of [first, last] with the day file expected for it (Spark-generated)."""
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"),
                                                       F.lit(last).cast("date"))).alias("local_date"))
    return dates.select("local_date", clock.day_file_name(F.col("local_date")).alias("file_name"))


def activity_file_audit(lines: DataFrame, first: str, last: str) -> DataFrame:
    """Per date of the range: the expected file, whether it has lines, and its line counts."""
    expected = expected_day_files(lines.sparkSession, first, last)
    in_range = lines.join(F.broadcast(expected.select("file_name")), "file_name", "left_semi")
    counts = line_counts(in_range)
    j = expected.join(counts, "file_name", "left")
    return j.select("local_date", "file_name", F.col("n_lines").isNotNull().alias("present"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_lines", "n_blank", "n_bad")])
