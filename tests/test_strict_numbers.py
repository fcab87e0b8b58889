from pyspark.sql import functions as F

from cityzones.functions.text import DECIMAL_RE, INTEGER_RE


def test_a_line_ending_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("1\r", "2.0\r", "1", "2.0")], "a string, b string, c string, d string").select(
        F.col("a").rlike(INTEGER_RE), F.col("b").rlike(DECIMAL_RE), F.col("c").rlike(INTEGER_RE), F.col("d").rlike(DECIMAL_RE))
    assert tuple(row.first()) == (False, False, True, True)
