"""Raw line parsing: every kind of defect goes to quarantine with a reason; blanks are skipped."""

from cityzones.operators import ingest
from cityzones.sources.tables import ACTIVITY_LINES_SCHEMA

GOOD = "1\t1385967600000\t39\t1.5\t\t 2 \t-3e-1\t.5"
# Made-up lines for the test, each with one defect.
CASES = [
    (GOOD, None),
    (GOOD + "\r", None),
    ("\ufeff" + GOOD, None),
    (GOOD + "\textra", None),
    ("", "blank"),
    ("\r", "blank"),
    ("1\t1385967600000\t39\t1", "fewer than 8 fields"),
    ("\t1385967600000\t39\t\t\t\t\t", "bad cell_id"),
    ("1\t13859676x\t39\t\t\t\t\t", "bad epoch_ms"),
    ("1\t1385967600000\t 39\t\t\t\t\t", "bad country_id"),
    ("1\t1385967600000\t39\tabc\t\t\t\t", "bad sms_in"),
    ("1\t1385967600000\t39\t\t1,5\t\t\t", "bad sms_out"),
    ("1\t1385967600000\t39\t\t\tNaN\t\t", "bad calls_in"),
    ("1\t1385967600000\t39\t\t\t\t\u22121\t", "bad calls_out"),
    ("1\t1385967600000\t39\t\t\t\t\tInfinity", "bad internet"),
    ("1\t99999999999\t9999999999\t\t\t\t\t", "bad country_id"),
]


def test_line_checks(spark):
    lines = spark.createDataFrame([("f.txt", i, line) for i, (line, _) in enumerate(CASES)],
                                  ACTIVITY_LINES_SCHEMA)
    checked = {r["line_no"]: r for r in ingest.check_lines(lines).collect()}
    for i, (_, expected) in enumerate(CASES):
        row = checked[i]
        if expected == "blank":
            assert row["blank"] and row["reason"] is None
        else:
            assert not row["blank"]
            assert row["reason"] == expected, (i, row["reason"])
    good = checked[0]
    assert (good["cell_id"], good["epoch_ms"], good["country_id"]) == (1, 1385967600000, 39)
    assert (good["sms_in"], good["sms_out"], good["calls_in"], good["calls_out"], good["internet"]) == \
        (1.5, None, 2.0, -0.3, 0.5)


def test_counts_per_file(spark):
    lines = spark.createDataFrame([("f.txt", i, line) for i, (line, _) in enumerate(CASES)],
                                  ACTIVITY_LINES_SCHEMA)
    row = ingest.line_counts(lines).first()
    n_bad = sum(1 for _, e in CASES if e not in (None, "blank"))
    assert (row["n_lines"], row["n_blank"], row["n_bad"]) == (len(CASES), 2, n_bad)
    parsed = ingest.parse_activity_lines(lines)
    assert ingest.good_activity_rows(parsed).count() == 4
    assert ingest.quarantined_lines(parsed).count() == n_bad


def test_audit_marks_missing_file(spark):
    lines = spark.createDataFrame(
        [("DECEMBER/sms-call-internet-mi-2013-12-01.txt", 1, GOOD),
         ("DECEMBER/sms-call-internet-mi-2013-12-03.txt", 1, ""),
         ("NOVEMBER/sms-call-internet-mi-2013-11-30.txt", 1, GOOD)], ACTIVITY_LINES_SCHEMA)
    audit = {str(r["local_date"]): r for r in
             ingest.activity_file_audit(lines, "2013-12-01", "2013-12-03").collect()}
    assert sorted(audit) == ["2013-12-01", "2013-12-02", "2013-12-03"]
    assert audit["2013-12-01"]["present"] and audit["2013-12-01"]["n_lines"] == 1
    assert not audit["2013-12-02"]["present"] and audit["2013-12-02"]["n_lines"] == 0
    assert audit["2013-12-03"]["n_blank"] == 1
