"""CSV: raw-line parsing and quarantine, and the post writer's round trip."""

from __future__ import annotations

from terrace.functions.posts import POST_COLUMNS
from terrace.operators import inbox as IB

# Raw lines made up for the test: well-formed, dirty and broken records.
LINES = [
    (1, "\ufeffid,timestamp,user,text,country\r"),
    (2, '1,t1,u1,"say ""hi"", ok",X\r'),
    (3, "zz,t2,u2,plain,Y"),
    (4, "3,t3,u3,plain,"),
    (5, "4,t4,u4,plain"),
    (6, "5,t5,u5,plain,Z,extra"),
    (7, ""),
    (8, "id,timestamp,user,text,country"),
    (9, '6,t6,u6,"starts a record'),
    (10, 'and ends it",W'),
    (11, "72 ,t7, spaced ,  text  ,V"),
    (12, "99999999999,t8,u8,big,V"),
    (13, "+7,,u9,,"),
]


def _lines(spark):
    return spark.createDataFrame([("f.csv", n, l) for n, l in LINES], "file_name string, line_no int, line string")


def test_parse_records(spark):
    rows = {r.line_no: tuple(r[c] for c in POST_COLUMNS) for r in IB.parse_records(_lines(spark)).collect()}
    assert rows == {
        2: (1, "t1", "u1", 'say "hi", ok', "X"),
        3: (None, "t2", "u2", "plain", "Y"),
        4: (3, "t3", "u3", "plain", None),
        5: (4, "t4", "u4", "plain", None),
        6: (5, "t5", "u5", "plain", "Z"),
        11: (None, "t7", " spaced ", "  text  ", "V"),
        12: (None, "t8", "u8", "big", "V"),
        13: (7, None, "u9", None, None),
    }


def test_quarantine_reasons(spark):
    got = {r.line_no: list(r.reasons) for r in IB.quarantine(_lines(spark)).collect()}
    assert got == {
        3: ["bad_id"],
        5: ["missing_fields"],
        6: ["extra_fields"],
        9: ["unbalanced_quotes"],
        10: ["unbalanced_quotes"],
        11: ["bad_id"],
        12: ["bad_id"],
    }


def test_long_quoted_field_parses(spark):
    text = ("a, \"b\" " * 5000).replace('"', '""')
    df = spark.createDataFrame([("f.csv", 2, f'1,t,u,"{text}",C')], "file_name string, line_no int, line string")
    row = IB.parse_records(df).first()
    assert row.text == ("a, \"b\" " * 5000) and row.country == "C"
