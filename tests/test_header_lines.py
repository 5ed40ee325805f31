"""Quoting, empty fields and long fields in raw header lines (invented lines)."""

from __future__ import annotations

import pytest

from ordertrail.sources.header_extract import parse_header_lines

GOOD = ["100", "0000000001", "2025-01-02", "10:00:00", "ANNA", "TA", "12.50", "EUR", "1000", "10", "01", "0000000007", "ref"]


def line(**changed: str) -> str:
    fields = dict(zip(("client", "document", "date", "time", "user", "kind", "amount", "currency", "org", "way", "part", "customer", "text"), GOOD))
    return ",".join((fields | changed).values())


@pytest.mark.parametrize("text, reason, reference", [
    (line(), None, "ref"),
    (line(document='""'), "missing_key", None),
    (line(date='""'), None, "ref"),
    (line(text='""'), None, None),
    (line(text='"a, ""b"""'), None, 'a, "b"'),
    (line(text='pipe 5"x3" steel'), None, 'pipe 5"x3" steel'),
    (line(text='"open'), "field_count", None),
    (line(amount="1.50\r"), "bad_amount", None),
    (line(text='"' + "x" * 300_000 + '"'), None, "x" * 300_000),
    (line(text='"' + '""' * 20_000 + '"'), None, '"' * 20_000),
    (line(text='"' + "x" * 300_000), "field_count", None),
])
def test_header_line(spark, text, reason, reference):
    lines = spark.createDataFrame([("f.csv", 1, text)], "file_name string, line_no long, line string")
    row = parse_header_lines(lines).first()
    assert (row["reason"], row["BSTNK"]) == (reason, reference)
