"""Header extract loading against a brute-force parser, replication tables and view publishing."""

from __future__ import annotations

import csv
import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordertrail.plans import extract as x
from ordertrail.plans import publishing as p
from ordertrail.sources.header_extract import parse_header_lines
from ordertrail.sources.replication import append_changes
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of


def brute_force(line: str):
    """Brute-force parse of one line with Python's csv module: (reason, fields)."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return "empty_line", None
    try:
        rows = list(csv.reader([line], strict=True))
    except csv.Error:
        return "field_count", None
    fields = rows[0] if rows else []
    if len(fields) != 13:
        return "field_count", None
    vals = [None if f == "" else f for f in fields]
    if vals[0] is None or vals[1] is None:
        return "missing_key", None
    if vals[2] is not None:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", vals[2]):
            return "bad_date", None
        try:
            date.fromisoformat(vals[2])
        except ValueError:
            return "bad_date", None
    if vals[6] is not None and not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", vals[6]):
        return "bad_amount", None
    return None, vals


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, folder):
    d = data_dir(folder)
    table = pq.read_table(f"{d}/vbak_extract.parquet").to_pylist()
    want_reason = Counter()
    want_loaded = Counter()
    for row in table:
        reason, vals = brute_force(row["line"])
        want_reason[(row["file_name"], row["line_no"], reason)] += 1
        if reason is None:
            want_loaded[(row["file_name"], row["line_no"], vals[0], vals[1], vals[3], vals[12])] += 1
    parsed = parse_header_lines(spark.read.parquet(f"{d}/vbak_extract.parquet")).collect()
    got_reason = Counter((r.file_name, r.line_no, r.reason) for r in parsed)
    got_loaded = Counter((r.file_name, r.line_no, r.MANDT, r.VBELN, r.ERZET, r.BSTNK) for r in parsed
                         if r.reason is None)
    assert got_reason == want_reason
    assert got_loaded == want_loaded


def test_made_up_lines(spark):
    # Lines invented for this test, one per rule.
    lines = [
        ("f.csv", 1, '100,0000000001,2025-01-02,10:00:00,U1,OR,1.50,EUR,1000,10,00,0001,"a, ""b"""\r'),
        ("f.csv", 2, ",0000000001,2025-01-02,10:00:00,U1,OR,1.50,EUR,1000,10,00,0001,x"),
        ("f.csv", 3, "100,0000000001,2025-13-02,10:00:00,U1,OR,1.50,EUR,1000,10,00,0001,x"),
        ("f.csv", 4, "100,0000000001,2025-01-02,10:00:00,U1,OR,1,50,EUR,1000,10,00,0001,x"),
        ("f.csv", 5, "100,0000000001,2025-01-02,10:00:00,U1,OR,n/a,EUR,1000,10,00,0001,x"),
        ("f.csv", 6, "\r"),
        ("f.csv", 7, '100,"unclosed,2025'),
        ("f.csv", 8, "100,0000000001,,,,,,,,,,,"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {row.line_no: row for row in parse_header_lines(df).collect()}
    assert [got[i].reason for i in range(1, 9)] == [
        None, "missing_key", "bad_date", "field_count", "bad_amount", "empty_line", "field_count", None]
    assert got[1].BSTNK == 'a, "b"' and str(got[1].NETWR) == "1.50" and got[1].ERDAT == date(2025, 1, 2)
    assert got[8].ERDAT is None and got[8].NETWR is None and got[8].BSTNK is None


def test_load_writes_every_line_once_and_rerun_replaces(spark, tmp_path):
    d = data_dir("odd")
    out = str(tmp_path / "headers")
    first = x.load_header_extract_job(spark, d, output=out).count()
    again = x.load_header_extract_job(spark, d, output=out)
    quarantine = x.quarantine_of_load(spark, out)
    total = pq.read_metadata(f"{d}/vbak_extract.parquet").num_rows
    assert again.count() == first
    assert first + quarantine.count() == total
    lazy = x.extract_line_quarantine_job(spark, d)
    assert rows_of(lazy.collect()) == rows_of(quarantine.collect())


def test_reconciliation_statuses(spark):
    d = data_dir("sf0.01")
    df = x.extract_vs_header_reconciliation_job(spark, d)
    loaded = x.load_header_extract(spark.read.parquet(f"{d}/vbak_extract.parquet"))
    loaded.createOrReplaceTempView("extract_loaded")
    spark.read.parquet(f"{d}/vbak.parquet").createOrReplaceTempView("vbak_t")
    want = spark.sql("""
      WITH xs AS (SELECT MANDT, VBELN, max(NETWR) AS e FROM extract_loaded GROUP BY MANDT, VBELN),
      ts AS (SELECT MANDT, VBELN, max(NETWR) AS t FROM vbak_t GROUP BY MANDT, VBELN)
      SELECT coalesce(xs.MANDT, ts.MANDT), coalesce(xs.VBELN, ts.VBELN), e, t,
             CASE WHEN ts.VBELN IS NULL THEN 'only_extract' WHEN xs.VBELN IS NULL THEN 'only_table'
                  ELSE 'netwr_differs' END
      FROM xs FULL OUTER JOIN ts ON xs.MANDT = ts.MANDT AND xs.VBELN = ts.VBELN
      WHERE xs.VBELN IS NULL OR ts.VBELN IS NULL OR NOT (e <=> t)""")
    assert rows_of(df.collect()) == rows_of(want.collect())


def test_replication_tables_created_once(spark, tmp_path):
    d = data_dir("sf0.001")
    loc = str(tmp_path / "raw")
    first = {row.table_name: row for row in p.create_replication_tables_job(spark, d, location=loc).collect()}
    assert sorted(first) == sorted(p.REPLICATED_TABLES)
    vbap_cols = len(spark.read.parquet(f"{d}/vbap.parquet").columns)
    assert first["vbap"].column_count == vbap_cols + 3 and all(r.row_count == 0 for r in first.values())
    # Append five change rows, then create again: the table and its rows are kept.
    src = spark.read.parquet(f"{d}/vbap.parquet")
    extra = (src.limit(5).withColumn("operation_flag", F.lit("I")).withColumn("is_deleted", F.lit(False))
             .withColumn("recordstamp", F.current_timestamp()))
    append_changes(extra, loc, "vbap")
    second = {row.table_name: row for row in p.create_replication_tables_job(spark, d, location=loc).collect()}
    assert second["vbap"].row_count == 5 and second["mara"].row_count == 0


def test_lines_from_text_files_numbers_lines_per_file(spark, tmp_path):
    from ordertrail.sources.header_extract import lines_from_text_files

    folder = tmp_path / "extracts"
    folder.mkdir()
    # Made-up extract files: one with CRLF endings and a trailing newline, one without.
    (folder / "vbak_2025-01_00001.csv").write_bytes(b"100,0000000001\r\n100,0000000002\r\n")
    (folder / "vbak_2025-02_00002.csv").write_bytes(b"200,0000000003\n\n200,0000000004")
    got = sorted((r.file_name, r.line_no, r.line) for r in lines_from_text_files(spark, str(folder)).collect())
    assert got == [
        ("vbak_2025-01_00001.csv", 1, "100,0000000001\r"),
        ("vbak_2025-01_00001.csv", 2, "100,0000000002\r"),
        ("vbak_2025-02_00002.csv", 1, "200,0000000003"),
        ("vbak_2025-02_00002.csv", 2, ""),
        ("vbak_2025-02_00002.csv", 3, "200,0000000004"),
    ]
    parsed = {r.line_no: r.reason for r in parse_header_lines(lines_from_text_files(spark, str(folder))).collect()
              if r.file_name.endswith("00002.csv")}
    assert parsed[2] == "empty_line" and parsed[1] == "field_count"


def test_replication_tables_match_sql(spark):
    d = data_dir("sf0.01")
    assert_same_rows(p.create_replication_tables_job(spark, d), duck_for(d), p.CREATE_REPLICATION_TABLES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["load", "quarantine", "reconciliation"])
def test_extract_queries_match_sql(spark, folder, name):
    d = data_dir(folder)
    job, sql = {
        "load": (x.load_header_extract_job, x.LOAD_HEADER_EXTRACT_SQL),
        "quarantine": (x.extract_line_quarantine_job, x.EXTRACT_LINE_QUARANTINE_SQL),
        "reconciliation": (x.extract_vs_header_reconciliation_job, x.EXTRACT_VS_HEADER_RECONCILIATION_SQL),
    }[name]
    assert_same_rows(job(spark, d), duck_for(d), sql)
