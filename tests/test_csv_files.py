"""CSV loading under a schema file, on small files the tests write.  All rows are made up for the tests."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertrail.sources.csv_files import create_table, load_csv_table, scan_csv, schema_from_json

SCHEMA = json.dumps([
    {"name": "MANDT", "type": "string", "mode": "REQUIRED"},
    {"name": "VBELN", "type": "string", "mode": "REQUIRED"},
    {"name": "ERDAT", "type": "date"},
    {"name": "NETWR", "type": "decimal(15,2)"},
    {"name": "BSTNK", "type": "string"},
])


@pytest.fixture
def load(spark, tmp_path):
    """Loads lines through files into the test's own table."""
    (tmp_path / "schema.json").write_text(SCHEMA)
    table = f"loaded_{uuid.uuid4().hex}"

    def run(*files: str):
        folder = tmp_path / uuid.uuid4().hex
        folder.mkdir()
        for i, text in enumerate(files):
            (folder / f"part-{i}.csv").write_text(text, encoding="utf-8", newline="")
        return load_csv_table(spark, str(folder), str(tmp_path / "schema.json"), table)

    run.table = table
    return run


def test_schema_file_parsing(spark):
    schema, required = schema_from_json(SCHEMA)
    assert [f.name for f in schema.fields] == ["MANDT", "VBELN", "ERDAT", "NETWR", "BSTNK"]
    assert schema["NETWR"].dataType.simpleString() == "decimal(15,2)"
    assert required == ["MANDT", "VBELN"]
    with pytest.raises(ValueError):
        schema_from_json('[{"name": "x", "type": "string", "mode": "REPEATED"}]')
    with pytest.raises(ValueError):
        schema_from_json('[{"name": "x", "type": "array<int>"}]')


def test_texts_and_nulls_are_kept(load):
    rows = load(
        '100,0000000001,2025-01-02,10.50,"PO 1, rush"\n200,0000000002,,,"say ""hi"""\n200,0000000002,,,"say ""hi"""\n',
        '100,3,,-1,""\n100,4,,.5, C:\\x\\ \n100,5,,7.100,"one\n\ntwo\r\nthree"\n',
    )
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ("100", "0000000001", date(2025, 1, 2), Decimal("10.50"), "PO 1, rush"),
        ("200", "0000000002", None, None, 'say "hi"'), ("200", "0000000002", None, None, 'say "hi"'),
        ("100", "3", None, Decimal("-1"), ""), ("100", "4", None, Decimal("0.5"), " C:\\x\\ "),
        ("100", "5", None, Decimal("7.1"), "one\n\ntwo\r\nthree"),
    ], key=str)


BAD_LINES = {
    "too few fields": "100,1,2025-01-02,1.00", "too many fields": "100,1,2025-01-02,1.00,x,y", "no fields": "",
    "no such day": "100,1,2025-02-30,1.00,x", "date without a day": "100,1,2025-02,1.00,x", "word for a number": "100,1,,n/a,x",
    "decimal comma": '100,1,,"1,00",x', "rounded number": "100,1,,1.005,x", "number too long": "100,1,,12345678901234.00,x",
    "blank before a number": "100,1,, 1.00,x", "empty text for a number": '100,1,,"",x', "null client": ",1,,1.00,x",
    "null document": "100,,,1.00,x", "open quote": '100,1,,1.00,"x',
}


@pytest.mark.parametrize("line", BAD_LINES.values(), ids=BAD_LINES)
def test_a_bad_line_fails_the_load_and_leaves_no_rows(spark, load, line):
    good = "100,1,2025-01-02,1.00,x\n"
    with pytest.raises(Exception, match="(?i)malformed"):
        load(good * 3, f"{good}{line}\n{good}")
    assert not spark.catalog.tableExists(load.table)
    assert load(good).count() == 1
    with pytest.raises(Exception, match="(?i)malformed"):
        load(good * 3, f"{good}{line}\n{good}")
    assert spark.table(load.table).count() == 1
    assert load(good).count() == 2


def test_columns_that_are_not_selected_are_checked(spark, tmp_path):
    schema, required = schema_from_json(SCHEMA)
    for name, line in {"type": "100,1,,n/a,x", "null": ",1,,1,x"}.items():
        (tmp_path / name).write_text(line)
        with pytest.raises(Exception, match="malformed"):
            scan_csv(spark, str(tmp_path / name), schema, required).select("VBELN").collect()


def test_all_types(spark, tmp_path):
    kinds = ["tinyint", "smallint", "int", "bigint", "float", "double", "boolean", "timestamp", "timestamp_ntz"]
    schema, _ = schema_from_json(json.dumps([{"name": f"a {k}", "type": k} for k in kinds]))
    (tmp_path / "types").write_text("1,-2,3,4,1.5,-1e3,True,2025-01-02 03:04:05,2025-01-02 03:04:05.25\n,,,,,,,,")
    moment = datetime(2025, 1, 2, 3, 4, 5)
    rows = {tuple(r) for r in scan_csv(spark, str(tmp_path / "types"), schema).collect()}
    assert rows == {(1, -2, 3, 4, 1.5, -1000.0, True, moment, moment.replace(microsecond=250_000)), (None,) * 9}


def test_created_table_is_empty_and_stays(spark, load):
    schema, _ = schema_from_json(SCHEMA)
    assert create_table(spark, load.table, schema).count() == 0
    assert load("100,1,2025-01-02,1.00,x\n").count() == 1
    assert create_table(spark, load.table, schema).count() == 1


@settings(max_examples=8, deadline=None)
@given(texts=st.lists(st.none() | st.text(st.sampled_from('a ,"\\\n\r\té#'), max_size=8), min_size=1, max_size=40))
def test_any_text_survives_being_written_and_loaded(spark, tmp_path_factory, texts):
    folder = tmp_path_factory.mktemp("any")
    (folder / "schema.json").write_text('[{"name": "n", "type": "int", "mode": "REQUIRED"}, {"name": "t", "type": "string"}]')
    quoted = ["" if t is None else '"' + t.replace('"', '""') + '"' for t in texts]
    (folder / "rows.csv").write_text("".join(f"{i},{t}\n" for i, t in enumerate(quoted)), encoding="utf-8", newline="")
    rows = load_csv_table(spark, str(folder / "rows.csv"), str(folder / "schema.json"), f"any_{uuid.uuid4().hex}").collect()
    assert [r.t for r in sorted(rows)] == texts
