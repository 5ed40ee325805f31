"""Closed transactions and the split of the sales tables."""

from __future__ import annotations

import pytest

from ordertrail.plans import archiving as a
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archived_documents_and_their_rows(spark, tmp_path, folder):
    d = data_dir(folder)
    archived = a.archive_closed_transactions(spark, d, str(tmp_path))
    assert_schema(archived, "MANDT string, document string, transaction_id string, last_activity date")
    assert assert_same_rows(archived, duck_for(d), a.ARCHIVE_CLOSED_TRANSACTIONS_SQL) > 0
    documents = {(r.MANDT, r.document) for r in archived.collect()}
    for name in ("vbak", "vbap", "vbfa", "vbup"):
        given, gone, left = (spark.read.parquet(f"{p}/{name}.parquet").collect() for p in (d, tmp_path / "archive", tmp_path / "remaining"))
        assert rows_of(gone) + rows_of(left) == rows_of(given)
        assert all((r.MANDT, r.VBELN) in documents for r in gone)
        assert not any((r.MANDT, r.VBELN) in documents for r in left)


def test_what_keeps_a_transaction_open(spark):
    # Made-up documents of one client: each order has a delivery, D1 to D5.
    from datetime import date

    old, new = date(2024, 5, 1), date(2025, 1, 1)
    headers = [("100", f"A{i}", old) for i in range(1, 6)] + [("100", "lone", old), ("100", "undated", None)]
    flow = [("100", f"A{i}", f"D{i}", new if i == 5 else old) for i in range(1, 6)] + [("100", "D4", "X", old), ("200", "A1", "D2", old)]
    status = [("100", "A1", "C"), ("100", "D1", ""), ("100", "D2", "B"), ("100", "A3", None), ("100", "X", "A")]
    found = a.closed_transactions(
        spark.createDataFrame(headers, "MANDT string, VBELN string, ERDAT date"),
        spark.createDataFrame([], "MANDT string, VBELN string, ERDAT date"),
        spark.createDataFrame(flow, "MANDT string, VBELV string, VBELN string, ERDAT date"),
        spark.createDataFrame(status, "MANDT string, VBELN string, GBSTA string"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("100", "A1", "A1", old), ("100", "D1", "A1", old), ("100", "lone", "lone", old), ("200", "A1", "A1", old), ("200", "D2", "A1", old)}
