"""Order book, material classes and process variants."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from ordertrail.plans import document_network as network
from ordertrail.plans import material_analytics as materials
from ordertrail.plans import order_book as book
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for

FOLDERS = ["sf0.01", "odd"]
HEADER = "MANDT string, VBELN string, VBTYP string, ERDAT date"
ITEM = "MANDT string, VBELN string, POSNR string, MATNR string, WAERK string, NETWR decimal(15,2), ABGRU string"


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_book_matches_sql_and_carries_each_balance_forward(spark, folder):
    df = book.order_book_by_month_job(spark, data_dir(folder))
    assert_schema(df, "MANDT string, VKORG string, VRKME string, month date, opening_qty decimal(26,3), ordered_qty decimal(25,3), "
                      "delivered_qty decimal(25,3), closing_qty decimal(26,3)")
    assert assert_same_rows(df, duck_for(data_dir(folder)), book.ORDER_BOOK_BY_MONTH_SQL) > 0
    books, last = defaultdict(list), defaultdict(lambda: date.min)
    for r in df.orderBy("month").collect():
        books[r.MANDT, r.VKORG, r.VRKME].append(r)
        last[r.MANDT] = max(last[r.MANDT], r.month)
    for (client, *_), rows in books.items():
        assert rows[0].opening_qty == 0 and rows[-1].month == last[client]
        for a, b in zip(rows, rows[1:]):
            assert b.opening_qty == a.closing_qty and (b.month.year - a.month.year) * 12 + b.month.month - a.month.month == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_material_classes_match_sql(spark, folder):
    df = materials.material_abc_classes_job(spark, data_dir(folder))
    assert_schema(df, "MANDT string, WAERK string, MATNR string, net_value decimal(25,2), cumulative_share double, abc_class string")
    assert assert_same_rows(df, duck_for(data_dir(folder)), materials.MATERIAL_ABC_CLASSES_SQL) > 0


def test_material_classes_at_their_exact_limits(spark):
    # Made-up values: 'c' has exactly 0.80 of the value before it, 'e' exactly 0.95; 'a' and 'b' are tied.
    values = {"b": "0.40", "a": "0.40", "c": "0.10", "d": "0.05", "e": "0.03", "f": "0.02", "none": None, "minus": "-7.00"}
    items = [("100", "1", str(i), m, None, v and Decimal(v), None) for i, (m, v) in enumerate(values.items())]
    headers = spark.createDataFrame([("100", "1", "C", None)], HEADER)
    found = {r.MATNR: (r.abc_class, r.cumulative_share) for r in materials.material_abc_classes(headers, spark.createDataFrame(items, ITEM)).collect()}
    assert found == {
        "a": ("A", 0.4), "b": ("A", 0.8), "c": ("B", 0.9), "d": ("B", 0.95), "e": ("C", 0.98), "f": ("C", 1.0), "none": ("C", None), "minus": ("C", None)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_process_variants_match_sql(spark, folder):
    df = network.order_process_variants_job(spark, data_dir(folder))
    assert_schema(df, "MANDT string, variant string, items bigint, mean_days double")
    assert assert_same_rows(df, duck_for(data_dir(folder)), network.ORDER_PROCESS_VARIANTS_SQL) > 0


def test_process_variants_walk_shared_steps_and_cycles(spark):
    # Made-up flow: both items of order A meet in delivery D, whose invoice leads back to the first item.
    day = lambda n: date(2025, 1, n) if n else None
    flow = [("A", "1", "D", "1", "C", "J", day(3)), ("A", "2", "D", "1", "C", "J", day(5)), ("D", "1", "M", "1", "J", "M", day(4)),
            ("M", "1", "A", "1", "M", "C", None), ("M", "1", "N", "1", "M", "N", day(4)), ("M", "1", "N", "1", "M", "N", day(4))]
    items = [("100", "A", p, "m", None, None, "02") for p in "12"] * 2 + [("100", "B", "1", "m", None, None, None), ("100", "H", "1", "m", None, None, None)]
    headers = [("100", "A", "C", day(1)), ("100", "A", None, day(2)), ("100", "B", "C", day(1)), ("100", "H", "H", day(1))]
    found = network.order_process_variants(
        spark.createDataFrame(headers, HEADER), spark.createDataFrame(items, ITEM),
        spark.createDataFrame([("100", *e) for e in flow], "MANDT string, VBELV string, POSNV string, VBELN string, POSNN string, "
                                                           "VBTYP_V string, VBTYP_N string, ERDAT date"))
    assert {tuple(r) for r in found.collect()} == {
        ("100", "C>J>M>N>C", 1, 2.0), ("100", "C>J>M>N>J>C", 1, 3.0), ("100", "C", 1, None)}
