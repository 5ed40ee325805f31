"""Retention cohorts and the origins of returns."""

from __future__ import annotations

from datetime import date

import pytest

from ordertrail.plans import customers as c
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohorts_match_sql_and_start_complete(spark, folder):
    df = c.customer_retention_cohorts_job(spark, data_dir(folder))
    assert_schema(df, "MANDT string, cohort_month date, months_since int, customers bigint, active_customers bigint, retention double")
    assert assert_same_rows(df, duck_for(data_dir(folder)), c.CUSTOMER_RETENTION_COHORTS_SQL) > 0
    assert all(r.retention == 1 for r in df.where("months_since = 0").collect())


def test_cohort_rows_for_months_without_orders(spark):
    # Made-up orders: customer k1 orders in January and April, k2 in January, k3 of another client in May.
    orders = [("100", "1", "C", "k1", date(2025, 1, 31)), ("100", "2", "C", "k1", date(2025, 4, 1)), ("100", "3", "C", "k2", date(2025, 1, 1)),
              ("100", "4", "H", "k2", date(2025, 6, 1)), ("100", "5", "C", None, date(2025, 6, 1)), ("200", "1", "C", "k3", date(2025, 5, 5))]
    found = c.customer_retention_cohorts(spark.createDataFrame(orders, "MANDT string, VBELN string, VBTYP string, KUNNR string, ERDAT date"))
    assert sorted((r[0], r[2], r[3], r[4]) for r in found.collect()) == [
        ("100", 0, 2, 2), ("100", 1, 2, 0), ("100", 2, 2, 0), ("100", 3, 2, 1), ("200", 0, 1, 1)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_return_origins_match_sql(spark, folder):
    df = c.return_origins_job(spark, data_dir(folder))
    assert_schema(df, "MANDT string, ReturnOrder string, ReturnItem string, MATNR string, returned_qty decimal(15,3), returned_on date, "
                      "DeliveryNumber string, DeliveryItem string, SalesOrder string, SalesItem string, delivered_on date, days_to_return int")
    assert assert_same_rows(df, duck_for(data_dir(folder)), c.RETURN_ORIGINS_SQL) > 0


def test_a_return_takes_the_latest_delivery_on_or_before_it(spark):
    # Made-up documents: order A with deliveries D1 to D4, three returns by its customer and one by another.
    day = lambda n: date(2025, 1, n)
    headers = [("100", "A", "C", "k", day(1)), ("100", "R1", "H", "k", day(5)), ("100", "R2", "H", "k", day(1)), ("100", "R3", "H", "other", day(9)),
               ("100", "R4", "H", "k", day(9))]
    items = [("100", r, "10", "m", None, None) for r in ("A", "R1", "R2", "R3", "R4")]
    flow = [("100", "A", "10", d, "10", "C", "J", day(n), "m") for d, n in (("D1", 2), ("D2", 5), ("D3", 5), ("D4", 6))]
    found = c.return_origins(
        spark.createDataFrame(headers, "MANDT string, VBELN string, VBTYP string, KUNNR string, ERDAT date"),
        spark.createDataFrame(items, "MANDT string, VBELN string, POSNR string, MATNR string, KWMENG decimal(15,3), ABGRU string"),
        spark.createDataFrame(flow, "MANDT string, VBELV string, POSNV string, VBELN string, POSNN string, VBTYP_V string, VBTYP_N string, "
                                    "ERDAT date, MATNR string"))
    assert {(r.ReturnOrder, r.DeliveryNumber, r.days_to_return) for r in found.collect()} == {
        ("R1", "D3", 0), ("R2", None, None), ("R3", None, None), ("R4", "D4", 3)}
