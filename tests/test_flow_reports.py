"""Fulfilment and billing reports against SQL over the same tables."""

from __future__ import annotations

import pytest

from ordertrail.plans import billing as b
from ordertrail.plans import fulfillment as f
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for

FLOW_COLS = ("Client_MANDT string, SalesOrder_VBELV string, SalesItem_POSNV string, DeliveryNumber_VBELV string, "
             "DeliveryItem_POSNV string, InvoiceNumber_VBELN string, InvoiceItem_POSNN string, "
             "DeliveredQty_RFMNG decimal(15,3), DeliveredUoM_MEINS string, InvoiceQty_RFMNG decimal(15,3), "
             "InvoiceUoM_MEINS string, InvoiceValue_RFWRT decimal(15,2), InvoiceCurrency_WAERS string")
RECONCILED = ("MANDT string, MATNR string, VKORG string, VRKME string, WAERK string, ordered_qty decimal(25,3), "
              "delivered_qty decimal(25,3), billed_qty decimal(25,3), pending_delivery_qty decimal(26,3), "
              "pending_billing_qty decimal(26,3)")

CASES = {
    "document_flow_open": (f.document_flow_open_job, f.DOCUMENT_FLOW_OPEN_SQL, FLOW_COLS),
    "fulfillment_reconciled": (f.fulfillment_reconciled_job, f.FULFILLMENT_RECONCILED_SQL, RECONCILED),
    "fulfillment_from_change_log": (f.fulfillment_from_change_log_job, f.FULFILLMENT_FROM_CHANGE_LOG_SQL, RECONCILED),
    "open_order_backlog": (f.open_order_backlog_job, f.OPEN_ORDER_BACKLOG_SQL,
                           "MANDT string, VBELN string, POSNR string, MATNR string, VRKME string, "
                           "KWMENG decimal(15,3), delivered_qty decimal(25,3), open_qty decimal(26,3), "
                           "requested_date date"),
    "delivery_fill_rate_by_material": (f.delivery_fill_rate_by_material_job, f.DELIVERY_FILL_RATE_BY_MATERIAL_SQL,
                                       "MANDT string, MATNR string, VRKME string, ordered_qty decimal(25,3), "
                                       "delivered_qty decimal(25,3), fill_rate double"),
    "unbilled_deliveries": (f.unbilled_deliveries_job, f.UNBILLED_DELIVERIES_SQL,
                            "MANDT string, DeliveryNumber string, DeliveryItem string, SalesOrder string, "
                            "SalesItem string, delivered_qty decimal(25,3), billed_qty decimal(25,3), "
                            "unbilled_qty decimal(26,3)"),
    "partial_delivery_items": (f.partial_delivery_items_job, f.PARTIAL_DELIVERY_ITEMS_SQL,
                               "MANDT string, VBELV string, POSNV string, delivery_count bigint, "
                               "delivered_qty decimal(25,3)"),
    "split_billing_deliveries": (f.split_billing_deliveries_job, f.SPLIT_BILLING_DELIVERIES_SQL,
                                 "MANDT string, VBELV string, POSNV string, invoice_count bigint, "
                                 "billed_qty decimal(25,3), billed_value decimal(25,2)"),
    "over_delivered_items": (f.over_delivered_items_job, f.OVER_DELIVERED_ITEMS_SQL,
                             "MANDT string, VBELN string, POSNR string, KWMENG decimal(15,3), "
                             "delivered_qty decimal(25,3), excess_qty decimal(26,3)"),
    "over_billed_items": (f.over_billed_items_job, f.OVER_BILLED_ITEMS_SQL,
                          "MANDT string, DeliveryNumber string, DeliveryItem string, delivered_qty decimal(25,3), "
                          "billed_qty decimal(25,3)"),
    "billing_by_month_currency": (b.billing_by_month_currency_job, b.BILLING_BY_MONTH_CURRENCY_SQL,
                                  "MANDT string, WAERS string, month date, invoiced_value decimal(25,2), "
                                  "cancelled_value decimal(25,2), net_value decimal(26,2)"),
    "cancelled_invoices": (b.cancelled_invoices_job, b.CANCELLED_INVOICES_SQL,
                           "MANDT string, InvoiceNumber string, InvoiceItem string, CancellationNumber string, "
                           "CancellationItem string, cancelled_value decimal(15,2), currency string, "
                           "cancelled_on date, invoiced_on date, days_to_cancel int"),
    "returns_by_material": (b.returns_by_material_job, b.RETURNS_BY_MATERIAL_SQL,
                            "MANDT string, MATNR string, MEINS string, WAERS string, month date, "
                            "returned_qty decimal(25,3), returned_value decimal(25,2), return_lines bigint"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_flow_report_matches_sql(spark, name, folder):
    job, sql, ddl = CASES[name]
    d = data_dir(folder)
    df = job(spark, d)
    assert_schema(df, ddl)
    assert_same_rows(df, duck_for(d), sql)


ADDED = {
    "delivery_backlog_ageing": (f.delivery_backlog_ageing_job, f.DELIVERY_BACKLOG_AGEING_SQL,
                                "MANDT string, VKORG string, VRKME string, age_band string, as_of date, "
                                "items bigint, open_qty decimal(26,3)"),
    "invoiced_vs_ordered_value": (f.invoiced_vs_ordered_value_job, f.INVOICED_VS_ORDERED_VALUE_SQL,
                                  "MANDT string, VBELN string, POSNR string, WAERK string, "
                                  "order_value decimal(15,2), invoiced_value decimal(25,2), "
                                  "difference decimal(26,2), status string"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ADDED))
def test_added_report_matches_sql(spark, name, folder):
    job, sql, ddl = ADDED[name]
    d = data_dir(folder)
    df = job(spark, d)
    assert_schema(df, ddl)
    assert_same_rows(df, duck_for(d), sql)


def test_backlog_ageing_bands_cover_the_backlog(spark):
    d = data_dir("sf0.01")
    ageing = f.delivery_backlog_ageing_job(spark, d)
    assert ageing.agg({"items": "sum"}).collect()[0][0] == f.open_order_backlog_job(spark, d).count()


def test_an_item_delivered_by_two_kinds_of_edge_is_billed_once(spark):
    # Made-up flow: a delivery and a returns edge lead to the same delivery item, which has one invoice.
    rows = [("C", "J", "A", "D", 5), ("C", "T", "A", "D", 1), ("J", "M", "D", "M", 5)]
    edges = spark.createDataFrame([("100", a, "10", b, "10", v, n, q) for v, n, a, b, q in rows],
                                  "MANDT string, VBELV string, POSNV string, VBELN string, POSNN string, VBTYP_V string, VBTYP_N string, RFMNG int")
    assert [(r.VBELN, int(r.delivered), int(r.billed)) for r in f.delivered_and_billed_per_item(edges).collect()] == [("A", 6, 5)]
