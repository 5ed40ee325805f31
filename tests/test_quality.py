"""Data-quality checks against SQL over the same tables."""

from __future__ import annotations

import pytest

from ordertrail.plans import quality as q
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for

CASES = {
    "order_items_without_header": (q.order_items_without_header_job, q.ORDER_ITEMS_WITHOUT_HEADER_SQL,
                                   "MANDT string, VBELN string, POSNR string, MATNR string"),
    "headers_without_items": (q.headers_without_items_job, q.HEADERS_WITHOUT_ITEMS_SQL,
                              "MANDT string, VBELN string, header_rows bigint"),
    "flow_edges_without_order_item": (q.flow_edges_without_order_item_job, q.FLOW_EDGES_WITHOUT_ORDER_ITEM_SQL,
                                      "MANDT string, VBELV string, POSNV string, VBELN string, POSNN string, "
                                      "VBTYP_N string, RFMNG decimal(15,3)"),
    "duplicate_status_rows": (q.duplicate_status_rows_job, q.DUPLICATE_STATUS_ROWS_SQL,
                              "MANDT string, VBELN string, POSNR string, row_count bigint, distinct_rows bigint"),
    "grain_violations": (q.grain_violations_job, q.GRAIN_VIOLATIONS_SQL,
                         "table_name string, key_value string, row_count bigint, distinct_rows bigint"),
    "materials_missing_text": (q.materials_missing_text_job, q.MATERIALS_MISSING_TEXT_SQL,
                               "MANDT string, MATNR string, text_languages bigint"),
    "invoice_currency_mismatches": (q.invoice_currency_mismatches_job, q.INVOICE_CURRENCY_MISMATCHES_SQL,
                                    "MANDT string, SalesOrder string, SalesItem string, InvoiceNumber string, "
                                    "InvoiceItem string, order_currency string, invoice_currency string"),
    "unit_of_measure_mismatches": (q.unit_of_measure_mismatches_job, q.UNIT_OF_MEASURE_MISMATCHES_SQL,
                                   "MANDT string, VBELV string, POSNV string, VBELN string, POSNN string, "
                                   "order_unit string, flow_unit string"),
    "status_flow_disagreements": (q.status_flow_disagreements_job, q.STATUS_FLOW_DISAGREEMENTS_SQL,
                                  "MANDT string, VBELN string, POSNR string, LFSTA string, "
                                  "delivered_qty decimal(25,3)"),
    "unknown_status_codes": (q.unknown_status_codes_job, q.UNKNOWN_STATUS_CODES_SQL,
                             "field_name string, code string, row_count bigint"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_quality_check_matches_sql(spark, name, folder):
    job, sql, ddl = CASES[name]
    d = data_dir(folder)
    df = job(spark, d)
    assert_schema(df, ddl)
    assert_same_rows(df, duck_for(d), sql)
