"""Sales analytics and lead-time reports against SQL over the same tables."""

from __future__ import annotations

import pytest

from ordertrail.plans import lead_time as lt
from ordertrail.plans import sales as s
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for

CASES = {
    "order_intake_by_month": (s.order_intake_by_month_job, s.ORDER_INTAKE_BY_MONTH_SQL,
                              "MANDT string, VKORG string, WAERK string, month date, orders bigint, items bigint, "
                              "net_value decimal(25,2)"),
    "net_value_hierarchy_rollup": (s.net_value_hierarchy_rollup_job, s.NET_VALUE_HIERARCHY_ROLLUP_SQL,
                                   "WAERK string, level int, node string, net_value decimal(25,2), items bigint"),
    "top_materials_by_net_value": (s.top_materials_by_net_value_job, s.TOP_MATERIALS_BY_NET_VALUE_SQL,
                                   "MANDT string, VKORG string, WAERK string, rank int, MATNR string, "
                                   "net_value decimal(25,2)"),
    "top_customers_by_net_value": (s.top_customers_by_net_value_job, s.TOP_CUSTOMERS_BY_NET_VALUE_SQL,
                                   "MANDT string, WAERK string, rank int, KUNNR string, net_value decimal(25,2), "
                                   "orders bigint"),
    "customer_order_frequency": (s.customer_order_frequency_job, s.CUSTOMER_ORDER_FREQUENCY_SQL,
                                 "MANDT string, KUNNR string, orders bigint, first_order date, last_order date, "
                                 "mean_gap_days double"),
    "material_price_outliers": (s.material_price_outliers_job, s.MATERIAL_PRICE_OUTLIERS_SQL,
                                "MANDT string, VBELN string, POSNR string, MATNR string, VRKME string, WAERK string, "
                                "unit_price double, group_mean double, group_std double"),
    "material_text_languages": (s.material_text_languages_job, s.MATERIAL_TEXT_LANGUAGES_SQL,
                                "MANDT string, MATNR string, text_e string, text_d string, text_f string, "
                                "languages bigint"),
    "order_status_summary": (s.order_status_summary_job, s.ORDER_STATUS_SUMMARY_SQL,
                             "MANDT string, VKORG string, Delivery_Status string, Billing_Status string, "
                             "items bigint"),
    "order_to_delivery_lead_time": (lt.order_to_delivery_lead_time_job, lt.ORDER_TO_DELIVERY_LEAD_TIME_SQL,
                                    "MANDT string, VBELV string, POSNV string, VBELN string, POSNN string, "
                                    "VKORG string, order_date date, requested_date date, delivery_date date, "
                                    "lead_days int, days_late int"),
    "order_to_invoice_cycle_time": (lt.order_to_invoice_cycle_time_job, lt.ORDER_TO_INVOICE_CYCLE_TIME_SQL,
                                    "MANDT string, VBELV string, POSNV string, order_date date, first_delivery date, "
                                    "first_invoice date, days_to_delivery int, days_to_invoice int"),
    "on_time_delivery_rate_by_org": (lt.on_time_delivery_rate_by_org_job, lt.ON_TIME_DELIVERY_RATE_BY_ORG_SQL,
                                     "MANDT string, VKORG string, month date, deliveries bigint, on_time bigint, "
                                     "on_time_rate double"),
    "lead_time_percentiles": (lt.lead_time_percentiles_job, lt.LEAD_TIME_PERCENTILES_SQL,
                              "MANDT string, VKORG string, n bigint, p50 int, p90 int, p99 int"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_sales_report_matches_sql(spark, name, folder):
    job, sql, ddl = CASES[name]
    d = data_dir(folder)
    df = job(spark, d)
    assert_schema(df, ddl)
    assert_same_rows(df, duck_for(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_percentiles_within_rank_error(spark, folder):
    d = data_dir(folder)
    approx = {(r.MANDT, r.VKORG): r for r in lt.lead_time_percentiles_approx_job(spark, d).collect()}
    values: dict = {}
    for r in lt.order_to_delivery_lead_time_job(spark, d).where("lead_days IS NOT NULL").collect():
        values.setdefault((r.MANDT, r.VKORG), []).append(r.lead_days)
    assert approx.keys() == values.keys()
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[key]
        assert row.n == n
        for p in (50, 90, 99):
            exact_pos = -(-n * p // 100)
            got = getattr(row, f"p{p}")
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(pos - exact_pos) for pos in positions) <= 0.01 * n + 1e-9
