"""Run one job over a data folder and write its result as a new version of a Parquet table.

    spark-submit --py-files ordertrail.zip -m ordertrail.run sales_fulfillment s3://erp/tables s3://erp/reports/sf
    python -m ordertrail.run fulfillment_reconciled /data/erp /data/out/fulfillment

The session comes from the launcher's configuration (master, memory,
``spark.checkpoint.dir``); the package defaults for time zone and adaptive
execution are added when not already set.
"""

from __future__ import annotations

import argparse
import importlib
import sys

# Job name -> module under ordertrail that defines ``<name>_job(spark, data_dir)``.
JOB_MODULES = {
    "plans.reporting": [
        "vbap_current_state", "materials_md", "sd_document_flow", "sd_status_items", "sales_orders",
        "sales_status_items", "billing_summary", "sales_fulfillment",
    ],
    "plans.publishing": ["publish_reporting_views", "create_replication_tables"],
    "plans.change_log": [
        "vbap_latest_by_key", "vbap_state_as_of", "vbap_effective_deletes", "vbap_version_history",
        "vbap_quantity_deltas", "change_log_quality_report", "change_log_dedup", "vbap_merge_into_snapshot",
        "snapshot_vs_log_reconciliation", "change_log_compaction", "change_log_replication_lag",
    ],
    "plans.fulfillment": [
        "document_flow_open", "fulfillment_reconciled", "fulfillment_from_change_log", "open_order_backlog",
        "delivery_fill_rate_by_material", "unbilled_deliveries", "partial_delivery_items",
        "split_billing_deliveries", "over_delivered_items", "over_billed_items", "delivery_backlog_ageing",
        "invoiced_vs_ordered_value",
    ],
    "plans.billing": ["billing_by_month_currency", "cancelled_invoices", "returns_by_material"],
    "plans.sales": [
        "order_intake_by_month", "net_value_hierarchy_rollup", "top_materials_by_net_value",
        "top_customers_by_net_value", "customer_order_frequency", "material_price_outliers",
        "material_text_languages", "order_status_summary",
    ],
    "plans.lead_time": [
        "order_to_delivery_lead_time", "order_to_invoice_cycle_time", "on_time_delivery_rate_by_org",
        "lead_time_percentiles", "lead_time_percentiles_approx",
    ],
    "plans.quality": [
        "order_items_without_header", "headers_without_items", "flow_edges_without_order_item",
        "duplicate_status_rows", "grain_violations", "materials_missing_text", "invoice_currency_mismatches",
        "unit_of_measure_mismatches", "status_flow_disagreements", "unknown_status_codes",
    ],
    "plans.extract": ["load_header_extract", "extract_line_quarantine", "extract_vs_header_reconciliation"],
    "plans.material_analytics": [
        "distinct_customers_per_material", "distinct_customers_per_material_approx",
        "material_heavy_hitters_approx", "frequent_material_pairs", "material_abc_classes",
    ],
    "plans.document_network": ["document_chain_closure", "business_transaction_groups", "order_process_variants"],
    "plans.archiving": ["archive_closed_transactions"],
    "plans.order_book": ["order_book_by_month"],
    "plans.customers": ["customer_retention_cohorts", "return_origins"],
    "plans.profiling": ["sales_tables_profile"],
    "plans.table_copies": ["clean_sales_tables", "shareable_sales_copy"],
    "plans.models": ["late_delivery_risk_model", "material_demand_forecast"],
    "streaming.changelog_stream": ["vbap_incremental_stream", "change_log_hourly_activity_stream"],
    "streaming.extract_stream": ["header_extract_stream_load"],
}


def find_job(name: str):
    for module, names in JOB_MODULES.items():
        if name in names:
            return getattr(importlib.import_module(f"ordertrail.{module}"), f"{name}_job")
    raise SystemExit(f"unknown job {name!r}; known: {', '.join(sorted(n for v in JOB_MODULES.values() for n in v))}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordertrail.run", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", help="table folder; each run adds a new committed version")
    args = parser.parse_args(argv)

    from ordertrail.session import build_session
    from ordertrail.sources.writes import write_version

    job = find_job(args.job)
    spark = build_session(app_name=f"ordertrail-{args.job}")
    write_version(job(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
