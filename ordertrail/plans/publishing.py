"""Publishing the reporting views and the replication tables.

``publish_reporting_views`` registers every view under its name, in
dependency order, each built by reading the views published before it, and
returns the fulfilment report.  Views are lazy plans: publishing runs no job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertrail.plans import reporting as r
from ordertrail.session import new_run_dir
from ordertrail.sources.replication import create_replication_tables
from ordertrail.sources.tables import ErpTables, table_path

# Published views, in dependency order.
REPORTING_VIEWS = (
    "vbap_current_state",
    "materials_md",
    "sd_document_flow",
    "sd_status_items",
    "sales_orders",
    "sales_status_items",
    "billing_summary",
    "sales_fulfillment",
)

# Source tables that receive replicated change rows.
REPLICATED_TABLES = ("mara", "makt", "vbak", "vbap", "vbfa", "vbup")


CREATE_REPLICATION_TABLES_SQL = """
SELECT table_name, CAST(count(*) + 3 AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS row_count
FROM information_schema.columns
WHERE table_name IN ('mara', 'makt', 'vbak', 'vbap', 'vbfa', 'vbup')
GROUP BY table_name
"""


def publish_view(spark: SparkSession, name: str, df: DataFrame, replace: bool = True) -> DataFrame:
    """Register ``df`` as the view ``name`` and return the view as read back.

    With ``replace=False`` an existing view of that name is an error.
    """
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    return spark.table(name)


def publish_reporting_views(spark: SparkSession, tables: ErpTables, replace: bool = True) -> DataFrame:
    """Publish all reporting views and return the fulfilment report.

    The current-state view reads the change log; the reports read the item
    snapshot, never the change log.
    """
    publish_view(spark, "vbap_current_state", r.vbap_current_state(tables.vbap_changes), replace)
    publish_view(spark, "materials_md", r.materials_md(tables.mara, tables.makt), replace)
    publish_view(spark, "sd_document_flow", r.sd_document_flow(tables.vbfa), replace)
    publish_view(spark, "sd_status_items", r.sd_status_items(tables.vbup), replace)
    publish_view(spark, "sales_orders", r.sales_orders(tables.vbak, tables.vbap), replace)
    publish_view(spark, "sales_status_items", r.sales_status_items(
        spark.table("sd_document_flow"), spark.table("sales_orders"), spark.table("materials_md"),
        spark.table("sd_status_items")), replace)
    publish_view(spark, "billing_summary", r.billing_summary_from_flow(
        spark.table("sd_document_flow"), spark.table("sales_orders"), spark.table("materials_md"),
        spark.table("sd_status_items")), replace)
    return publish_view(spark, "sales_fulfillment", r.sales_fulfillment(
        spark.table("sales_orders"), spark.table("billing_summary")), replace)


def publish_reporting_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_reporting_views(spark, ErpTables(spark, data_dir))


def create_replication_tables_job(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Create the six empty replication tables with the columns that the stored tables have."""
    sources = {name: spark.read.parquet(table_path(data_dir, name)).schema for name in REPLICATED_TABLES}
    return create_replication_tables(spark, sources, location or new_run_dir(spark, "replication"))
