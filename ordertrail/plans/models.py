"""Predictive jobs: late-delivery risk and next-month material demand.

Both train and score on Spark: features are built with DataFrame
expressions, the risk model is a Spark ML pipeline fitted on executors, and
the forecast is a per-series computation over monthly aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.functions.dates import days_between, month_start
from ordertrail.operators.flow import DELIVERY, ORDER, distinct_edges, edge_kind
from ordertrail.operators.headers import header_attributes, sales_order_items
from ordertrail.operators.joins import join_null_safe
from ordertrail.sources.tables import ErpTables

TRAIN_BEFORE = "2025-07-01"

_HEADER_FEATURES = ["ERDAT", "VDATU", "VBTYP", "VKORG", "AUART", "LIFSK", "VTWEG", "SPART"]
_ITEM_FEATURES = ["PSTYV", "WERKS", "VSTEL", "VRKME", "KWMENG", "NETWR"]
_CATEGORICAL = ["VKORG", "AUART", "LIFSK", "VTWEG", "SPART", "PSTYV", "WERKS", "VSTEL", "VRKME", "MANDT"]


def late_delivery_labels(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """Order items with known delivery outcome and their order-time features.

    ``late`` is true when the item's first delivery (earliest dated order ->
    delivery edge) came after the requested delivery date.
    """
    headers = header_attributes(vbak, _HEADER_FEATURES).where(
        (F.col("VBTYP") == ORDER) & F.col("ERDAT").isNotNull() & F.col("VDATU").isNotNull())
    items = vbap.select("MANDT", "VBELN", "POSNR", *_ITEM_FEATURES).groupBy("MANDT", "VBELN", "POSNR").agg(
        *[F.max(c).alias(c) for c in _ITEM_FEATURES])
    first = (
        distinct_edges(vbfa, ["ERDAT"]).where(edge_kind(ORDER, DELIVERY) & F.col("ERDAT").isNotNull())
        .groupBy("MANDT", F.col("VBELV").alias("VBELN"), F.col("POSNV").alias("POSNR"))
        .agg(F.min("ERDAT").alias("first_delivery"))
    )
    rows = items.join(headers, ["MANDT", "VBELN"]).join(first, ["MANDT", "VBELN", "POSNR"])
    return rows.select(
        "MANDT", "VBELN", "POSNR", "ERDAT", *[c for c in _CATEGORICAL if c != "MANDT"],
        (F.col("first_delivery") > F.col("VDATU")).alias("late"),
        days_between("VDATU", "ERDAT").cast("double").alias("lead_window_days"),
        F.dayofweek("VDATU").cast("double").alias("requested_weekday"),
        F.month("ERDAT").cast("double").alias("order_month"),
        F.col("KWMENG").cast("double").alias("quantity"),
        F.col("NETWR").cast("double").alias("net_value"),
    )


def late_delivery_risk_model(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame,
                             train_before: str = TRAIN_BEFORE, seed: int = 7) -> DataFrame:
    """Fit a gradient-boosted tree classifier on items ordered before
    ``train_before`` and score the items ordered on or after it.

    Features come from the order alone (header and item): the days between
    creation and requested delivery, weekday and month, quantity, value and
    organisational categories.  Returns the key, the observed ``late`` flag
    and ``late_probability``.
    """
    data = late_delivery_labels(vbak, vbap, vbfa).withColumn("label", F.col("late").cast("double"))
    cutoff = F.lit(train_before).cast("date")
    train = data.where(F.col("ERDAT") < cutoff)
    test = data.where(F.col("ERDAT") >= cutoff)
    filled = {c: "(none)" for c in _CATEGORICAL}
    numeric = ["lead_window_days", "requested_weekday", "order_month", "quantity", "net_value"]
    # Trees take no missing values: an absent quantity or value counts as zero.
    filled.update({c: 0.0 for c in numeric})
    indexed, rates = [f"{c}_ix" for c in _CATEGORICAL], [f"{c}_rate" for c in _CATEGORICAL]
    indexer = StringIndexer(inputCols=_CATEGORICAL, outputCols=indexed, handleInvalid="keep")
    # A category counts by how often its training items were late, so there may be any number of them.
    encoder = TargetEncoder(inputCols=indexed, outputCols=rates, labelCol="label", targetType="binary", handleInvalid="keep", smoothing=20.0)
    assembler = VectorAssembler(inputCols=numeric + rates, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, maxBins=64, seed=seed)
    model = Pipeline(stages=[indexer, encoder, assembler, gbt]).fit(train.fillna(filled))
    scored = model.transform(test.fillna(filled))
    return scored.select(
        "MANDT", "VBELN", "POSNR", "late",
        vector_to_array("probability")[1].cast("double").alias("late_probability"),
    )


# --------------------------------------------------------------------------
# Demand forecast
# --------------------------------------------------------------------------

def monthly_demand(vbak: DataFrame, vbap: DataFrame) -> DataFrame:
    """Ordered quantity per client, material, sales unit and month of order
    creation, with months without orders filled in as zero between a series'
    first month and the last month of the data."""
    items = sales_order_items(vbap, vbak, ["MATNR", "VRKME", "KWMENG"], ["ERDAT"]).where(
        F.col("MATNR").isNotNull() & F.col("ERDAT").isNotNull())
    series = ["MANDT", "MATNR", "VRKME"]
    monthly = items.groupBy(*series, month_start("ERDAT").alias("month")).agg(
        F.coalesce(F.sum("KWMENG"), F.lit(0).cast("decimal(25,3)")).alias("qty"))
    # The data's last month is a single value: a one-row aggregate, broadcast
    # and joined on a constant key.
    last = monthly.agg(F.max("month").alias("last_month")).withColumn("_k", F.lit(1))
    firsts = monthly.groupBy(*series).agg(F.min("month").alias("first_month")).withColumn("_k", F.lit(1))
    grid = firsts.join(F.broadcast(last), "_k").select(
        *series, F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("month"))
    return join_null_safe(grid, monthly, [*series, "month"], "left").select(
        *series, "month", F.coalesce(F.col("qty"), F.lit(0).cast("decimal(25,3)")).alias("qty"))


def material_demand_forecast(vbak: DataFrame, vbap: DataFrame, window: int = 6, alpha: float = 0.5) -> DataFrame:
    """Next month's ordered quantity per client, material and sales unit.

    The forecast is an exponentially weighted mean of the last ``window``
    months (weight ``alpha * (1 - alpha) ** k`` for the month ``k`` months
    before the last, renormalised over the months the series has).  Also
    returned: the forecast month, the months of history used and the last
    month's quantity.
    """
    series = ["MANDT", "MATNR", "VRKME"]
    demand = monthly_demand(vbak, vbap)
    last = demand.groupBy(*series).agg(F.max("month").alias("last_month"))
    recent = join_null_safe(demand, last, series).withColumn(
        "age", F.months_between("last_month", "month").cast("int")).where(F.col("age") < window)
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("age"))
    agg = recent.groupBy(*series, "last_month").agg(
        (F.sum(weight * F.col("qty").cast("double")) / F.sum(weight)).alias("forecast_qty"),
        F.count(F.lit(1)).alias("history_months"),
        F.max(F.when(F.col("age") == 0, F.col("qty"))).alias("last_month_qty"),
    )
    return agg.select(
        *series, F.add_months("last_month", 1).alias("forecast_month"),
        F.round("forecast_qty", 3).alias("forecast_qty"), "history_months", "last_month_qty")


def late_delivery_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return late_delivery_risk_model(t.vbak, t.vbap, t.vbfa)


def material_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return material_demand_forecast(t.vbak, t.vbap)
