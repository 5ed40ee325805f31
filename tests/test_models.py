"""Predictive jobs: held-out accuracy of the risk model, the forecast against a brute-force version."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordertrail.plans import models as m
from ordertrail.sources.tables import ErpTables
from tests.conftest import assert_schema, data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_model_ranks_late_items(spark, folder):
    d = data_dir(folder)
    scored = m.late_delivery_risk_model_job(spark, d).cache()
    assert_schema(scored, "MANDT string, VBELN string, POSNR string, late boolean, late_probability double")
    assert scored.where("late_probability < 0 OR late_probability > 1").count() == 0
    labelled = m.late_delivery_labels(*(spark.read.parquet(f"{d}/{t}.parquet") for t in ("vbak", "vbap", "vbfa")))
    assert scored.count() == labelled.where(F.col("ERDAT") >= F.lit(m.TRAIN_BEFORE).cast("date")).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="y").evaluate(
        scored.withColumn("y", F.col("late").cast("double")))
    assert auc >= 0.65


def brute_force_forecast(folder: str, window: int = 6, alpha: float = 0.5) -> dict:
    con = duck_for(folder)
    items = con.execute("""
        WITH h AS (SELECT MANDT, VBELN, max(VBTYP) AS VBTYP, max(ERDAT) AS ERDAT FROM vbak GROUP BY MANDT, VBELN)
        SELECT i.MANDT, i.MATNR, i.VRKME, date_trunc('month', h.ERDAT) AS month, i.KWMENG
        FROM (SELECT DISTINCT * FROM vbap) i JOIN h ON i.MANDT = h.MANDT AND i.VBELN = h.VBELN
        WHERE h.VBTYP = 'C' AND (i.ABGRU IS NULL OR i.ABGRU = '') AND i.MATNR IS NOT NULL AND h.ERDAT IS NOT NULL
    """).df()
    items["month"] = pd.to_datetime(items["month"]).dt.to_period("M")
    items["KWMENG"] = items["KWMENG"].astype(float).fillna(0.0)
    last = items["month"].max()
    out = {}
    for key, g in items.groupby(["MANDT", "MATNR", "VRKME"], dropna=False):
        per_month = g.groupby("month")["KWMENG"].sum()
        first = per_month.index.min()
        num = den = 0.0
        months = 0
        for k in range(window):
            month = last - k
            if month < first:
                break
            w = alpha * (1 - alpha) ** k
            num += w * per_month.get(month, 0.0)
            den += w
            months += 1
        out[tuple(None if pd.isna(v) else v for v in key)] = ((last + 1).to_timestamp().date(), round(num / den, 3),
                                                               months)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_brute_force(spark, folder):
    d = data_dir(folder)
    got = {(r.MANDT, r.MATNR, r.VRKME): (r.forecast_month, r.forecast_qty, r.history_months)
           for r in m.material_demand_forecast_job(spark, d).collect()}
    want = brute_force_forecast(d)
    assert got.keys() == want.keys()
    for key, (month, qty, months) in want.items():
        g_month, g_qty, g_months = got[key]
        assert g_month == month and g_months == months and isinstance(g_month, date)
        assert abs(g_qty - qty) <= 1e-3 + 1e-9 * abs(qty)


def test_risk_model_takes_any_number_of_plants(spark):
    # The given orders with made-up plants, one of 1,000 for each item.
    t = ErpTables(spark, data_dir("sf0.01"))
    many = t.vbap.withColumn("WERKS", F.pmod(F.xxhash64("VBELN", "POSNR"), F.lit(1000)).cast("string"))
    scored = m.late_delivery_risk_model(t.vbak, many, t.vbfa)
    assert scored.where("late_probability between 0 and 1").count() == scored.count() > 0
