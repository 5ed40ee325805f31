"""Material analytics: exact results against SQL, approximate ones against their error bounds."""

from __future__ import annotations

import pytest

from ordertrail.plans import material_analytics as m
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_matches_sql(spark, folder):
    d = data_dir(folder)
    df = m.distinct_customers_per_material_job(spark, d)
    assert_schema(df, "MANDT string, MATNR string, customers bigint, orders bigint")
    assert_same_rows(df, duck_for(d), m.DISTINCT_CUSTOMERS_PER_MATERIAL_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_error(spark, folder):
    d = data_dir(folder)
    df = m.distinct_customers_per_material_approx_job(spark, d)
    assert_schema(df, "MANDT string, MATNR string, approx_customers bigint")
    exact = {(r[0], r[1]): r[2] for r in duck_for(d).execute(m.DISTINCT_CUSTOMERS_PER_MATERIAL_SQL).fetchall()}
    got = {(r.MANDT, r.MATNR): r.approx_customers for r in df.collect()}
    assert got.keys() == exact.keys()
    within = 0
    for key, true in exact.items():
        est = got[key]
        if true < 100:
            assert est == true, key
        assert abs(est - true) <= 0.15 * true
        within += abs(est - true) <= 0.05 * true
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, folder):
    d = data_dir(folder)
    df = m.material_heavy_hitters_approx_job(spark, d)
    assert_schema(df, "MANDT string, MATNR string, approx_items bigint")
    con = duck_for(d)
    counts = con.execute("""SELECT MANDT, MATNR, count(*) FROM (SELECT DISTINCT * FROM vbap) WHERE MATNR IS NOT NULL
                            GROUP BY MANDT, MATNR""").fetchall()
    n: dict = {}
    for c, _, k in counts:
        n[c] = n.get(c, 0) + k
    exact = {(c, mat): k for c, mat, k in counts}
    got = {(r.MANDT, r.MATNR): r.approx_items for r in df.collect()}
    for (c, mat), k in exact.items():
        if k >= 0.01 * n[c]:
            assert (c, mat) in got
        if k < 0.005 * n[c]:
            assert (c, mat) not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * n[key[0]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frequent_pairs_match_brute_force(spark, folder):
    d = data_dir(folder)
    df = m.frequent_material_pairs_job(spark, d)
    assert_schema(df, "MANDT string, material_a string, material_b string, order_count bigint, support double")
    assert_same_rows(df, duck_for(d), m.FREQUENT_MATERIAL_PAIRS_SQL)


def test_material_pairs_of_large_equal_orders(spark):
    rows = [("100", order, f"M{i:03d}", None) for order in ("1", "2") for i in range(80)]
    vbap = spark.createDataFrame(rows, "MANDT string, VBELN string, MATNR string, ABGRU string")
    pairs = m.frequent_material_pairs(vbap, block=7).collect()
    assert len(pairs) == 80 * 79 // 2
    assert {(p.order_count, p.support) for p in pairs} == {(2, 1.0)}
