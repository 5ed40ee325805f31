"""Document-flow graph queries against a recursive SQL closure and a union-find."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ordertrail.plans import document_network as n
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closure_matches_recursive_sql(spark, folder):
    d = data_dir(folder)
    df = n.document_chain_closure_job(spark, d)
    assert_schema(df, "MANDT string, SalesOrder string, SalesItem string, DocNumber string, DocItem string, "
                      "depth int")
    assert_same_rows(df, duck_for(d), n.DOCUMENT_CHAIN_CLOSURE_SQL)


def test_closure_handles_cycles(spark):
    # Made-up flow with a cycle back to the order item.
    rows = [("100", "A", "10", "B", "10", "C", "J"), ("100", "B", "10", "C", "10", "J", "M"),
            ("100", "C", "10", "A", "10", "M", "C"), ("100", "C", "10", "D", "10", "M", "N")]
    df = spark.createDataFrame(rows, "MANDT string, VBELV string, POSNV string, VBELN string, POSNN string, "
                                     "VBTYP_V string, VBTYP_N string")
    got = {(r.DocNumber, r.depth) for r in n.document_chain_closure(df).collect()}
    assert got == {("B", 1), ("C", 2), ("A", 3), ("D", 3)}


def union_find_groups(folder: str):
    table = pq.read_table(f"{folder}/vbfa.parquet", columns=["MANDT", "VBELV", "VBELN"]).to_pylist()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in table:
        a, b = (r["MANDT"], r["VBELV"]), (r["MANDT"], r["VBELN"])
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for root, nodes in members.items():
        gid = min(doc for _, doc in nodes)
        for node in nodes:
            out[node] = (gid, len(nodes))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_union_find(spark, folder):
    d = data_dir(folder)
    df = n.business_transaction_groups_job(spark, d)
    assert_schema(df, "MANDT string, document string, group_id string, group_size bigint")
    got = {(r.MANDT, r.document): (r.group_id, r.group_size) for r in df.collect()}
    assert got == union_find_groups(d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_recursive_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(n.business_transaction_groups_job(spark, d), duck_for(d), n.BUSINESS_TRANSACTION_GROUPS_SQL)
