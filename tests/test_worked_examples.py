"""Hand-derived examples on small made-up tables, one per documented behaviour.

All rows here are invented for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ordertrail.operators.changelog import current_state_as_replicated, latest_by_key
from ordertrail.plans import fulfillment as f
from ordertrail.schemas import schema_of


def make(spark, table: str, rows: list[dict]):
    schema = schema_of(table)
    names = [fld.name for fld in schema.fields]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


# ---------------------------------------------------------------------------
# Change log
# ---------------------------------------------------------------------------

T0 = datetime(2025, 1, 1)

CHANGES = [
    # MANDT, VBELN, POSNR, flag, t, KWMENG, is_deleted
    ("100", "A", "10", "I", 1, 5, False),
    ("100", "A", "10", "U", 2, 7, False),
    ("100", "B", "20", "I", 1, 3, False),
    ("100", "B", "20", "D", 2, 3, True),
    ("200", "B", "10", "I", 1, 4, False),
    ("200", "E", "20", "I", 1, 6, False),
    ("200", "C", "10", "I", 1, 1, False),
    ("200", "C", "10", "D", 2, 1, True),
    ("200", "C", "10", "I", 3, 2, False),
    ("200", "F", "10", "U", 5, 8, False),
    ("200", "F", "10", "D", 5, 9, True),
    ("200", "G", "10", "D", 1, 1, True),
    ("200", None, "10", "I", 1, 1, False),
    ("200", "H", "10", "I", 1, 11, True),
]


@pytest.fixture
def change_log(spark):
    rows = [dict(MANDT=m, VBELN=v, POSNR=p, operation_flag=fl, recordstamp=T0 + timedelta(seconds=t),
                 KWMENG=Decimal(q), is_deleted=d) for m, v, p, fl, t, q, d in CHANGES]
    return make(spark, "vbap_changes", rows)


def keys_and_qty(df):
    return sorted((row.MANDT, row.VBELN, row.POSNR, int(row.KWMENG)) for row in df.collect())


def test_replicated_view_deletes_column_by_column(change_log):
    got = keys_and_qty(current_state_as_replicated(change_log))
    assert got == [("200", "C", "10", 2), ("200", "F", "10", 8), ("200", "F", "10", 9), ("200", "H", "10", 11)]


def test_latest_by_key_applies_deletes_by_key(change_log):
    got = keys_and_qty(latest_by_key(change_log))
    assert got == [("100", "A", "10", 7), ("200", "B", "10", 4), ("200", "C", "10", 2), ("200", "E", "20", 6),
                   ("200", "F", "10", 8), ("200", "H", "10", 11)]


def test_every_client_with_an_effective_delete_empties_the_view(spark, change_log):
    extra = make(spark, "vbap_changes", [
        dict(MANDT="200", VBELN="Z", POSNR="90", operation_flag="I", recordstamp=T0, KWMENG=Decimal(1)),
        dict(MANDT="200", VBELN="Z", POSNR="90", operation_flag="D", recordstamp=T0 + timedelta(seconds=9)),
    ])
    assert current_state_as_replicated(change_log.unionByName(extra)).count() == 0


# ---------------------------------------------------------------------------
# Fulfilment
# ---------------------------------------------------------------------------

ORDERS = [  # order, VKORG, material, KWMENG, NETWR, LFSTA
    ("SO1", "1000", "M1", 10, 100, "B"),
    ("SO2", "2000", "M1", 5, 50, "C"),
    ("SO3", "1000", "M2", 4, 40, "C"),
    ("SO4", "1000", "M3", 2, 20, "A"),
]
DELIVERIES = [("SO1", "DL1", 8), ("SO2", "DL2", 5), ("SO3", "DL3", 4)]
INVOICES = [("DL1", "IN1", 3, 30), ("DL1", "IN2", 4, 40), ("DL2", "IN3", 5, 50)]
TEXTS = [("M1", "E", "Bolt"), ("M2", "E", "Nut"), ("M3", "E", "Gear")]


def tables(spark, texts=TEXTS, status_rows=None, invoice_currency=None, dl2_kind="J"):
    base = dict(MANDT="100")
    mara = make(spark, "mara", [dict(base, MATNR=m) for m in ("M1", "M2", "M3")])
    makt = make(spark, "makt", [dict(base, MATNR=m, SPRAS=s, MAKTX=t) for m, s, t in texts])
    vbak = make(spark, "vbak", [dict(base, VBELN=o, VKORG=k, VBTYP="C") for o, k, *_ in ORDERS])
    vbap = make(spark, "vbap", [dict(base, VBELN=o, POSNR="10", MATNR=m, KWMENG=Decimal(q), NETWR=Decimal(n),
                                     VRKME="EA", WAERK="USD", PRODH="H") for o, _, m, q, n, _ in ORDERS])
    flow = [dict(base, VBELV=o, POSNV="10", VBELN=d, POSNN="10", VBTYP_V="C",
                 VBTYP_N=dl2_kind if d == "DL2" else "J", RFMNG=Decimal(q), MEINS="EA")
            for o, d, q in DELIVERIES]
    flow += [dict(base, VBELV=d, POSNV="10", VBELN=i, POSNN="10", VBTYP_V="J", VBTYP_N="M", RFMNG=Decimal(q),
                  MEINS="EA", RFWRT=Decimal(v), WAERS=(invoice_currency or {}).get(i, "USD"))
             for d, i, q, v in INVOICES]
    vbfa = make(spark, "vbfa", flow)
    status = status_rows if status_rows is not None else [(o, s) for o, _, _, _, _, s in ORDERS]
    vbup = make(spark, "vbup", [dict(base, VBELN=o, POSNR="10", LFSTA=s) for o, s in status])
    return mara, makt, vbak, vbap, vbfa, vbup


def report_rows(df):
    return sorted(
        ((row.Client_MANDT, row.MaterialNumber_MATNR, row.SalesOrganization_VKORG, float(row.SalesQty),
          float(row.NetPrice), None if row.DeliveredQty is None else float(row.DeliveredQty),
          None if row.PendingDelivery is None else float(row.PendingDelivery),
          None if row.DeliveredPendingBilling is None else float(row.DeliveredPendingBilling))
         for row in df.collect()), key=str)


def test_fulfillment_reconciled(spark):
    _, _, vbak, vbap, vbfa, _ = tables(spark)
    got = sorted((row.MATNR, row.VKORG, float(row.ordered_qty), float(row.delivered_qty), float(row.billed_qty),
                  float(row.pending_delivery_qty), float(row.pending_billing_qty))
                 for row in f.fulfillment_reconciled(vbak, vbap, vbfa).collect())
    assert got == [("M1", "1000", 10, 8, 7, 2, 1), ("M1", "2000", 5, 5, 5, 0, 0), ("M2", "1000", 4, 4, 0, 0, 4),
                   ("M3", "1000", 2, 0, 0, 2, 0)]


def test_open_flow_keeps_unbilled_delivery(spark):
    vbfa = tables(spark)[4]
    rows = f.document_flow_open(vbfa).collect()
    assert len(rows) == 4
    assert [(row.DeliveryNumber_VBELV, row.InvoiceNumber_VBELN) for row in rows if row.InvoiceNumber_VBELN is None] \
        == [("DL3", None)]
