"""Document-flow edges: order -> delivery -> invoice -> cancellation.

Each ``vbfa`` row is an edge from a preceding document item (VBELV, POSNV) to
a following one (VBELN, POSNN) of the same client, typed by the preceding and
following document kinds VBTYP_V and VBTYP_N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Document kinds: sales order, returns order, delivery, returns delivery,
# invoice, invoice cancellation.
ORDER, RETURNS_ORDER, DELIVERY, RETURNS_DELIVERY, INVOICE, CANCELLATION = "C", "H", "J", "T", "M", "N"

# Edges equal in these columns are copies of one another.
EDGE_KEY = ("MANDT", "VBELV", "POSNV", "VBELN", "POSNN", "VBTYP_N")


def distinct_edges(vbfa: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Edges with replayed copies removed, keeping the edge key plus ``columns``.

    Rows that agree on the edge key agree everywhere, so projecting first and
    then removing duplicates gives the distinct edges while shuffling only the
    columns a report needs.
    """
    cols = list(EDGE_KEY) + [c for c in ("VBTYP_V", *columns) if c not in EDGE_KEY]
    return vbfa.select(*cols).distinct()


def edge_kind(from_kinds: Sequence[str] | str | None, to_kinds: Sequence[str] | str | None) -> Column:
    """Filter on the preceding and following document kinds (exact codes)."""
    def as_list(v):
        return [v] if isinstance(v, str) else list(v)

    cond = F.lit(True)
    if from_kinds is not None:
        cond = cond & F.col("VBTYP_V").isin(*as_list(from_kinds))
    if to_kinds is not None:
        cond = cond & F.col("VBTYP_N").isin(*as_list(to_kinds))
    return cond


def quantity_into(edges: DataFrame, name: str = "qty") -> DataFrame:
    """Sum of RFMNG per following item (MANDT, VBELN, POSNN); nulls skipped."""
    return edges.groupBy("MANDT", "VBELN", "POSNN").agg(F.sum("RFMNG").alias(name))


def quantity_out_of(edges: DataFrame, name: str = "qty") -> DataFrame:
    """Sum of RFMNG per preceding item (MANDT, VBELV, POSNV); nulls skipped."""
    return edges.groupBy("MANDT", "VBELV", "POSNV").agg(F.sum("RFMNG").alias(name))


def delivered_per_order_item(vbfa: DataFrame, delivery_kinds: Sequence[str] = (DELIVERY,)) -> DataFrame:
    """Delivered quantity per order item: distinct order->delivery edges summed.

    Columns MANDT, VBELN, POSNR (the order item) and ``delivered_qty``.
    """
    edges = distinct_edges(vbfa, ["RFMNG"]).where(edge_kind(ORDER, delivery_kinds))
    return quantity_out_of(edges, "delivered_qty").select(
        "MANDT", F.col("VBELV").alias("VBELN"), F.col("POSNV").alias("POSNR"), "delivered_qty"
    )
