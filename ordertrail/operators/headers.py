"""Sales document headers and the order items reports build on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.schemas import HEADER_KEY


def header_attributes(vbak: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (MANDT, VBELN) with the greatest non-null value of each column.

    A header replicated twice with differing values resolves to one row.
    """
    return vbak.groupBy(*HEADER_KEY).agg(*[F.max(c).alias(c) for c in columns])


def not_rejected(col: str = "ABGRU") -> Column:
    """Items without a rejection reason: ABGRU null or empty."""
    return F.col(col).isNull() | (F.col(col) == "")


def distinct_items(vbap: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct item rows, optionally projected first.

    Replayed item rows are exact copies, so distinct rows of a projection that
    keeps the item key are the distinct items.  The rows are hash-partitioned
    on the document key first: the de-duplication and a following join with
    headers then share one shuffle.  A document holds at most 99,999 items
    (six-digit item numbers in steps of ten), which bounds what one key can
    put into one task; a replayed copy adds rows but not keys.
    """
    cols = list(columns) if columns is not None else vbap.columns
    return vbap.select(*cols).repartition(*HEADER_KEY).distinct()


def sales_order_items(
    vbap: DataFrame,
    vbak: DataFrame,
    item_columns: Sequence[str],
    header_columns: Sequence[str] = (),
    require_order: bool = True,
    drop_rejected: bool = True,
) -> DataFrame:
    """Distinct items of sales orders joined with their header attributes.

    ``require_order`` keeps items whose header category VBTYP is 'C';
    ``drop_rejected`` keeps items whose ABGRU is null or empty.  Header
    attributes are the greatest non-null values among the header's rows.
    """
    # The item key stays in the projection so that distinct rows are distinct items.
    need = list(dict.fromkeys([*HEADER_KEY, "POSNR", *item_columns] + (["ABGRU"] if drop_rejected else [])))
    items = distinct_items(vbap, need)
    if drop_rejected:
        items = items.where(not_rejected())
    hcols = list(dict.fromkeys([*header_columns] + (["VBTYP"] if require_order else [])))
    headers = header_attributes(vbak, hcols)
    if require_order:
        headers = headers.where(F.col("VBTYP") == "C")
    out_cols = list(dict.fromkeys([*HEADER_KEY, *item_columns]))
    return items.join(headers, list(HEADER_KEY), "inner").select(
        *out_cols, *[c for c in header_columns if c not in out_cols]
    )
