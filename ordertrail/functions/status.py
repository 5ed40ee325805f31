"""Decoding of processing status codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status code texts of the item status table: A, B and C in that order.
STATUS_TEXTS = {
    "A": "Not Yet Processed",
    "B": "Partially Processed",
    "C": "Completely Processed",
}

# Codes a status field may legitimately hold; '' means "not relevant".
KNOWN_STATUS_CODES = ("A", "B", "C", "")


def decode_status(code: Column | str) -> Column:
    """Map 'A', 'B', 'C' to their texts; anything else (case matters) is null."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, text in STATUS_TEXTS.items():
        expr = (F.when(code == value, F.lit(text)) if expr is None
                else expr.when(code == value, F.lit(text)))
    return expr
