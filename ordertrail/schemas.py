"""Explicit schemas of the ERP tables.

Tables are always read under these schemas: nothing is inferred, identifiers
stay strings (keeping leading zeros), quantities and amounts stay decimals so
that sums are exact and group keys built from sums are stable.
"""

from __future__ import annotations

from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

TABLE_DDL: dict[str, str] = {
    "mara": (
        "MANDT string, MATNR string, ERSDA date, ERNAM string, LVORM string, MTART string, "
        "MATKL string, MEINS string, BRGEW decimal(13,3), NTGEW decimal(13,3), GEWEI string, "
        "PRDHA string, SPART string"
    ),
    "makt": "MANDT string, MATNR string, SPRAS string, MAKTX string",
    "vbak": (
        "MANDT string, VBELN string, ERDAT date, ERZET string, ERNAM string, AUDAT date, "
        "VBTYP string, AUART string, NETWR decimal(15,2), WAERK string, VKORG string, "
        "VTWEG string, SPART string, VDATU date, KUNNR string, BSTNK string, LIFSK string"
    ),
    "vbap": (
        "MANDT string, VBELN string, POSNR string, MATNR string, ARKTX string, PSTYV string, "
        "ABGRU string, PRODH string, NETWR decimal(15,2), WAERK string, KWMENG decimal(15,3), "
        "VRKME string, NETPR decimal(11,2), WERKS string, LGORT string, VSTEL string, "
        "ROUTE string, KDMAT string, KZWI1 decimal(13,2), BRGEW decimal(15,3), GEWEI string, "
        "ERDAT date, ERZET string, AEDAT date"
    ),
    "vbfa": (
        "MANDT string, VBELV string, POSNV string, VBELN string, POSNN string, VBTYP_V string, "
        "VBTYP_N string, RFMNG decimal(15,3), MEINS string, RFWRT decimal(15,2), WAERS string, "
        "ERDAT date, ERZET string, MATNR string"
    ),
    "vbup": (
        "MANDT string, VBELN string, POSNR string, LFSTA string, LFGSA string, FKSTA string, "
        "FKSAA string, GBSTA string, ABSTA string, KOSTA string, WBSTA string"
    ),
    "vbap_changes": (
        "MANDT string, VBELN string, POSNR string, MATNR string, ARKTX string, PSTYV string, "
        "ABGRU string, PRODH string, NETWR decimal(15,2), WAERK string, KWMENG decimal(15,3), "
        "VRKME string, NETPR decimal(11,2), WERKS string, LGORT string, VSTEL string, "
        "ROUTE string, KDMAT string, KZWI1 decimal(13,2), BRGEW decimal(15,3), GEWEI string, "
        "ERDAT date, ERZET string, operation_flag string, is_deleted boolean, "
        "recordstamp timestamp"
    ),
    "vbap_arrivals": (
        "MANDT string, VBELN string, POSNR string, operation_flag string, recordstamp timestamp, "
        "loaded_at timestamp"
    ),
    "vbak_extract": "file_name string, line_no bigint, line string",
}

# Columns a change log adds to its table's columns.
CDC_COLUMNS = ("operation_flag", "is_deleted", "recordstamp")

# Key of a sales item; every join in the reports starts with the client MANDT.
ITEM_KEY = ("MANDT", "VBELN", "POSNR")
HEADER_KEY = ("MANDT", "VBELN")


def column_names(table: str) -> list[str]:
    """Column names of one ERP table, in order, without needing a session."""
    names, depth, field = [], 0, ""
    for ch in TABLE_DDL[table] + ",":
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(field.strip().split(" ")[0])
            field = ""
        else:
            field += ch
    return names


def schema_of(table: str) -> StructType:
    """The StructType of one ERP table."""
    return StructType.fromDDL(TABLE_DDL[table])


def replication_schema(source: StructType) -> StructType:
    """A change-log schema: the source columns followed by the CDC metadata."""
    return StructType(
        list(source.fields)
        + [
            StructField("operation_flag", StringType(), True),
            StructField("is_deleted", BooleanType(), True),
            StructField("recordstamp", TimestampType(), True),
        ]
    )
