"""Parsing raw lines of header CSV extracts under the fixed header schema.

Every line is parsed with built-in expressions only (regex tokenising and a
higher-order ``transform``), so parsing stays in the JVM and scales with the
number of lines.  A line either becomes a typed header row or is quarantined
with the first rule it breaks:

``empty_line``   nothing left after removing one trailing carriage return;
``field_count``  not exactly 13 fields, or an unclosed or stray quote;
``missing_key``  MANDT or VBELN empty;
``bad_date``     ERDAT present but not a real yyyy-mm-dd date;
``bad_amount``   NETWR present but not an optional minus, digits and up to two
                 decimals after a dot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.sources.writes import read_latest, write_version

# Header extract fields, in file order.
HEADER_FIELDS = ["MANDT", "VBELN", "ERDAT", "ERZET", "ERNAM", "AUART", "NETWR", "WAERK", "VKORG", "VTWEG",
                 "SPART", "KUNNR", "BSTNK"]

LOADED_COLUMNS = ["file_name", "line_no", *HEADER_FIELDS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]

# One field per match.  A comma is put in front of the line and every match
# starts at the comma before its field, so no match is ever empty: the field is
# made of closed quoted runs and of characters that are neither comma nor quote.
# The quantifiers never give back what they took, so long fields need no stack.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+)'
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

_UNQUOTE = """transform(_tokens, t -> nullif(CASE
                      WHEN startswith(t, '"') AND endswith(t, '"') THEN replace(substring(t, 2, length(t) - 2), '""', '"')
                      ELSE t END, ''))"""


def parse_header_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(file_name, line_no, line)`` rows.

    Returns every input row with ``reason`` (null for a good line) and the
    typed header fields (all null for a bad line).
    """
    text = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(
        F.col("line"))
    staged = lines.select("file_name", "line_no", "line", text.alias("_text")).withColumn(
        "_tokens", F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(_FIELD_PATTERN), 1)
    ).withColumn("_fields", F.expr(_UNQUOTE))
    raw = {name: F.col("_fields")[i] for i, name in enumerate(HEADER_FIELDS)}
    # Re-joining the tokens gives back the line only if every character was
    # consumed by a field: otherwise a quote was left open.
    well_formed = (F.size("_tokens") == len(HEADER_FIELDS)) & (
        F.array_join("_tokens", ",") == F.col("_text"))
    erdat = F.try_to_date(raw["ERDAT"], "yyyy-MM-dd")
    netwr = F.expr("try_cast(_fields[6] AS decimal(15,2))")
    date_ok = raw["ERDAT"].isNull() | (raw["ERDAT"].rlike(_DATE_PATTERN) & erdat.isNotNull())
    amount_ok = raw["NETWR"].isNull() | (raw["NETWR"].rlike(_AMOUNT_PATTERN) & netwr.isNotNull())
    reason = (
        F.when(F.col("_text") == "", "empty_line")
        .when(~well_formed, "field_count")
        .when(raw["MANDT"].isNull() | raw["VBELN"].isNull(), "missing_key")
        .when(~date_ok, "bad_date")
        .when(~amount_ok, "bad_amount")
    )
    good = reason.isNull()
    typed = []
    for name in HEADER_FIELDS:
        value = erdat if name == "ERDAT" else netwr if name == "NETWR" else raw[name]
        typed.append(F.when(good, value).alias(name))
    return staged.select("file_name", "line_no", "line", reason.alias("reason"), *typed)


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Good lines as typed header rows with their file name and line number."""
    return parsed.where(F.col("reason").isNull()).select(*LOADED_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Bad lines exactly as given, with the first reason each fails."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``outcome`` = ``loaded`` or ``quarantined``."""
    return parsed.withColumn("outcome", F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined"))


def write_parsed(parsed: DataFrame, path: str) -> str:
    """Write good and quarantined lines in one pass as a new version of the
    table at ``path`` (``outcome=loaded`` and ``outcome=quarantined``).

    Both outcomes are committed together, so a rerun after a stop midway
    leaves exactly one copy of every line in the latest version.
    """
    return write_version(with_outcome(parsed), path, partition_by=["outcome"])


PARSED_SCHEMA = (
    "file_name string, line_no bigint, line string, reason string, MANDT string, VBELN string, "
    "ERDAT date, ERZET string, ERNAM string, AUART string, NETWR decimal(15,2), WAERK string, "
    "VKORG string, VTWEG string, SPART string, KUNNR string, BSTNK string, outcome string"
)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The typed header table written by :func:`write_parsed` (latest version)."""
    return _read_outcome(spark, path, "loaded", LOADED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table written by :func:`write_parsed` (latest version)."""
    return _read_outcome(spark, path, "quarantined", QUARANTINE_COLUMNS)


def _read_outcome(spark: SparkSession, path: str, outcome: str, columns: list[str]) -> DataFrame:
    return read_latest(spark, path, PARSED_SCHEMA).where(F.col("outcome") == outcome).select(*columns)


def lines_from_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as ``(file_name, line_no, line)`` rows, one file per task.

    Each file is read whole and split on line feeds, keeping carriage returns
    for the parser; line numbers start at 1 within each file.  A final line
    feed does not start another line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"), F.col("value"))
    body = F.regexp_replace("value", r"\n\z", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
