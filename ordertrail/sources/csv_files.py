"""Loading CSV files into typed, named tables under a schema file.

A schema file is a JSON array of ``{"name", "type", "mode"}`` objects in CSV
column order; ``type`` is a Spark SQL type name and ``mode`` is ``NULLABLE``
(the default) or ``REQUIRED``.  Files have no header line.  A field with a comma,
quote or line break is quoted with inner quotes doubled; an empty field is null
and a quoted empty field is an empty text.  Everything else in a text is kept as
it is, blanks and backslashes included.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType

from ordertrail.session import new_run_dir

INTEGER, NUMBER = r"[+-]?[0-9]+", r"[+-]?[0-9.]+([eE][+-]?[0-9]+)?"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = rf"{DATE}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?"
# How a value of each type is written; Spark's casts alone also take "2025" for a date or " 7" for a number.
PATTERNS = {
    "byte": INTEGER, "short": INTEGER, "integer": INTEGER, "long": INTEGER, "float": NUMBER, "double": NUMBER,
    "boolean": "(?i)true|false", "date": DATE, "timestamp": TIME, "timestamp_ntz": TIME,
}


def schema_from_json(text: str) -> tuple[StructType, list[str]]:
    """Parse a schema file: the StructType and the names of REQUIRED fields.

    Type names are parsed by Spark, so a session must be active.
    """
    fields, required = [], []
    for entry in json.loads(text):
        mode = entry.get("mode", "NULLABLE").upper()
        if mode not in ("NULLABLE", "REQUIRED"):
            raise ValueError(f"unknown mode {mode!r} for field {entry['name']!r}")
        parsed = StructType.fromDDL(f"`{entry['name']}` {entry['type']}").fields[0]
        value_pattern(parsed.dataType)
        fields.append(StructField(parsed.name, parsed.dataType, True))
        if mode == "REQUIRED":
            required.append(entry["name"])
    return StructType(fields), required


def read_schema_file(spark: SparkSession, path: str) -> tuple[StructType, list[str]]:
    """The schema file at ``path``, wherever Spark can read it."""
    return schema_from_json("\n".join(r.value for r in spark.read.text(path).collect()))


def value_pattern(kind: DataType) -> str | None:
    """What a value of type ``kind`` looks like in a file; None for text, which may be anything."""
    if isinstance(kind, StringType):
        return None
    if isinstance(kind, DecimalType):
        # More decimal places than the type has would be rounded away.
        return rf"[+-]?[0-9]*([.][0-9]{{0,{kind.scale}}}0*)?"
    if kind.typeName() not in PATTERNS:
        raise ValueError(f"CSV files cannot hold values of type {kind.simpleString()}")
    return PATTERNS[kind.typeName()]


def first_fault(schema: StructType, required: Sequence[str]) -> Column:
    """What is wrong with a line whose fields were read as texts, null if nothing is."""
    faults = []
    for field in schema.fields:
        text, pattern = F.col(f"`{field.name}`"), value_pattern(field.dataType)
        if pattern is not None:
            typed = text.rlike(f"^({pattern})$") & text.try_cast(field.dataType).isNotNull()
            message = F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text)
            faults.append(F.when(text.isNotNull() & ~typed, message))
        if field.name in required:
            faults.append(F.when(text.isNull(), F.lit(f"{field.name} is required but null")))
    return F.coalesce(*faults, F.lit(None).cast("string"))


def scan_csv(spark: SparkSession, path: str, schema: StructType, required: Sequence[str] = ()) -> DataFrame:
    """The rows of the CSV files at ``path`` under ``schema``; any bad line fails the read.

    A line is bad with too few or too many fields, a value not of its column's type
    or a null in a ``required`` column.  All columns are checked in each line that is
    read, whichever of them are selected.  Blank lines are skipped, see
    ``check_line_structure``.  Lines end with a line feed.  Since a text may hold line
    breaks, one task reads a file, so large tables should come in many files.
    """
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    lines = spark.read.schema(as_text).csv(
        path, header=False, mode="FAILFAST", quote='"', escape='"', multiLine=True, lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        # What stands for null in the parser must not occur as a text.
        nullValue=uuid.uuid4().hex,
    )
    fault = first_fault(schema, required)
    sound = lines.where(F.when(fault.isNotNull(), F.raise_error(F.concat(F.lit("malformed CSV line: "), fault))).otherwise(F.lit(True)))
    return sound.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def check_line_structure(spark: SparkSession, path: str) -> None:
    """Raise ValueError if a file at ``path`` has a blank line between records or a quote left open.

    The CSV parser takes both without a word: it skips blank lines, and an open quote
    swallows all lines after it.  Whether a line stands inside quotes follows from the
    number of quotes before it.  Blocks of a file are counted side by side and then
    added up, and only blank lines and those with an odd number of quotes are looked at.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), (quotes % 2).alias("odd"), (F.col("value") == "").alias("blank"),
    ).where("blank or odd = 1")
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odds"))
    earlier = F.sum("odds").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file", "block", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    within = F.sum("odd").over(Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blank = lines.withColumn("within", within).join(blocks, ["file", "block"]).where("blank and (earlier + within) % 2 = 0")
    if found := blank.select("file").first():
        raise ValueError(f"malformed CSV file: blank line in {found.file}")
    if found := lines.groupBy("file").agg(F.sum("odd").alias("odds")).where("odds % 2 = 1").first():
        raise ValueError(f"malformed CSV file: a quote is left open in {found.file}")


def create_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table named ``table``, created empty under ``schema`` unless it exists."""
    spark.createDataFrame([], schema).write.mode("ignore").saveAsTable(table)
    return spark.table(table)


def load_csv_table(spark: SparkSession, path: str, schema_file: str, table: str) -> DataFrame:
    """Load the CSV files at ``path`` into the table named ``table`` and return the whole table.

    The schema file gives names, order and types of the columns.  The load adds all
    rows or, if any line is bad, none: a new table appears only once all its rows are
    written, and rows for an existing one are first checked and written aside.
    """
    schema, required = read_schema_file(spark, schema_file)
    check_line_structure(spark, path)
    rows = scan_csv(spark, path, schema, required)
    if not spark.catalog.tableExists(table):
        rows.write.saveAsTable(table)
    else:
        checked = new_run_dir(spark, "csv-load")
        rows.write.parquet(checked)
        spark.read.schema(schema).parquet(checked).write.mode("append").saveAsTable(table)
    return spark.table(table)
