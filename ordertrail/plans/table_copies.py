"""Copies of the sales tables: cleaned, or fit to leave the company."""

from __future__ import annotations

import hmac
from functools import cache, reduce
from operator import or_
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.joins import join_null_safe
from ordertrail.plans.quality import TABLE_KEYS
from ordertrail.schemas import column_names
from ordertrail.session import new_run_dir
from ordertrail.sources.tables import read_table, table_path

UNITS = ("MEINS", "VRKME", "GEWEI")
# Columns that name a person or a customer, or quote a customer's own references.
PERSONAL = ("ERNAM", "KUNNR", "BSTNK", "KDMAT")


# --------------------------------------------------------------------------
# Cleaned copies
# --------------------------------------------------------------------------

def uniform(column: str) -> Column:
    """A column's value in its uniform spelling: numeric materials with 18 digits, units in capitals."""
    value = F.col(column)
    if column == "MATNR":
        return F.when(value.rlike(r"\A[0-9]{1,17}\z"), F.lpad(value, 18, "0")).otherwise(value)
    if column in UNITS:
        return F.translate(value, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return value


def clean_table(table: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` in uniform spelling, with the greatest non-null value of every other column."""
    spelled = table.select(*(uniform(c).alias(c) for c in table.columns))
    return spelled.groupBy(*key).agg(*(F.max(c).alias(c) for c in table.columns if c not in key)).select(*table.columns)


def corrections(name: str, table: DataFrame, cleaned: DataFrame, key: list[str]) -> DataFrame:
    """Every distinct value of ``table`` that differs in ``cleaned``, as text, with the value it became."""
    given = table.select(*(uniform(k).alias(k) for k in key), *(F.col(c).alias(f"old_{c}") for c in table.columns))
    both = join_null_safe(given, cleaned, key)
    differs = {c: ~F.col(f"old_{c}").eqNullSafe(F.col(c)) for c in table.columns}
    changes = F.array(*(
        F.when(changed, F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").cast("string").alias("old_value"),
                                 F.col(c).cast("string").alias("new_value")))
        for c, changed in differs.items()))
    key_value = F.concat_ws("|", *(F.coalesce(k, F.lit("")) for k in key)).alias("key_value")
    # Most rows need no correction; they go before the array is built.
    changed = both.where(reduce(or_, differs.values())).select(key_value, F.explode(F.array_compact(changes)).alias("change"))
    return changed.select(F.lit(name).alias("table_name"), "key_value", "change.*").distinct()


def clean_sales_tables(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Write cleaned copies of the six sales tables under ``location``; return every correction.

    Cleaning the copies again changes nothing.  The given tables stay as they are.
    """
    found = []
    for name, key in TABLE_KEYS.items():
        table = read_table(spark, data_dir, name)
        clean_table(table, key).write.parquet(table_path(location, name))
        found.append(corrections(name, table, read_table(spark, location, name), key))
    return reduce(DataFrame.unionAll, found)


def _corrections_sql(name: str, key: list[str]) -> str:
    spelled = {c: f"upper({c})" if c in UNITS else c for c in column_names(name)}
    if "MATNR" in spelled:
        spelled["MATNR"] = "CASE WHEN regexp_full_match(MATNR, '[0-9]{1,17}') THEN lpad(MATNR, 18, '0') ELSE MATNR END"
    group = ", ".join(spelled[k] for k in key)
    key_value = " || '|' || ".join(f"coalesce({spelled[k]}, '')" for k in key)
    cleaned = ", ".join(f"max({s}) OVER (PARTITION BY {group}) AS new_{c}" for c, s in spelled.items())
    return "\nUNION ALL\n".join(
        f"SELECT DISTINCT '{name}' AS table_name, key_value, '{c}' AS column_name, {c}::VARCHAR AS old_value, new_{c}::VARCHAR AS new_value "
        f"FROM (SELECT *, {key_value} AS key_value, {cleaned} FROM {name}) WHERE {c} IS DISTINCT FROM new_{c}"
        for c in spelled)


CLEAN_SALES_TABLES_SQL = "\nUNION ALL\n".join(_corrections_sql(n, k) for n, k in TABLE_KEYS.items())


# --------------------------------------------------------------------------
# Copies with pseudonyms
# --------------------------------------------------------------------------

def with_pseudonyms(table: DataFrame, secret: str) -> DataFrame:
    """``table`` with every value of the ``PERSONAL`` columns replaced; nulls and empty texts stay.

    A pseudonym is half of the value's HMAC-SHA256, keyed by the secret and the
    column's name.  It is computed in Python on purpose: as a literal of a SQL
    expression the secret would show in query plans and event logs.
    """
    def pseudonym(column: str) -> Column:
        key = f"{column}:{secret}".encode()

        @F.arrow_udf("string")
        def replaced(values: pa.Array) -> pa.Array:
            return pa.array([v and hmac.digest(key, v.encode(), "sha256").hex()[:32] for v in values.to_pylist()], pa.string())

        return replaced(column)

    return table.withColumns({c: pseudonym(c) for c in table.columns if c in PERSONAL})


def shareable_sales_copy(spark: SparkSession, data_dir: str, location: str, secret: str) -> DataFrame:
    """Copy the six sales tables to ``location`` with pseudonyms; return the copied order headers.

    With the same secret, a value has the same pseudonym in every table and run,
    so joins and reports give the same results over the copies.
    """
    for name in TABLE_KEYS:
        with_pseudonyms(read_table(spark, data_dir, name), secret).write.parquet(table_path(location, name))
    return read_table(spark, location, "vbak")


@cache
def passing_secret() -> str:
    """A random secret that ends with this process."""
    return token_hex(32)


def clean_sales_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales_tables(spark, data_dir, new_run_dir(spark, "clean-tables"))


def shareable_sales_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secret is the setting ``spark.ordertrail.pseudonym.secret``, which Spark hides in its logs, or a passing one."""
    secret = spark.conf.get("spark.ordertrail.pseudonym.secret", None) or passing_secret()
    return shareable_sales_copy(spark, data_dir, new_run_dir(spark, "shareable-copy"), secret)
