"""Cleaned and shareable copies of the sales tables, and column profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordertrail.plans import profiling
from ordertrail.plans import table_copies as t
from ordertrail.plans.quality import TABLE_KEYS
from ordertrail.sources.tables import read_table
from tests.conftest import assert_same_rows, assert_schema, data_dir, duck_for, rows_of

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_corrections_match_sql_and_cleaning_twice_changes_nothing(spark, tmp_path, folder):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    found = t.clean_sales_tables(spark, data_dir(folder), once)
    assert_schema(found, "table_name string, key_value string, column_name string, old_value string, new_value string")
    assert assert_same_rows(found, duck_for(data_dir(folder)), t.CLEAN_SALES_TABLES_SQL) > 0
    assert t.clean_sales_tables(spark, once, twice).count() == 0
    for name, key in TABLE_KEYS.items():
        cleaned = read_table(spark, once, name)
        assert cleaned.count() == cleaned.select(*key).distinct().count()
        assert rows_of(cleaned.collect()) == rows_of(read_table(spark, twice, name).collect())


def test_only_ascii_digits_are_padded(spark):
    given = ["12", "12\n", "A1", "", None, "١", "1" * 17, "1" * 18]
    rows = spark.createDataFrame([(g,) for g in given], "MATNR string").select(t.uniform("MATNR")).collect()
    assert [r[0] for r in rows] == ["0" * 16 + "12", "12\n", "A1", "", None, "١", "0" + "1" * 17, "1" * 18]


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiles_match_sql(spark, folder):
    df = profiling.sales_tables_profile_job(spark, data_dir(folder))
    assert_schema(df, "table_name string, column_name string, row_count bigint, null_count bigint, blank_count bigint, distinct_count bigint, "
                      "min_value string, max_value string, top_value string, top_count bigint")
    assert assert_same_rows(df, duck_for(data_dir(folder)), profiling.SALES_TABLES_PROFILE_SQL) > 0


def test_profile_of_numbers_ties_and_no_rows(spark):
    rows = [(v, "  ") for v in ("9.00", "10.00", "-1.00", "10.00", "9.00", None)]
    table = spark.createDataFrame(rows, "n string, s string").select(F.col("n").cast("decimal(15,2)").alias("n"), "s")
    found = {r[:2]: r[2:] for r in map(tuple, profiling.column_profiles({"t": table, "none": table.where("false")}).collect())}
    assert found == {
        ("t", "n"): (6, 1, 0, 3, "-1.00", "10.00", "9.00", 2), ("t", "s"): (6, 0, 6, 1, "  ", "  ", "  ", 6),
        ("none", "n"): (0, 0, 0, 0, None, None, None, 0), ("none", "s"): (0, 0, 0, 0, None, None, None, 0)}
