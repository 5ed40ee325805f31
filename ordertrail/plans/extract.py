"""Loading header CSV extracts, their quarantine, and reconciliation with the header table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.session import new_run_dir
from ordertrail.sources.header_extract import (
    loaded_rows,
    parse_header_lines,
    quarantined_rows,
    read_loaded,
    read_quarantine,
    write_parsed,
)
from ordertrail.sources.tables import ErpTables


_PARSED_LINES_SQL = r"""
l AS (SELECT file_name, line_no, line,
             CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS txt
      FROM vbak_extract),
t AS (SELECT *, regexp_extract_all(',' || txt, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS toks FROM l),
f AS (SELECT *, list_transform(toks, lambda x: CASE WHEN x = '' THEN NULL
                                               WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"')
                                               ELSE x END) AS fl FROM t),
p AS (SELECT *,
        CASE WHEN txt = '' THEN 'empty_line'
             WHEN len(toks) <> 13 OR array_to_string(toks, ',') <> txt THEN 'field_count'
             WHEN fl[1] IS NULL OR fl[2] IS NULL THEN 'missing_key'
             WHEN fl[3] IS NOT NULL AND (NOT regexp_full_match(fl[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                        OR try_strptime(fl[3], '%Y-%m-%d') IS NULL) THEN 'bad_date'
             WHEN fl[7] IS NOT NULL AND (NOT regexp_full_match(fl[7], '-?[0-9]+(\.[0-9]{1,2})?')
                                        OR TRY_CAST(fl[7] AS DECIMAL(15,2)) IS NULL) THEN 'bad_amount'
        END AS reason
      FROM f)
"""

LOAD_HEADER_EXTRACT_SQL = f"""
WITH {_PARSED_LINES_SQL}
SELECT file_name, line_no, fl[1] AS MANDT, fl[2] AS VBELN, CAST(fl[3] AS DATE) AS ERDAT, fl[4] AS ERZET,
       fl[5] AS ERNAM, fl[6] AS AUART, CAST(fl[7] AS DECIMAL(15,2)) AS NETWR, fl[8] AS WAERK, fl[9] AS VKORG,
       fl[10] AS VTWEG, fl[11] AS SPART, fl[12] AS KUNNR, fl[13] AS BSTNK
FROM p WHERE reason IS NULL
"""

EXTRACT_LINE_QUARANTINE_SQL = f"""
WITH {_PARSED_LINES_SQL}
SELECT file_name, line_no, line, reason FROM p WHERE reason IS NOT NULL
"""

EXTRACT_VS_HEADER_RECONCILIATION_SQL = f"""
WITH x AS ({LOAD_HEADER_EXTRACT_SQL}),
xs AS (SELECT MANDT, VBELN, max(NETWR) AS extract_netwr FROM x GROUP BY MANDT, VBELN),
ts AS (SELECT MANDT, VBELN, max(NETWR) AS table_netwr FROM vbak GROUP BY MANDT, VBELN)
SELECT coalesce(xs.MANDT, ts.MANDT) AS MANDT, coalesce(xs.VBELN, ts.VBELN) AS VBELN, extract_netwr, table_netwr,
       CASE WHEN ts.VBELN IS NULL THEN 'only_extract' WHEN xs.VBELN IS NULL THEN 'only_table'
            ELSE 'netwr_differs' END AS status
FROM xs FULL OUTER JOIN ts ON xs.MANDT = ts.MANDT AND xs.VBELN = ts.VBELN
WHERE xs.VBELN IS NULL OR ts.VBELN IS NULL OR extract_netwr IS DISTINCT FROM table_netwr
"""


def load_header_extract(vbak_extract: DataFrame) -> DataFrame:
    """Good extract lines as typed header rows (lazy; see the job for the write)."""
    return loaded_rows(parse_header_lines(vbak_extract))


def extract_line_quarantine(vbak_extract: DataFrame) -> DataFrame:
    """Extract lines failing validation, each with the first reason it fails."""
    return quarantined_rows(parse_header_lines(vbak_extract))


def extract_vs_header_reconciliation(vbak_extract: DataFrame, vbak: DataFrame) -> DataFrame:
    """Header keys on which the parsed extract and the header table disagree.

    Keys compare exactly (blanks and leading zeros matter).  Each side's net
    value is its greatest non-null NETWR for the key; ``netwr_differs`` treats
    null as a value of its own.
    """
    x = load_header_extract(vbak_extract).groupBy("MANDT", "VBELN").agg(
        F.max("NETWR").alias("extract_netwr")).withColumn("_x", F.lit(True))
    t = vbak.groupBy("MANDT", "VBELN").agg(F.max("NETWR").alias("table_netwr")).withColumn("_t", F.lit(True))
    both = x.join(t, ["MANDT", "VBELN"], "full_outer")
    status = (
        F.when(F.col("_t").isNull(), "only_extract")
        .when(F.col("_x").isNull(), "only_table")
        .when(~F.col("extract_netwr").eqNullSafe(F.col("table_netwr")), "netwr_differs")
    )
    return both.select("MANDT", "VBELN", "extract_netwr", "table_netwr", status.alias("status")).where(
        F.col("status").isNotNull())


def load_header_extract_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parse the extract, write loaded and quarantined lines in one pass, return the loaded table."""
    path = output or new_run_dir(spark, "load_header_extract")
    write_parsed(parse_header_lines(ErpTables(spark, data_dir).vbak_extract), path)
    return read_loaded(spark, path)


def extract_line_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_line_quarantine(ErpTables(spark, data_dir).vbak_extract)


def quarantine_of_load(spark: SparkSession, output: str) -> DataFrame:
    """The quarantine written by :func:`load_header_extract_job` at ``output``."""
    return read_quarantine(spark, output)


def extract_vs_header_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return extract_vs_header_reconciliation(t.vbak_extract, t.vbak)
