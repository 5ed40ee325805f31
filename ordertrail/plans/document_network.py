"""The document flow as a graph: reachability from order items and connected
business transactions.

Both are iterative, and the loop ends when a round changes nothing.  The
number of rounds follows the length of document chains, not the data size.
Every round's result is checkpointed to the session's checkpoint folder so
that lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.components import connected_components
from ordertrail.operators.flow import ORDER, distinct_edges
from ordertrail.operators.headers import sales_order_items
from ordertrail.operators.salting import salt_of, with_every_salt
from ordertrail.session import ensure_checkpoint_dir, written
from ordertrail.sources.tables import ErpTables

_START = ["MANDT", "SalesOrder", "SalesItem"]
_PAIR = [*_START, "DocNumber", "DocItem"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flow_steps(vbfa: DataFrame) -> DataFrame:
    """Each distinct step of the flow from a document item to a following one, checkpointed."""
    ensure_checkpoint_dir(vbfa.sparkSession)
    return distinct_edges(vbfa).select(
        "MANDT", F.col("VBELV").alias("src_doc"), F.col("POSNV").alias("src_item"),
        F.col("VBELN").alias("dst_doc"), F.col("POSNN").alias("dst_item"),
    ).distinct().checkpoint()


def reached_from(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """Every document item that the flow reaches from each of ``starts`` (MANDT, SalesOrder, SalesItem), with its ``depth``.

    Breadth-first; cycles end the search, and a start that reaches itself is listed.
    """
    def step(frontier: DataFrame, depth: int) -> DataFrame:
        moves = steps.select("MANDT", F.col("src_doc").alias("DocNumber"), F.col("src_item").alias("DocItem"),
                             "dst_doc", "dst_item")
        return frontier.join(moves, ["MANDT", "DocNumber", "DocItem"], "inner").select(
            *_START, F.col("dst_doc").alias("DocNumber"), F.col("dst_item").alias("DocItem")
        ).distinct().withColumn("depth", F.lit(depth))

    seeds = starts.select(*_START, F.col("SalesOrder").alias("DocNumber"), F.col("SalesItem").alias("DocItem"))
    # Each round's new pairs are checkpointed once; the pairs reached so far
    # are the union of those checkpoints, so nothing is rewritten per round.
    rounds = [step(seeds, 1).checkpoint()]
    depth = 1
    while not rounds[-1].isEmpty():
        depth += 1
        reached = _union(rounds).select(*_PAIR)
        rounds.append(step(rounds[-1].select(*_PAIR), depth).join(reached, _PAIR, "left_anti").checkpoint())
    return _union(rounds).select(*_PAIR, F.col("depth").cast("int"))


def document_chain_closure(vbfa: DataFrame) -> DataFrame:
    """Every document item reachable from each sales order item, with the
    fewest steps (breadth-first).  Cycles end the search; a start item that
    reaches itself is listed with its depth."""
    starts = vbfa.where(F.col("VBTYP_V") == ORDER).select(
        "MANDT", F.col("VBELV").alias("SalesOrder"), F.col("POSNV").alias("SalesItem")).distinct()
    return reached_from(starts, flow_steps(vbfa))


DOCUMENT_CHAIN_CLOSURE_SQL = """
WITH RECURSIVE steps AS (SELECT DISTINCT MANDT, VBELV, POSNV, VBELN, POSNN FROM vbfa),
starts AS (SELECT DISTINCT MANDT, VBELV, POSNV FROM vbfa WHERE VBTYP_V = 'C'),
r(MANDT, SalesOrder, SalesItem, DocNumber, DocItem, depth) AS (
  SELECT s.MANDT, s.VBELV, s.POSNV, e.VBELN, e.POSNN, 1
  FROM starts s JOIN steps e ON e.MANDT = s.MANDT AND e.VBELV = s.VBELV AND e.POSNV = s.POSNV
  UNION
  SELECT r.MANDT, r.SalesOrder, r.SalesItem, e.VBELN, e.POSNN, r.depth + 1
  FROM r JOIN steps e ON e.MANDT = r.MANDT AND e.VBELV = r.DocNumber AND e.POSNV = r.DocItem
  WHERE r.depth < (SELECT count(*) FROM (SELECT DISTINCT MANDT, VBELN, POSNN FROM steps)))
SELECT MANDT, SalesOrder, SalesItem, DocNumber, DocItem, CAST(min(depth) AS INTEGER) AS depth
FROM r GROUP BY MANDT, SalesOrder, SalesItem, DocNumber, DocItem
"""


def business_transaction_groups(vbfa: DataFrame) -> DataFrame:
    """Connected groups of documents linked by the flow, per client.

    ``group_id`` is the smallest document number of the group and ``group_size``
    the number of documents in it.  A large group's documents are counted before
    they meet, and each brings its salt to the join with its group's size.
    """
    document = lambda column: F.when(F.col(column).isNotNull(), F.struct("MANDT", F.col(column).alias("document")))
    grouped = connected_components(vbfa.select(document("VBELV").alias("a"), document("VBELN").alias("b")), "a", "b")
    grouped = written(grouped.select("node.*", F.col("component.document").alias("group_id")), "transaction-groups")
    sizes = grouped.groupBy("MANDT", "group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.withColumn("salt", salt_of("document")).join(
        with_every_salt(sizes), ["MANDT", "group_id", "salt"]).select("MANDT", "document", "group_id", "group_size")


BUSINESS_TRANSACTION_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT MANDT, VBELV AS a, VBELN AS b FROM vbfa
                     UNION SELECT DISTINCT MANDT, VBELN, VBELV FROM vbfa),
n AS (SELECT DISTINCT MANDT, a AS doc FROM e),
r(MANDT, doc, other) AS (
  SELECT MANDT, doc, doc FROM n
  UNION
  SELECT r.MANDT, r.doc, e.b FROM r JOIN e ON e.MANDT = r.MANDT AND e.a = r.other)
SELECT MANDT, doc AS document, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM r GROUP BY MANDT, doc
"""


def order_process_variants(vbak: DataFrame, vbap: DataFrame, vbfa: DataFrame) -> DataFrame:
    """The sequences of documents that order items go through, how many items take each, and for how many days on average.

    An item's events are all steps of the flow on paths that start at it, at any depth
    and each once, also around cycles; one that several items lead to belongs to each of
    them.  A variant names the kinds of an item's documents in the order of their dates,
    after the order itself: 'C>J>M'.  It lasts from the order to the latest event.
    """
    steps = flow_steps(vbfa)
    items = sales_order_items(vbap, vbak, ["POSNR"], ["ERDAT"], drop_rejected=False).distinct()
    items = written(items.select("MANDT", F.col("VBELN").alias("SalesOrder"), F.col("POSNR").alias("SalesItem"), "ERDAT"), "order-items")
    starts = items.select(*_START, F.col("SalesOrder").alias("DocNumber"), F.col("SalesItem").alias("DocItem"))
    passed = starts.unionByName(reached_from(items.select(*_START), steps).select(*_PAIR)).distinct()

    events = distinct_edges(vbfa, ["ERDAT"]).select(
        "MANDT", F.col("VBELV").alias("DocNumber"), F.col("POSNV").alias("DocItem"), F.col("VBTYP_N").alias("kind"), F.col("ERDAT").alias("day"))
    # Nulls sort last by the first field.
    event = F.struct(F.col("day").isNull().alias("undated"), "day", "kind")
    traces = passed.join(events, ["MANDT", "DocNumber", "DocItem"]).groupBy(*_START).agg(
        F.sort_array(F.collect_list(event)).alias("events"), F.max("day").alias("last"))
    kinds = F.transform(F.coalesce("events", F.array()), lambda e: e.kind)
    return items.join(traces, _START, "left").groupBy("MANDT", F.array_join(F.concat(F.array(F.lit(ORDER)), kinds), ">").alias("variant")).agg(
        F.count(F.lit(1)).alias("items"), F.avg(F.datediff("last", "ERDAT")).alias("mean_days"))


ORDER_PROCESS_VARIANTS_SQL = """
WITH RECURSIVE
h AS (SELECT MANDT, VBELN, max(VBTYP) AS VBTYP, max(ERDAT) AS day FROM vbak GROUP BY ALL),
c AS (SELECT DISTINCT i.MANDT, i.VBELN, i.POSNR, h.day FROM vbap i JOIN h ON i.MANDT = h.MANDT AND i.VBELN = h.VBELN WHERE h.VBTYP = 'C'),
e AS (SELECT DISTINCT * FROM vbfa),
r(MANDT, VBELN, POSNR, doc, item) AS (
  SELECT MANDT, VBELN, POSNR, VBELN, POSNR FROM c
  UNION SELECT r.MANDT, r.VBELN, r.POSNR, e.VBELN, e.POSNN FROM r JOIN e ON e.MANDT = r.MANDT AND e.VBELV = r.doc AND e.POSNV = r.item),
t AS (SELECT r.MANDT, r.VBELN, r.POSNR, string_agg(e.VBTYP_N, '>' ORDER BY e.ERDAT NULLS LAST, e.VBTYP_N) AS kinds, max(e.ERDAT) AS last
      FROM r JOIN e ON e.MANDT = r.MANDT AND e.VBELV = r.doc AND e.POSNV = r.item GROUP BY ALL)
SELECT c.MANDT, concat_ws('>', 'C', t.kinds) AS variant, count(*) AS items, avg(t.last - c.day) AS mean_days
FROM c LEFT JOIN t ON c.MANDT = t.MANDT AND c.VBELN = t.VBELN AND c.POSNR = t.POSNR GROUP BY ALL
"""


def document_chain_closure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_chain_closure(ErpTables(spark, data_dir).vbfa)


def business_transaction_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_transaction_groups(ErpTables(spark, data_dir).vbfa)


def order_process_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ErpTables(spark, data_dir)
    return order_process_variants(t.vbak, t.vbap, t.vbfa)
