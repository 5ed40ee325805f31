"""Change-log rules against brute-force Python versions on random small logs.

The logs are generated for the tests: few keys, few stamps, nulls, unknown
and lower-case flags, ties and repeated rows.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordertrail.operators.changelog import current_state_as_replicated, latest_by_key
from ordertrail.schemas import schema_of

KEYS = ("MANDT", "VBELN", "POSNR")
T0 = datetime(2025, 1, 1)

row_strategy = st.fixed_dictionaries({
    "MANDT": st.sampled_from(["100", "200"]),
    "VBELN": st.sampled_from(["A", "B", "C", None]),
    "POSNR": st.sampled_from(["10", "20"]),
    "operation_flag": st.sampled_from(["I", "U", "D", "u", "X"]),
    "t": st.one_of(st.none(), st.integers(0, 4)),
    "KWMENG": st.one_of(st.none(), st.integers(0, 3)),
    "NETWR": st.one_of(st.none(), st.integers(0, 2)),
})


def to_frame(spark, rows):
    schema = schema_of("vbap_changes")
    names = [f.name for f in schema.fields]
    out = []
    for r in rows:
        values = dict.fromkeys(names)
        values.update(
            MANDT=r["MANDT"], VBELN=r["VBELN"], POSNR=r["POSNR"], operation_flag=r["operation_flag"],
            is_deleted=r["operation_flag"] == "D",
            recordstamp=None if r["t"] is None else T0 + timedelta(seconds=r["t"]),
            KWMENG=None if r["KWMENG"] is None else Decimal(r["KWMENG"]),
            NETWR=None if r["NETWR"] is None else Decimal(r["NETWR"]),
        )
        out.append(tuple(values[n] for n in names))
    return spark.createDataFrame(out, schema)


def key(r):
    return tuple(r[k] for k in KEYS)


def brute_replicated(rows):
    keyed = [r for r in rows if None not in key(r) and r["t"] is not None]
    last = {}
    for r in keyed:
        if r["operation_flag"] in ("I", "U"):
            last[key(r)] = max(last.get(key(r), -1), r["t"])
    deleting = {key(r) for r in keyed if r["operation_flag"] == "D" and key(r) in last and r["t"] > last[key(r)]}
    gone = [{k[i] for k in deleting} for i in range(3)]
    return Counter(
        (*key(r), r["KWMENG"], r["NETWR"]) for r in keyed
        if key(r) in last and r["t"] == last[key(r)] and all(key(r)[i] not in gone[i] for i in range(3))
    )


def brute_latest(rows):
    rank = {"U": 3, "I": 2, "D": 1}
    best = {}
    for r in rows:
        if None in key(r) or r["t"] is None or r["operation_flag"] not in rank:
            continue
        order = (r["t"], rank[r["operation_flag"]], -1 if r["KWMENG"] is None else r["KWMENG"],
                 -1 if r["NETWR"] is None else r["NETWR"])
        if key(r) not in best or order > best[key(r)][0]:
            best[key(r)] = (order, r)
    return Counter((*k, r["KWMENG"], r["NETWR"]) for k, (_, r) in best.items() if r["operation_flag"] != "D")


def spark_rows(df):
    return Counter((r.MANDT, r.VBELN, r.POSNR, None if r.KWMENG is None else int(r.KWMENG),
                    None if r.NETWR is None else int(r.NETWR)) for r in df.collect())


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row_strategy, min_size=1, max_size=14))
def test_replicated_view_matches_brute_force(spark, rows):
    assert spark_rows(current_state_as_replicated(to_frame(spark, rows))) == brute_replicated(rows)


@SETTINGS
@given(st.lists(row_strategy, min_size=1, max_size=14))
def test_latest_by_key_matches_brute_force(spark, rows):
    assert spark_rows(latest_by_key(to_frame(spark, rows))) == brute_latest(rows)


@SETTINGS
@given(st.lists(row_strategy.filter(lambda r: r["operation_flag"] in ("I", "U")), min_size=1, max_size=10,
                unique_by=lambda r: (r["MANDT"], r["VBELN"], r["POSNR"], r["t"])))
def test_both_rules_agree_without_deletes_or_ties(spark, rows):
    df = to_frame(spark, rows)
    assert spark_rows(current_state_as_replicated(df)) == spark_rows(latest_by_key(df))
