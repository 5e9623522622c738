"""Generic operators against brute-force Python on random small inputs with NULLs,
repeated keys and ties (hypothesis generates the rows)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import analytics as A
from strata.operators.cleanse import dedupe

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from([1, 2, 3, None])
names = st.sampled_from(["a", "b", "B", "é", "", None])
numbers = st.sampled_from([0.5, 1.0, 2.5, None])
rows = st.lists(st.tuples(keys, names, numbers), min_size=1, max_size=40)
SCHEMA = "k int, s string, x double"


def _nulls_last(value):
    return (value is None, value if value is not None else 0)


@SETTINGS
@given(rows)
def test_dedupe_keeps_the_smallest_row_per_key(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted(dedupe(df, ["k"], ["s", "x"]).collect(), key=repr)
    best = {}
    for k, s, x in data:
        order = (_nulls_last(s), _nulls_last(x))
        if k not in best or order < best[k][0]:
            best[k] = (order, (k, s, x))
    assert [tuple(r) for r in got] == sorted((v[1] for v in best.values()), key=repr)


@SETTINGS
@given(rows)
def test_mode_prefers_count_then_smallest_value_null_last(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.k: (r.s, r.n) for r in A.most_frequent(df, "s", ["k"], "s", "n").collect()}
    groups = defaultdict(Counter)
    for k, s, _ in data:
        groups[k][s] += 1
    expected = {}
    for k, counter in groups.items():
        value, n = min(counter.items(), key=lambda kv: (-kv[1], _nulls_last(kv[0])))
        expected[k] = (value, n)
    assert got == expected


@SETTINGS
@given(rows)
def test_dense_rank_by_frequency(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.k: (r.n, r.rank) for r in A.rank_by_frequency(df, ["k"], "n", "rank").collect()}
    counts = Counter(k for k, _, _ in data)
    levels = sorted(set(counts.values()), reverse=True)
    assert got == {k: (n, levels.index(n) + 1) for k, n in counts.items()}


@SETTINGS
@given(rows)
def test_shares_divide_first_and_round_half_up(spark, data):
    from decimal import ROUND_HALF_UP, Decimal

    df = spark.createDataFrame(data, SCHEMA)
    got = {r.k: r.share for r in A.coverage(df, ["k"], "n", "share").collect()}
    counts = Counter(k for k, _, _ in data)
    total = sum(counts.values())
    expected = {
        k: float(Decimal(repr(n / total * 100)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for k, n in counts.items()
    }
    assert got == expected


@SETTINGS
@given(rows)
def test_weighted_figures_equal_row_figures(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    hist = df.groupBy("k", "x").count().withColumnRenamed("count", "w")
    q_rows = {r.k: tuple(r)[1:] for r in A.quantiles(df, "x", (0.25, 0.5, 0.75), ["a", "b", "c"], by=["k"]).collect()}
    q_hist = {
        r.k: tuple(r)[1:]
        for r in A.quantiles(hist, "x", (0.25, 0.5, 0.75), ["a", "b", "c"], by=["k"], weight="w").collect()
    }
    assert q_rows == q_hist
    s_rows = {r.k: r for r in A.stability(df, ["k"], "x", "m", "d", "n").collect()}
    s_hist = {r.k: r for r in A.stability(hist, ["k"], "x", "m", "d", "n", weight="w").collect()}
    assert s_rows.keys() == s_hist.keys()
    for k in s_rows:
        a, b = s_rows[k], s_hist[k]
        assert a.n == b.n and a.stable_result_flag == b.stable_result_flag
        for x, y in ((a.m, b.m), (a.d, b.d)):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(rows)
def test_value_lists_keep_every_value_in_order(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.k: (r.n, r.values) for r in A.value_lists(df, ["k"], "x", "n", "mean", "values").collect()}
    groups = defaultdict(list)
    for k, _, x in data:
        groups[k].append(x)
    expected = {k: (len(v), sorted(x for x in v if x is not None)) for k, v in groups.items()}
    assert got == expected
