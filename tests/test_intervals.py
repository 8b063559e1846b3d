"""Sums in windows, values at a moment, names inside texts and table differences, each against a plain count."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from leadspark.operators.compare import compare_tables, differing_parts
from leadspark.operators.containment import names_within
from leadspark.operators.intervals import sum_in_windows
from leadspark.operators.versions import point_in_time_join

T0 = datetime(2025, 3, 3, 12)
MINUTE = timedelta(minutes=1)


def some(rng: random.Random, top: int) -> datetime | None:
    return None if rng.random() < 0.05 else T0 + rng.randrange(top) * 7 * MINUTE


@pytest.mark.parametrize("seed", [1, 2])
def test_sums_in_overlapping_windows(spark, seed):
    rng = random.Random(seed)
    key = lambda: rng.choice(["busy", "busy", "busy", "a", "b", None])
    windows = [(i, key(), some(rng, 60), some(rng, 90)) for i in range(150)]
    events = [(key(), some(rng, 80), rng.choice([None, 1, 5])) for _ in range(400)]
    w = spark.createDataFrame(windows, "id int, who string, begins timestamp, ends timestamp")
    e = spark.createDataFrame(events, "who string, at timestamp, size int")
    got = {r["id"]: (r["n"], r["total"]) for r in sum_in_windows(w, e, ["who"], ["id"], "begins", "ends", "at", {"n": F.lit(1), "total": F.col("size")}).collect()}
    want = {}
    for i, who, a, b in windows:
        inside = [size or 0 for k, at, size in events if None not in (who, a, b, at) and k == who and a <= at < b]
        want[i] = (len(inside), sum(inside))
    assert got == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_versions_at_a_moment(spark, seed):
    rng = random.Random(seed)
    versions = [(rng.choice("abc"), some(rng, 40), None if rng.random() < 0.2 else some(rng, 60), i) for i in range(60)]
    versions += [("plain", T0 + i * MINUTE, T0 + (i + 1) * MINUTE, i) for i in range(5)]
    moments = [(i, rng.choice(["a", "b", "c", "plain", "none", None]), some(rng, 70)) for i in range(200)]
    v = spark.createDataFrame(versions, "who string, begins timestamp, ends timestamp, no int")
    m = spark.createDataFrame(moments, "id int, who string, at timestamp")
    got = {r["id"]: r["v_no"] for r in point_in_time_join(m, v, ["who"], "at", "begins", "ends", ["no"], ["no"]).collect()}
    covers = lambda a, b, at: None not in (a, at) and a <= at and (b is None or at < b)
    want = {i: max(((a, no) for k, a, b, no in versions if k == who and covers(a, b, at)), default=(None, None))[1] for i, who, at in moments}
    assert got == want


def test_names_within_texts(spark):
    rng = random.Random(7)
    word = lambda n: "".join(rng.choices("abc ", k=n))
    texts = [(rng.choice("xy"), word(rng.randrange(30))) for _ in range(80)] + [("x", word(2000)), ("x", None), (None, "abc")]
    names = [(rng.choice("xy"), word(rng.randrange(7))) for _ in range(120)] + [("x", None), (None, "abc")]
    got = {tuple(r) for r in names_within(spark.createDataFrame(texts, "within string, text string"), spark.createDataFrame(names, "within string, name string")).collect()}
    assert got == {(k, t, n) for k, t in texts for j, n in names if None not in (k, t, n) and k == j and n and n in t}


def test_only_differing_ranges_are_compared(spark):
    schema = "k string, n int, a double, b string"
    old = [(f"k{i}", i, float(i), None) for i in range(500)] + [(None, 1, 1.0, "x"), ("gone", 1, 1.0, "x")]
    new = [*old[:-1], ("new", 1, None, None)]
    new[3], new[4] = ("k3", 3, 3.0, "text"), ("k4", 4, None, "text")
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema).select("b", "a", "n", "k").repartition(3)
    rows = lambda df: {(r["k"], r["n"], r["change"], tuple(r["changed_columns"])) for r in df.collect()}
    assert rows(compare_tables(before, after, ["k", "n"])) == {("gone", 1, "removed", ()), ("new", 1, "added", ()), ("k3", 3, "changed", ("b",)), ("k4", 4, "changed", ("a", "b"))}
    assert {(r[0], r[2]) for r in rows(compare_tables(after, before, ["k", "n"]))} == {("gone", "added"), ("new", "removed"), ("k3", "changed"), ("k4", "changed")}
    assert differing_parts(before, after.select(*before.columns), ["k", "n"]).count() <= 4
    assert differing_parts(before, before.repartition(5), ["k", "n"]).isEmpty()
