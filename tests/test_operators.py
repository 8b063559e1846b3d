"""Operators against brute-force answers on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from leadspark.operators.asof import asof_join, asof_join_each, nearest_join
from leadspark.operators.matching import Tier, tiered_match, unique_key_map
from leadspark.operators.ranking import earliest_by_key, latest_by_key

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def ts(minutes: float):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def _random_sides(seed: int):
    rnd = random.Random(seed)
    left, right = [], []
    for i in range(60):
        key = rnd.choice(["a", "b", "c", None])
        t = rnd.choice([None] + [rnd.randint(-600, 600) for _ in range(8)])
        left.append((f"L{i:03d}", key, ts(t)))
    for j in range(150):
        key = rnd.choice(["a", "a", "a", "b", "d", None])
        t = rnd.choice([None] + [rnd.randint(-600, 600) for _ in range(20)])
        right.append((f"R{j:03d}", key, ts(t)))
    # exact ties on time between a left and several right rows
    left.append(("L900", "a", ts(0)))
    right += [("R900", "a", ts(0)), ("R899", "a", ts(0))]
    return left, right


def _brute_asof(left, right, forward: bool):
    out = {}
    for lid, key, lt in left:
        best = None
        if key is not None and lt is not None:
            for rid, rkey, rt in right:
                if rkey != key or rt is None:
                    continue
                if forward and rt >= lt:
                    cand = (rt, rid)
                    best = cand if best is None or cand < best else best
                if not forward and rt <= lt:
                    cand = (rt, rid)
                    best = cand if best is None or cand > best else best
        out[lid] = None if best is None else best[1]
    return out


def test_asof_forward_and_backward_match_brute_force(spark):
    for seed in (1, 2, 3):
        left, right = _random_sides(seed)
        ldf = spark.createDataFrame(left, "lid string, k string, lt timestamp")
        rdf = spark.createDataFrame(right, "rid string, k string, rt timestamp")
        for forward in (True, False):
            got = asof_join(
                ldf, rdf, ["k"], "lt", "rt", ["rid"], "forward" if forward else "backward",
                tie=[F.col("rid")], bucket_seconds=3600,
            ).collect()
            assert len(got) == len(left)
            expected = _brute_asof(left, right, forward)
            assert {r["lid"]: r["m_rid"] for r in got} == expected


def test_asof_with_small_buckets_crosses_many_buckets(spark):
    left, right = _random_sides(7)
    ldf = spark.createDataFrame(left, "lid string, k string, lt timestamp")
    rdf = spark.createDataFrame(right, "rid string, k string, rt timestamp")
    got = asof_join(ldf, rdf, ["k"], "lt", "rt", ["rid"], "forward", tie=[F.col("rid")], bucket_seconds=60).collect()
    assert {r["lid"]: r["m_rid"] for r in got} == _brute_asof(left, right, True)


def test_several_asof_joins_in_one_pass_match_brute_force(spark):
    left, right = _random_sides(5)
    ldf = spark.createDataFrame(left, "lid string, k string, lt timestamp")
    rdf = spark.createDataFrame(right, "rid string, k string, rt timestamp")
    tests = {"all_": lambda rid: True, "even_": lambda rid: int(rid[1:]) % 2 == 0, "none_": lambda rid: False}
    number = F.substring("rid", 2, 9).cast("int")
    conditions = {"all_": F.lit(True), "even_": number % 2 == 0, "none_": number < 0}
    for forward in (True, False):
        got = asof_join_each(ldf, rdf, ["k"], "lt", "rt", {p: (c, ["rid"]) for p, c in conditions.items()},
                             "forward" if forward else "backward", [F.col("rid")]).collect()
        for prefix, holds in tests.items():
            assert {r["lid"]: r[f"{prefix}rid"] for r in got} == _brute_asof(left, [r for r in right if holds(r[0])], forward)


def _brute_nearest(left, right, tolerance):
    out = {}
    for lid, key, lt in left:
        best = None
        if key is not None and lt is not None:
            for rid, rkey, rt in right:
                if rkey != key or rt is None:
                    continue
                gap = int(abs((rt - lt).total_seconds()) // 60)
                if gap > tolerance:
                    continue
                # smallest gap, then the later row, then the larger id at one timestamp
                cand = (-gap, rt, rid)
                best = cand if best is None or cand > best else best
        out[lid] = None if best is None else best[2]
    return out


def test_nearest_join_prefers_smallest_whole_gap_then_later(spark):
    for seed in (11, 12):
        left, right = _random_sides(seed)
        # rows whose whole-minute gaps tie on both sides of the left row
        left.append(("L950", "b", ts(100)))
        right += [("R950", "b", dt.datetime(2025, 3, 1, 13, 38, 30)), ("R951", "b", dt.datetime(2025, 3, 1, 13, 42, 50))]
        ldf = spark.createDataFrame(left, "lid string, k string, lt timestamp")
        rdf = spark.createDataFrame(right, "rid string, k string, rt timestamp")
        got = nearest_join(ldf, rdf, ["k"], "lt", "rt", ["rid"], unit="MINUTE", tolerance=240).collect()
        assert len(got) == len(left)
        assert {r["lid"]: r["n_rid"] for r in got} == _brute_nearest(left, right, 240)


def test_latest_by_key_nulls_lowest_and_repeats_collapse(spark):
    rows = [
        ("k1", None, 1, "p1"),
        ("k1", 5, None, "p0"),
        ("k1", 5, None, "p0"),
        ("k1", 5, 1, "p2"),
        ("k2", None, None, "z"),
        ("k2", None, None, "a"),
    ]
    df = spark.createDataFrame(rows, "k string, u int, e int, p string")
    got = {r["k"]: (r["u"], r["e"], r["p"]) for r in latest_by_key(df, ["k"], ["u", "e", "p"]).collect()}
    assert got == {"k1": (5, 1, "p2"), "k2": (None, None, "z")}
    early = {r["k"]: r["p"] for r in earliest_by_key(df, ["k"], ["u", "p"]).collect()}
    assert early == {"k1": "p0", "k2": "a"}


def test_tiered_match_first_tier_wins_and_counts_candidates(spark):
    records = spark.createDataFrame(
        [("r1", "x@a.com", "111"), ("r2", None, "222"), ("r3", "shared@a.com", None), ("r4", None, None)],
        "rid string, email string, phone string",
    )
    contacts = spark.createDataFrame(
        [("c1", "x@a.com", "999"), ("c2", "other@a.com", "222"), ("c3", "shared@a.com", None), ("c4", "shared@a.com", "111")],
        "cid string, email string, phone string",
    )
    cands_email = contacts.select(F.col("email").alias("key"), "cid", F.struct("cid").alias("pref"))
    cands_phone = contacts.select(F.col("phone").alias("key"), "cid", F.struct("cid").alias("pref"))
    got = tiered_match(
        records, ["rid"], [Tier("email", 1.0, F.col("email"), cands_email), Tier("phone", 0.9, F.col("phone"), cands_phone)], ["cid"]
    ).collect()
    by = {r["rid"]: (r["cid"], r["match_method"], r["candidate_count"]) for r in got}
    assert by == {
        "r1": ("c1", "email", 1),
        "r2": ("c2", "phone", 1),
        "r3": ("c3", "email", 2),
        "r4": (None, None, 0),
    }


def test_unique_key_map_keeps_single_valued_keys(spark):
    df = spark.createDataFrame([("p1", "u1"), ("p1", "u1"), ("p2", "u1"), ("p2", "u2"), ("p3", None)], "k string, v string")
    assert {r["key"]: r["value"] for r in unique_key_map(df, "k", "v").collect()} == {"p1": "u1"}
