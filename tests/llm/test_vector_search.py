"""Top products against all products."""

from __future__ import annotations

import numpy as np

from leadspark.llm import vector_search as vs


def test_all_products_agree(spark, monkeypatch):
    monkeypatch.setattr(vs, "SHARD", 300)
    monkeypatch.setattr(vs, "BLOCK", 30)
    monkeypatch.setattr(vs, "LEAF", 16)
    rng = np.random.default_rng(8)
    x = (rng.normal(0, 0.2, (1200, 8)) + rng.choice([-0.5, 0, 0.5], (1200, 1))).astype(np.float32)
    x[100:500] = x[100]  # a common vector: many ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(2000, None, 1), (2001, [], 1), (2002, [1.0] * 7 + [None], 1), (2003, [float("nan")] * 8, 1), (2004, [float("inf")] * 8, 1), (2005, [1.0], 1), (None, [1.0] * 8, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    whole = np.floor(64 * x.astype(float)).astype(int)
    want = set()
    for q in range(0, 1200, 20):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:20]
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vs.top_products(df, k=20, every=20).collect()} == want


def test_lengths_apart_and_large_components(spark, monkeypatch):
    monkeypatch.setattr(vs, "SHARD", 2)
    big = 2.0**21
    rows = [(i, [float(i), 1.0]) for i in range(5)] + [(20, [big, 1.0, 0.0]), (21, [big, 0.0, 1.0]), (22, [big, 1.0, 0.0]), (23, [-big, 0.0, 0.0])]
    got = {tuple(r) for r in vs.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=3, every=20).collect()}
    top = (64 * 2**21) ** 2
    assert got == {(0, 1, 1, 4096), (0, 2, 2, 4096), (0, 3, 3, 4096), (20, 1, 22, top + 4096), (20, 2, 21, top), (20, 3, 23, -top)}


def test_fewer_than_k_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(0, [1.0, 0.0]), (20, [0.5, 0.0]), (3, [-1.0, 9.0])]
    got = {tuple(r) for r in vs.top_products(spark.createDataFrame(rows, schema), k=20, every=20).collect()}
    assert got == {(0, 1, 20, 2048), (0, 2, 3, -4096), (20, 1, 0, 2048), (20, 2, 3, -2048)}
    assert vs.top_products(spark.createDataFrame([], schema), k=20, every=20).collect() == []


def test_repeated_ids_are_vectors_of_their_own(spark):
    rows = [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (20, [2.0]), (29, [0.25, 0.0]), (30, [0.5, 0.0]), (31, [1.0])]
    got = sorted(tuple(r) for r in vs.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=2, every=20).collect())
    assert got == [(20, 1, 20, 4096), (20, 1, 20, 4096), (20, 1, 31, 8192), (20, 2, 30, 2048), (20, 2, 30, 2048)]
