"""Recall against all inner products, and codes within a radius against all codes."""

from __future__ import annotations

import numpy as np

from leadspark.llm import hash_search as hs

SCHEMA = "vec_id long, embedding array<float>, rank int"


def test_no_code_within_the_radius_is_missed():
    rng = np.random.default_rng(2)
    codes = rng.integers(-(2**63), 2**63, 3000)
    codes[1000:2000] = codes[:1000] ^ (1 << rng.integers(0, 64, 1000)) ^ (1 << rng.integers(0, 64, 1000))
    x = rng.normal(size=(3000, 5))
    keys, ask = np.arange(3000), np.arange(0, 3000, 7)
    for radius in (0, 2, 5, 24, 64):
        got = []
        for part in range(hs.PARTS):
            q, v, score = hs.search_cell(part, radius, 3000, keys, keys, codes, x, ask, codes[ask], x[ask])
            got += zip(ask[q], v)
        want = {(int(q), int(v)) for q in ask for v in np.flatnonzero(hs.bits(codes ^ codes[q]) <= radius) if v != q}
        assert len(got) == len(set(got)) and {(int(q), int(v)) for q, v in got} == want


def test_recall_on_clusters_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(hs, "CELL", 200)
    monkeypatch.setattr(hs, "ASKING", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    x = (centres[rng.integers(0, 60, 3000)] + 0.5 * rng.normal(size=(3000, 24))) * rng.uniform(0.5, 1.5, (3000, 1))
    x[500:1500] = x[500]  # a third of all rows are copies
    x = x.astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    got: dict[int, list] = {}
    for r in hs.nearest_by_codes(df, k=20, every=20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 3000, 20))
    hits, whole = 0, x.astype(float)
    for q, found in got.items():
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.round(9)) if i != q)[:20]
        assert len(found) == 20 and all(abs(s - scores[i]) < 1e-9 for i, s in found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        hits += len({i for _, i in best} & {i for i, _ in found})
    assert hits >= 0.9 * 20 * len(got)


def test_odd_vectors_and_small_tables(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.5, 0.0]), (3, [-1.0, 9.0]), (3, [-1.0, 9.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [None, 1.0]), (8, [float("nan"), 1.0]),
            (9, [float("inf"), 1.0]), (None, [1.0, 1.0]), (40, [2.0]), (41, [-3.0]), (60, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in hs.nearest_by_codes(df, k=20, every=20).collect())
    assert got == [(0, 1, 20, 0.5), (0, 2, 3, -1.0), (0, 3, 3, -1.0), (20, 1, 0, 0.5), (20, 2, 3, -0.5), (20, 3, 3, -0.5), (40, 1, 41, -6.0)]
    assert hs.nearest_by_codes(df.where("vec_id is null"), k=20, every=20).collect() == []


def test_repeated_ids_are_vectors_of_their_own(spark):
    df = spark.createDataFrame([(20, [1.0, 0.0], 1), (20, [1.0, 0.0], 1), (1, [0.5, 0.0], 1)], SCHEMA)
    got = sorted(tuple(r) for r in hs.nearest_by_codes(df, k=2, every=20).collect())
    assert got == [(20, 1, 20, 1.0), (20, 1, 20, 1.0), (20, 2, 1, 0.5), (20, 2, 1, 0.5)]
