"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from leadspark.llm import simhash
from leadspark.operators.components import components


def slow_fingerprint(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [b" ".join(words)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    group[a], changed = group[b], True
    return group


def texts():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    base = [rng.choices(words, k=rng.choice([6, 60, 600])) for _ in range(30)]
    rows = [" ".join(b) for b in base]
    for b in base:  # copies with one word changed, and an exact one in capitals
        for _ in range(3):
            c = list(b)
            c[rng.randrange(len(c))] = "new"
            rows.append("  \n".join(c))
        rows.append(" ".join(b).upper().replace("É", "é"))
    return [*rows, None, "", " \t\n", "one two", "ONE  two", "a b c d", "x y z", "long " * 70_000]


def test_groups_match_all_pairs(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: slow_fingerprint(t, 4) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == reach(prints, 4)
    assert len({r.component_id for r in got.values()}) < len(rows) - 40


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_bit_sliced_links_of_large_cells():
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 2**63, 12, dtype=np.uint64)
    prints = np.repeat(centre, 40)
    for _ in range(3):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64))
    cells = np.sort(rng.integers(0, 4, len(prints)))
    for radius in (1, 3, 4, 7):
        a, b = simhash.spanning_links(cells, prints, radius)
        parent = {i: i for i in range(len(prints))}
        for x, y in zip(a.tolist(), b.tolist()):
            parent[x] = parent[y]
        want = {}
        for cell in range(4):
            want |= reach({i: int(prints[i]) for i in np.flatnonzero(cells == cell).tolist()}, radius)
        same = lambda g: {frozenset(k for k in g if g[k] == v) for v in set(g.values())}
        assert same(parent) == same(want)


def test_a_crowded_bucket_is_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)
    rows = [(i, i * 3 - (1 << 63)) for i in range(90)]
    df = spark.createDataFrame(rows, "vertex long, print long")
    groups = {r.vertex: r.component for r in components(simhash.fingerprint_links(df, 2)).collect()}
    want = reach({i: p & (2**64 - 1) for i, p in rows}, 2)
    assert {i: groups.get(i, i) for i, _ in rows} == want


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (5000, 5000), (None, 3)]
    got = {r.vertex: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}
