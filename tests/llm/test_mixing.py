"""The mix against iterative water-filling and its own promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadspark.llm.mixing import mix, mixed_documents


def filled(sizes: dict, weights: dict, share: float, epochs: float) -> dict:
    """Clamp and share anew until no source is above its cap."""
    target, rest, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        whole = sum(weights[s] for s in open_)
        over = {s for s in open_ if rest * weights[s] / whole >= epochs * sizes[s]}
        if not over:
            return target | {s: rest * weights[s] / whole for s in open_}
        target |= {s: epochs * sizes[s] for s in over}
        rest -= sum(target[s] for s in over)
        open_ -= over
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), ["a", "b", "B", "é", None][min(i % 9, 4)], 0.5) for i in range(2000)]
    rows += [(9000, None, "a", 0.5), (9001, "", "empty", 0.5), (9002, " \n", "empty", 0.5), (9003, "w w", "b", 0.5), (5, "w", "a", 0.5), (5, "w", "a", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size double")


def test_targets_and_taken_words(docs):
    rows = mix(docs, [5, 2, 1], 1.5, 2).collect()
    assert len(rows) == docs.count()
    sizes: dict = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = filled(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for s, size in sizes.items():
        mine = [r for r in rows if r.source == s]
        assert {r.source_size for r in mine} == {size}
        assert mine[0].target == pytest.approx(want[s])
        assert abs(sum(r.taken for r in mine) - want[s]) <= 20
        assert all(0 <= r.taken <= 2 * r["size"] for r in mine)
    assert next(r["size"] for r in rows if r.doc_id == 9003) == 1


def test_reruns_agree_and_seeds_differ(docs):
    taken = lambda d, seed: sorted((r.doc_id, r.taken) for r in mix(d, [5, 2, 1], 1.5, 2, seed).collect())
    assert taken(docs, 1) == taken(docs.repartition(7), 1) != taken(docs, 2)


def test_more_than_all_caps(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "a", "y")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.target, r.taken) for r in mix(docs, [1], 9, 3).collect()} == {(1, 6.0, 6), (2, 3.0, 3)}


def test_documents_are_repeated(docs):
    copies: dict = {}
    for r in mix(docs, [5, 2, 1], 1.5, 2).collect():
        copies[r.doc_id] = copies.get(r.doc_id, 0) + r.copies
    out = mixed_documents(docs, [5, 2, 1], 1.5, 2)
    assert out.columns == docs.columns
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == {i: n for i, n in copies.items() if n}


def test_missing_ids_do_not_overshoot_the_target(spark):
    docs = spark.range(2000).selectExpr("if(id % 2 = 0, id, null) doc_id", "concat('word ', id, repeat(' x', int(id % 30))) text", "if(id < 1500, 'a', 'b') source")
    rows = mix(docs, [5, 2], 0.8, 2).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    taken = {r["source"]: r["n"] for r in mixed_documents(docs, [5, 2], 0.8, 2).groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert all(r.taken == taken[r.source] and abs(r.taken - r.target) <= 20 for r in rows) and len(rows) == 2


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string"), [1], 1.5, 2).collect() == []
