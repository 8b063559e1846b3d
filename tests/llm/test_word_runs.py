"""Runs against a search of every period, and folded texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from leadspark.llm import word_runs as wr


def plain(words: list, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch of every period, shortest periods first; a stretch found before has a shorter one."""
    found = {}
    for p in range(1, len(words)):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= 2 * p:
                    found.setdefault((start, i), p)
                start = i - p + 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= max(min_length, min_periods * p))


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for case in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):  # plant loops
            loop = [rng.randrange(4) for _ in range(rng.randrange(1, 14))]
            words += (loop * 9)[: rng.randrange(8, 100)]
        for limits in ((24, 3), (4, 2), (7, 2), (1, 4)):
            got = [tuple(r) for r in wr.find_runs(np.array(words, np.int64), *limits).tolist()]
            assert sorted(got) == plain(words, *limits), (case, limits, words)


def test_one_repeated_word_in_a_long_text():
    assert wr.find_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_reports_on_texts(spark, monkeypatch):
    monkeypatch.setattr(wr, "BATCH_WORDS", 100)
    loop = "one two three\t" * 10
    rows = [(1, "a b " + loop + "end", 7), (2, None, 7), (3, "", 7), (4, " \n", 7), (5, "über " * 24 + "x " + loop, 7), (6, "plain\ntext", 7), (6, "plain\ntext", 7), (None, loop, 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int").coalesce(1)
    got = [tuple(r) for r in df.select("doc_id", wr.run_report("text").alias("r")).select("doc_id", "r.*").collect()]
    none = (0, None, None, None, None, sha(""))
    assert got == [
        (1, 1, 2, 30, 3, 10_000, sha("2,30,3\n"), sha("a b one two three end")),
        (2, *none, sha("")), (3, *none, sha("")), (4, *none, sha("")),
        (5, 2, 0, 24, 1, 24_000, sha("0,24,1\n25,30,3\n"), sha("über x one two three")),
        (6, *none, sha("plain text")), (6, *none, sha("plain text")), (None, 1, 0, 30, 3, 10_000, sha("0,30,3\n"), sha("one two three")),
    ]
    folded = [r["text"] for r in wr.collapse_runs(df).collect()]
    assert folded == ["a b one two three end", None, "", " \n", "über x one two three", "plain\ntext", "plain\ntext", "one two three"]
    assert df.where("false").select(wr.run_report("text")).collect() == []
