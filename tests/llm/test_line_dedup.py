"""Dropped lines against a plain count over all documents."""

from __future__ import annotations

import random

from leadspark.llm import line_dedup
from leadspark.llm.line_dedup import LineRuns, drop_common_lines

SPACE = " \t\n\v\f\r"


def slow(docs: dict[int, str | None]) -> dict[int, tuple[str, int, int]]:
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders: dict = {}
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = "\n".join(left), len(lines), len(lines) - len(left)
    return out


def test_common_lines_go(spark):
    rng = random.Random(2)
    shared = [f"Shared line {k} of many documents É" for k in range(40)] + ["x" * 19, "é" * 20, "é" * 19]
    docs = {}
    for i in range(400):
        lines = rng.choices(shared, k=rng.randint(0, 6)) + [f"line of document {i // 2} alone, {rng.random()}"]
        rng.shuffle(lines)
        docs[i * 3] = "\n".join(rng.choice(["{}", "  {}\r", "{}\t"]).format(x.upper().replace("É", "É") if rng.random() < 0.2 else x) for x in lines)
    docs |= {-5: None, -4: "", 5000: "\n\n", 5001: "\n".join([shared[0]] * 3), 5002: "Long line without an end. " * 30_000}
    df = spark.createDataFrame([(i, t, "a") for i, t in docs.items()], "doc_id long, text string, n_lines string")
    out = drop_common_lines(df)
    assert out.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out.collect()} == slow(docs)


def test_runs_are_merged_level_by_level(spark):
    runs = LineRuns(min_docs=2)
    for batch in range(9):
        runs.add(spark.createDataFrame([(b"every", -batch), (b"%d" % (batch // 2), -batch)], "key binary, doc_id long"))
        assert all(len(level) < line_dedup.FAN_IN for level in runs.levels)
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert {(bytes(r.key), r.top) for r in runs.common().collect()} == {(b"every", 0), (b"0", 0), (b"1", -2), (b"2", -4), (b"3", -6)}


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert drop_common_lines(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "the same line in all of these"), (1, "the same line in all of these"), (1, "the same line in all of these")]
    assert [r.n_dropped for r in drop_common_lines(spark.createDataFrame(rows, schema)).collect()] == [0, 0, 0]
