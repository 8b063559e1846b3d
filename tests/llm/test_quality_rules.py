"""Text statistics against plain Python; rules on made-up junk."""

from __future__ import annotations

import random
import re

import numpy as np

from leadspark.llm.quality_rules import Condition, fit_rules, good_documents, judge, learn_rules


def slow(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen: dict = {}
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


TEXTS = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a", "x y x y x y z", "é ü |  #\n\n\na b\na b\n a b\na b", "line\r\nline\r\n", "𝒳 < > $ 𝒳",
         "w " * 60, " ".join(f"w{i % 997}" for i in range(60_000)), " ".join(map(str, range(200)))]


def test_statistics(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    for r in judge(docs, []).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow(TEXTS[r.doc_id]), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) == (not r.kept)
    kept = good_documents(docs, [])
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [14]


def test_learned_rules_reject_junk_and_keep_clean_text(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 9)))
    rows, labels = [], []
    for i in range(600):  # made-up junk: a symbol after each word, or shouting
        words = [word() for _ in range(rng.randint(60, 200))]
        kind = i % 6
        words = [w + "#" for w in words] if kind == 0 else [w.upper() for w in words] if kind == 1 else words
        rows.append((i, " ".join(words)))
        labels.append((i, int(kind > 1)) if i < 400 else (i, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rules = fit_rules(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert 1 <= len(rules) <= 4
    got = {r.doc_id: r.kept for r in judge(docs, rules).collect()}
    assert got == {i: i % 6 > 1 for i in range(600)}


def test_rules_need_both_kinds(spark):
    docs = spark.createDataFrame([(1, "w")], "doc_id long, text string")
    assert fit_rules(docs, spark.createDataFrame([], "doc_id long, quality int")) == []
    x = np.append(np.arange(15.0), np.arange(100.0, 115.0))
    assert learn_rules({"capitals": x}, np.zeros(30, bool)) == []
    assert learn_rules({"capitals": x}, x >= 100) == [[Condition("capitals", True, 56.5)]]
