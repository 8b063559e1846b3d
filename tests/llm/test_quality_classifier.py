"""The classifier on made-up junk whose labels it has not seen."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadspark.llm.quality_classifier import WIDTH, describe, estimate_prior, fit, fit_classifier, held_out, quality


@pytest.mark.parametrize("judged", [(0, 1), (1,)])
def test_held_out_documents_are_told_apart(spark, judged):
    """With labels of good and bad texts, and with labels of good ones only."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
    rows = []
    for i in range(900):  # made-up junk: shouting, symbols, or one word again and again
        words = [word() for _ in range(rng.randint(5, 150))]
        junk = [[w.upper() + "!" for w in words], [w + "%%" for w in words], [words[0]] * 60][i % 3]
        rows.append((i, " ".join(junk if i % 5 == 0 else words)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(900) if int(i % 5 > 0) in judged] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = fit_classifier(docs, labels)
    got = docs.select("doc_id", held_out().alias("held"), quality("text", model).alias("score")).collect()
    assert len(got) == 902 and all(0 <= r.score <= 1 for r in got)
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    tested = [(r.score >= 0.5) == (r.doc_id % 5 > 0) for r in got if r.held and r.doc_id < 900]
    assert sum(tested) >= 0.97 * len(tested)


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = fit_classifier(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality("text", model)).first()[0] == 0.5
    assert docs.where(F.lit(False)).select(quality("text", model)).collect() == []


def test_risk_never_rewards_calling_good_texts_bad():
    rng = np.random.default_rng(1)
    good = rng.normal(1, 0.3, (300, WIDTH))
    model = fit(good, np.concatenate([good[:200], rng.normal(-1, 0.3, (100, WIDTH))]), prior=2 / 3)
    assert (model.score(good) > 0.5).mean() > 0.95
    assert (model.score(rng.normal(-1, 0.3, (100, WIDTH))) < 0.5).mean() > 0.95
    assert not describe(None).any() and np.isfinite(describe("a")).all()


def test_prior_from_scores():
    rng = np.random.default_rng(2)
    for share in (0.2, 0.5, 0.9):
        good, mixed = rng.beta(6, 2, 4000), np.concatenate([rng.beta(6, 2, int(4000 * share)), rng.beta(2, 6, int(4000 * (1 - share)))])
        assert abs(estimate_prior(good, mixed) - share) < 0.08
    assert estimate_prior(np.empty(0), mixed) == 0.5
