"""Chunked encoding against the model on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from leadspark.llm import sentencepiece_codec as sp


@pytest.fixture(scope="module")
def model(tokenizer_dir) -> bytes:
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def texts():
    rng = random.Random(6)
    words = ["the", "internationalization", "  ", "été", "漢字仮名", "🙂", "x\n", "\t", "don't", "▁", "a" * 30, "0123456789"]
    rows = [rng.choice([" ", "", "  "]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120)]
    return [*rows, "unbrokenrunofletters" * 20, "漢字仮名交じり文" * 30, " " * 300, "aaaa" * 80, "\n" * 99, " lead", "trail ", *("ab" * (n // 2) + " " for n in (40, 64, 200))]


def test_chunks_join_to_the_whole(model):
    coder = sp.codec(model)
    for text in texts():
        for size in (40, 64):
            parts = sp.chunks(text, size, coder)
            spans = [(sp.pairs(p["left"]), sp.pairs(p["right"])) for p in parts]
            taken = sp.path([sp.transfer(p["text"], a, b, k == 0, coder) for k, (p, (a, b)) in enumerate(zip(parts, spans))])
            ids = []
            for k, (p, (a, b), i, j) in enumerate(zip(parts, spans, [0, *taken], taken)):
                ids += sp.between(p["text"], a[i], b[j], k == 0, coder)
            assert ids == coder.encode(text), (size, text)


def test_max_plus_product_is_associative():
    rng = np.random.default_rng(2)
    a, b, c = (np.where(rng.random((4, 4)) < 0.4, -np.inf, rng.integers(-9, 9, (4, 4))) for _ in range(3))
    assert (sp.product(sp.product(a, b), c) == sp.product(a, sp.product(b, c))).all()


def test_documents(spark, model):
    rows = [(i, t, 1) for i, t in enumerate([*texts(), None, "", "same " * 50, "same " * 50])]
    docs = spark.createDataFrame([*rows, (0, "same " * 50, 1)], "doc_id long, text string, ids int")
    got = sp.encode_documents(docs, model, size=200).select("*", sp.decoded("ids", model).alias("back")).collect()
    coder = sp.codec(model)
    want = [(i, coder.encode(t or ""), "▁" not in (t or ""), (t or "").replace("▁", " ")) for i, t, _ in [*rows, (0, "same " * 50, 1)]]
    assert sorted((r.doc_id, r.ids, r.exact, r.back) for r in got) == sorted(want)


def test_empty_table(spark, model):
    assert sp.encode_documents(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []
