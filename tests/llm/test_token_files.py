"""Huffman codes against the plain algorithm; token files against the tokenizer itself."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
import pytest

from leadspark.llm import huffman, token_files


def plain_cost(counts) -> int:
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_lengths_are_best():
    rng = np.random.default_rng(1)
    for n in (2, 3, 17, 700):
        counts = rng.integers(0, 50, n) ** 2 + (rng.random(n) < 0.5)
        counts[:2] = 1
        assert int((huffman.code_lengths(counts, limit=40) * counts).sum()) == plain_cost(counts)
    steep = np.array([1 << i for i in range(40)])  # a plain code would need 39 bits
    bits = huffman.code_lengths(steep)
    assert bits.max() == 16 and sum(2.0 ** -int(b) for b in bits) == 1
    assert huffman.code_lengths(np.array([0, 5])).tolist() == [0, 1]
    assert not huffman.code_lengths(np.zeros(3, int)).any()
    with pytest.raises(ValueError):
        huffman.code_lengths(np.ones(5), limit=2)


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 20_000])
def test_ids_come_back(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.001, n), 40_000) if n > 1 else np.arange(n)
    counts = np.bincount(ids, minlength=50_000)
    lengths = huffman.code_lengths(counts)
    stream, checkpoints = huffman.encode(ids, huffman.canonical_codes(lengths), lengths)
    assert len(stream) == int((lengths * counts).sum() + 7) // 8
    assert (huffman.decode(stream, n, checkpoints, huffman.decoding_table(lengths)) == ids).all()


def test_files_hold_what_the_tokenizer_says(spark, tokenizer_dir, monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        config = f.read()
    rng = random.Random(4)
    words = ["The", "ÉTÉ", "été", "it's", "ΣΑΣ", "x y", "<|endoftext|>", "́a", "42nd", "a\x1cb", "!!!", "漢字", "🙂", "don't.", "İ"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))).replace(" ", rng.choice([" ", "\n ", "\t"])) for _ in range(60)]
    texts += [None, "", " \r\n", "again and " * 40_000, "same", "same"]
    docs = spark.createDataFrame([((i * 37) % 101, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, ids string")
    monkeypatch.setattr(token_files, "BLOCK_IDS", 3000)
    tokenizer = Tokenizer.from_str(config)
    want, start = [], 0
    for i, t in sorted(((i * 37) % 101, t) for i, t in enumerate(texts)):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        want.append((i, start, ids))
        start += len(ids)
    got = sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.tokens_on_file(docs, config, 1).collect())
    assert got == want


def test_letters_are_tokenized_once_whatever_surrounds_them(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        words = token_files.WordTokenizer(f.read())

    class Counted:
        asked = []

        def tokenize(self, text):
            self.asked.append(text)
            return words.tokenizer.model.tokenize(text)

    words.model = Counted()
    for text in ("Winding winding, roads", "WINDING!! roads.", "(winding Roads, winding?"):
        assert np.frombuffer(words.encode(text), words.kind).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert Counted.asked == ["winding", "roads"]


def test_empty_table(spark, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        assert token_files.tokens_on_file(spark.createDataFrame([], "doc_id long, text string"), f.read(), 1).collect() == []


def test_vocabularies_beyond_the_short_codes():
    rng = np.random.default_rng(3)
    ids = np.concatenate([np.arange(150_000), (rng.pareto(0.7, 40_000) * 9).astype(np.int64) % 150_000, np.zeros(300_000, int)])
    rng.shuffle(ids)
    lengths = huffman.code_lengths(np.bincount(ids))
    assert huffman.LIMIT < lengths.max() <= 20 and (2.0 ** -lengths.astype(float)).sum() <= 1
    stream, checkpoints = huffman.encode(ids, huffman.canonical_codes(lengths), lengths)
    assert (huffman.decode(stream, len(ids), checkpoints, huffman.decoding_table(lengths)) == ids).all()
