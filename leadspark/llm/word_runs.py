"""Periodic runs of words, as loops of generated text leave them, found and folded to their first period.

A run is a stretch that repeats with some period and can't be extended. Texts are searched by suffix arrays. Two
suffixes that part after exactly p words and begin p words apart are the last full square of a run of period p
(a branching tandem repeat). Each step of the LCP intervals joins two sides; the suffixes of the smaller side look up
by rank whether their neighbour p words on or back lies on the other side. That is O(n log n) look-ups and needs no
tree. Squares are then rotated to the left as far as they go, and equal stretches merge into one run of least period.

Texts are searched many at a time. Words of different texts count as different, so no match leaves its text.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_WORDS = 200_000  # words that are searched together; a longer text is searched alone
FOUND = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def suffix_ranks(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``words``, and ranks by the first 1, 2, 4, ... words of each suffix, until all differ.

    Two equal ranks of a level mean equal stretches of that length. Each level sorts only what is still tied.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    tied = words[order]
    first = np.flatnonzero(np.concatenate([[True], tied[1:] != tied[:-1]]))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, np.diff(np.append(first, n)))
    levels, step = [rank], 1
    while True:
        size = np.bincount(rank, minlength=n)
        at = np.flatnonzero(size[rank[order]] > 1)  # places in the suffix array that are still tied
        if not len(at):
            return order, levels
        suffixes = order[at]
        following = np.where(suffixes + step < n, rank[np.minimum(suffixes + step, n - 1)], -1)
        key = rank[suffixes] * (n + 1) + following + 1
        by = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by], key[by]
        order[at] = suffixes
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank = rank.copy()
        rank[suffixes] = at[np.flatnonzero(new)][np.cumsum(new) - 1]
        levels.append(rank)
        step *= 2


def common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """Number of equal words from places ``a`` and ``b`` on, or with ``back`` before them."""
    n, out = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = (a - out - (1 << k), b - out - (1 << k)) if back else (a + out, b + out)
        inside = np.minimum(x, y) >= 0 if back else np.maximum(x, y) < n
        same = inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])
        out += same * (1 << k)
    return out


def joined_ranges(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of an LCP array, the first and last suffix that its step joins: all between lower values."""
    first, last, open_ = np.zeros(len(lcp), np.int64), np.full(len(lcp), len(lcp)), []
    left, right, values = first.tolist(), last.tolist(), lcp.tolist()
    for k, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            right[open_.pop()] = k
        left[k] = open_[-1] + 1 if open_ else 0
        open_.append(k)
    return np.array(left), np.array(right)


def squares(order: np.ndarray, levels: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and half length of every branching tandem repeat whose halves have ``least`` words or more."""
    depth = common(levels, order[:-1], order[1:])
    deep = depth >= least
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    begins, halves = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], deep.view(np.int8), [0]])))
    if not len(edge):
        return begins[0], halves[0]
    # Stretches of deep values are searched as one: a value of 0 between them keeps them apart.
    at = np.concatenate([np.append(np.arange(a, b), b) for a, b in edge.reshape(-1, 2)])
    values = np.where(np.isin(at, edge[1::2]), 0, depth[np.minimum(at, len(depth) - 1)])
    low, high = joined_ranges(values)
    steps = np.flatnonzero(values)
    low, high, middle, p = at[low[steps]], at[np.minimum(high[steps], len(at) - 1)], at[steps], values[steps]
    # Suffixes low..middle are on the one side of a step, middle + 1..high on the other.
    smaller_left = middle - low + 1 <= high - middle
    begin = np.where(smaller_left, low, middle + 1)
    size = np.where(smaller_left, middle - low + 1, high - middle)
    other_low, other_high = np.where(smaller_left, middle + 1, low), np.where(smaller_left, high, middle)
    total = np.cumsum(size)
    for a in range(0, int(total[-1]), 1 << 22):  # in slices, for memory
        z = np.arange(a, min(a + (1 << 22), int(total[-1])))
        step = np.searchsorted(total, z, side="right")
        suffix = order[begin[step] + z - (total[step] - size[step])]
        for partner, head in ((suffix + p[step], suffix), (suffix - p[step], suffix - p[step])):
            inside = (partner >= 0) & (partner < len(order))
            there = place[np.where(inside, partner, 0)]
            hit = inside & (there >= other_low[step]) & (there <= other_high[step])
            begins.append(head[hit])
            halves.append(p[step][hit])
    return np.concatenate(begins), np.concatenate(halves)


def find_runs(words: np.ndarray, min_length: int = 24, min_periods: int = 3) -> np.ndarray:
    """Rows of (start, length, period) by start, then period, for runs of ``min_length`` words and ``min_periods`` periods or more.

    ``period`` is the least one. ``min_periods`` is 2 at least. Any such run also repeats with a multiple of its period
    that is over a quarter of ``min_length`` and fits twice, so shorter halves needn't be looked at.
    """
    none = np.empty((0, 3), np.int64)
    if len(words) < max(min_length, 2):
        return none
    order, levels = suffix_ranks(words)
    least = min_length // 4 + 1
    begin, half = squares(order, levels, least)
    start = begin - common(levels, begin, begin + half, back=True)
    runs = np.unique(np.column_stack([start, begin + 2 * half, half]), axis=0)
    if not len(runs):
        return none
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])]  # the least half of each stretch
    start, end, period = runs.T
    for shorter in range(least - 1, 0, -1):
        whole = period % shorter == 0
        holds = common(levels, start, np.minimum(start + shorter, len(words) - 1)) >= end - start - shorter
        period = np.where(whole & holds, shorter, period)
    length = end - start
    keep = (length >= min_length) & (length >= min_periods * period)
    runs = np.column_stack([start, length, period])[keep]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Whether each of ``n`` words stays: all but those behind the first period of a run."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def search_texts(texts: Iterable[bytes | None], **limits: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words and runs of each text; null has no words."""

    def search(words: list[list[bytes]]) -> Iterator[tuple[list[bytes], np.ndarray]]:
        codes, next_code = [np.empty(0, np.int64)], count()
        for own in words:
            code = defaultdict(next_code.__next__)
            codes.append(np.fromiter(map(code.__getitem__, own), np.int64, len(own)))
        ends = np.cumsum([len(own) for own in words])
        runs = find_runs(np.concatenate(codes), **limits)
        edges = np.searchsorted(np.searchsorted(ends, runs[:, 0], side="right"), np.arange(len(words) + 1))
        return ((own, runs[a:b] - [end - len(own), 0, 0]) for own, end, a, b in zip(words, ends, edges, edges[1:]))

    held, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if size + len(words) > BATCH_WORDS:
            yield from search(held)
            held, size = [], 0
        held.append(words)
        size += len(words)
    yield from search(held)


def describe(words: list[bytes], runs: np.ndarray) -> tuple:
    """The values of ``FOUND`` for a text."""
    collapsed = hashlib.sha256()
    if len(runs):
        words = [w for w, stays in zip(words, kept_words(len(words), runs)) if stays]
    collapsed.update(b" ".join(words))
    rows = [tuple(map(int, r)) for r in runs]
    top = (None,) * 4
    if rows:
        start, length, period = rows[0]
        for s, l, p in rows[1:]:
            if l * period > length * p:  # rows come by start, then period, so ties stay with the first
                start, length, period = s, l, p
        top = (start, length, period, 1000 * length // period)
    listed = "".join(f"{s},{l},{p}\n" for s, l, p in rows)
    return (len(rows), *top, hashlib.sha256(listed.encode()).hexdigest(), collapsed.hexdigest())


def run_report(text: str | Column, min_length: int = 24, min_periods: int = 3) -> Column:
    """A struct of ``FOUND`` for each text: the number of runs, the run with most periods, and digests.

    ``runs_sha256`` covers a line ``start,length,period`` for every run, ``collapsed_sha256`` the text without the
    repeated parts, its words joined by one space. Words are numbered from 0 and end at ASCII white space. Null and
    empty texts have no words. A text is searched whole in one task, at up to 300 bytes of memory a word.
    """

    @F.pandas_udf(FOUND)
    def report(values: pd.Series) -> pd.DataFrame:
        found = [describe(*x) for x in search_texts(values, min_length=min_length, min_periods=min_periods)]
        frame = pd.DataFrame(found, columns=[field.split()[0] for field in FOUND.split(", ")])
        return frame.astype({c: "Int64" for c in frame.columns[:5]})

    return report((F.col(text) if isinstance(text, str) else text).cast("binary"))


def collapse_runs(docs: DataFrame, text: str = "text", min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """The documents with every run cut down to its first period; texts without runs stay as they are, null ones too."""

    @F.pandas_udf("binary")
    def collapse(values: pd.Series) -> pd.Series:
        found = search_texts(values, min_length=min_length, min_periods=min_periods)
        fold = lambda words, runs: b" ".join(w for w, stays in zip(words, kept_words(len(words), runs)) if stays)
        return pd.Series([fold(*x) if len(x[1]) else value for value, x in zip(values, found)], dtype=object)

    return docs.withColumn(text, collapse(F.col(text).cast("binary")).cast("string"))
