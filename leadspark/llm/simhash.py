"""Near-duplicate documents by SimHash, compared bit-sliced.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its
word shingles. Two fingerprints link when they differ in few bits. Candidates meet in
buckets: of ``radius + 2`` bit fields at least two are equal in every link, so each
fingerprint enters one bucket for each pair of fields. Within buckets fingerprints lie
vertically, as 64 bit planes with one lane for each fingerprint; carry-save counters add up
64 distances in each machine word, and blocks of lanes are abandoned once all of their
distances exceed the radius.

Equal fingerprints are one row from the start, so exact copies cost nothing more. A bucket
of more than ``CELL`` fingerprints is dealt into groups, and each pair of groups is a cell
of its own: no task gets a bucket whole, and no link is missed. A cell yields a spanning
forest of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.operators.components import components
from leadspark.session import materialize

BITS = 64
SEED = 42  # of XXH64
CELL = 1024  # fingerprints of a group; a cell has two groups
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
SLAB = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's lower-cased (A-Z) word shingles; 0 without words."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SLAB):
        part = hashes[at : at + SLAB].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle: int) -> Column:
    """The fingerprint of a text column as a long (its 64 bits, signed)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return simhash(F.col(text))


def bucket_keys(print_column: str, radius: int) -> Column:
    """One key for each pair of bit fields: equal for two fingerprints when both fields are."""
    cuts = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    field = [F.shiftrightunsigned(F.col(print_column), a).bitwiseAND((1 << (b - a)) - 1) if b - a < BITS else F.col(print_column)
             for a, b in zip(cuts, cuts[1:])]
    return F.array(*(F.xxhash64(F.lit(i * BITS + j), field[i], field[j]) for i, j in combinations(range(radius + 2), 2)))


def planes(prints: np.ndarray) -> np.ndarray:
    """Fingerprints turned on their side: row b holds bit b of every fingerprint, 64 lanes a word (and a spare word)."""
    lanes = np.zeros((-(-len(prints) // 64) + 1) * 64, np.uint64)
    lanes[: len(prints)] = prints
    bits = np.unpackbits(lanes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save adder: sum and carry of three planes, lane by lane."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def lanes_within(sliced: np.ndarray, shift: int, alive: np.ndarray, radius: int) -> np.ndarray:
    """Lanes i, of those alive, whose fingerprint is within the radius of fingerprint i + shift."""
    words = np.packbits(alive, bitorder="little")
    words = np.pad(words, (0, -len(words) % 8)).view("<u8")
    at = np.flatnonzero(words)
    over = ~words[at]
    width = max(2, radius.bit_length())
    start = (1 << width) - 1 - radius  # so that a lane's counter overflows just when it passes the radius
    count = [np.full(len(at), FULL if start >> i & 1 else 0, np.uint64) for i in range(width)]
    skip, bit = divmod(shift, 64)
    for plane in range(0, BITS, 4):
        here = sliced[plane : plane + 4]
        moved = here[:, at + skip] >> np.uint64(bit)
        if bit:
            moved |= here[:, at + skip + 1] << np.uint64(64 - bit)
        differ = here[:, at] ^ moved
        count[0], twos = _add(count[0], differ[0], differ[1])
        count[0], more = _add(count[0], differ[2], differ[3])
        count[1], carry = _add(count[1], twos, more)
        for i in range(2, width):
            count[i], carry = count[i] ^ carry, count[i] & carry
        over |= carry
        if plane % 8 == 4:
            keep = over != FULL
            if not keep.any():
                return np.empty(0, np.int64)
            if keep.mean() < 0.75:
                at, over, count = at[keep], over[keep], [c[keep] for c in count]
    near = np.unpackbits((~over).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    word, lane = np.nonzero(near)
    return at[word] * 64 + lane


def spanning_links(cells: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect, within each run of equal ``cells``, what links within the radius connect."""
    n = len(prints)
    root = np.arange(n)
    ends = np.flatnonzero(np.append(cells[1:] != cells[:-1], True)) if n else np.empty(0, np.int64)
    last = np.repeat(ends, np.diff(ends, prepend=-1))
    sliced = planes(prints)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for shift in range(1, int((last - np.arange(n)).max(initial=0)) + 1):
        left = lanes_within(sliced, shift, np.arange(n) + shift <= last, radius)
        apart = left[root[left] != root[left + shift]]
        for i in apart.tolist():
            a, b = find(i), find(i + shift)
            root[max(a, b)] = min(a, b)
        while len(apart) and (root[root] != root).any():
            root = root[root]
    member = np.flatnonzero(root != np.arange(n))
    return member, root[member]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` between vertices of ``prints(vertex, print)`` whose fingerprints link, or a path of such links connects."""
    keyed = prints.select("vertex", "print", F.explode(bucket_keys("print", radius)).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    groups = F.ceil(F.col("count") / CELL).cast("int")
    met = keyed.join(shared, "key").withColumn("groups", groups).withColumn("own", F.pmod(F.xxhash64("vertex"), "groups").cast("int"))
    cells = met.select("vertex", "print", "key", "own", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("other"))
    cells = cells.select("vertex", "print", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last cell of a batch may go on in the next
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch])
            whole = (batch["cell"] != batch["cell"].iloc[-1]).to_numpy() if len(batch) else np.empty(0, bool)
            rest = batch[~whole]
            yield links(batch[whole])
        if rest is not None:
            yield links(rest)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(rows["cell"].to_numpy(), rows["print"].to_numpy().view(np.uint64), radius)
        vertex = rows["vertex"].to_numpy()
        return pd.DataFrame({"a": vertex[a], "b": vertex[b]})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4, extra: Sequence[Column] = ()) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id that a path of links reaches, the document's own included. Texts
    without words (null and empty ones too) have fingerprint zero and link like any other. A repeated id
    keeps all of its rows, each in the group of its own text; rows with a null id are left out, as they
    can't be named. Of other columns only those of ``extra`` are added.
    """
    prints = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc_id"), fingerprint_column(text, shingle).alias("print"), *extra)
    prints = materialize(prints)
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("vertex")))
    groups = components(fingerprint_links(distinct, radius))
    labelled = distinct.join(groups, "vertex", "left").select("print", F.coalesce("component", "vertex").alias("component_id"))
    added = [c for c in prints.columns if c not in ("doc_id", "print")]
    return prints.join(labelled, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", *added)
