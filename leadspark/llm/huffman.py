"""Canonical, length-limited Huffman coding of token ids, in numpy.

Code lengths come from the package-merge algorithm, which is optimal under a length limit. Codes are canonical:
lengths alone restore them. One table lookup decodes one id of ``LIMIT`` bits or less, and a block decodes at all of its
checkpoints at once. Vocabularies too large for such codes get longer ones, which a second table decodes.
"""

from __future__ import annotations

import numpy as np

LIMIT = 16
STRIDE = 512  # ids between two checkpoints


def code_lengths(counts: np.ndarray, limit: int | None = None) -> np.ndarray:
    """Bits for each id (0 where the count is 0), at most ``limit``, with the least total of count times bits.

    By default that is ``LIMIT``, and two bits more than equal codes would need where there are too many ids for it.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    n = len(used)
    limit = limit or (LIMIT if n <= 1 << LIMIT else (n - 1).bit_length() + 2)
    if n > 1 << limit:
        raise ValueError(f"{n} ids don't fit into codes of {limit} bits")
    if n < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    level, single = leaves, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        single.append(order < n)
    take = 2 * n - 2
    for is_leaf in reversed(single):  # the cheapest items of a level, and what their packages hold one level down
        alone = int(is_leaf[:take].sum())
        lengths[used[:alone]] += 1
        take = 2 * (take - alone)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    bits = lengths[order].astype(np.int64)
    if len(order):
        width = int(bits[-1])
        start = np.concatenate([[0], np.cumsum(1 << (width - bits))[:-1]])
        codes[order] = start >> (width - bits)
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each value of the next ``LIMIT`` bits, the id that they begin with and its number of bits.

    Longer codes come last in order. Where there are any, two more arrays hold the same for all values of as many bits
    as the longest code has, from the first longer code on.
    """
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    size = lengths[order].astype(np.int64)
    short, longest = order[size <= LIMIT], int(size.max(initial=0))
    spans = 1 << (LIMIT - size[size <= LIMIT])
    ids, bits = np.zeros(1 << LIMIT, np.uint32), np.ones(1 << LIMIT, np.int64)
    ids[: spans.sum()] = np.repeat(short, spans)
    bits[: spans.sum()] = np.repeat(lengths[short], spans)
    if longest <= LIMIT:
        return ids, bits
    spans = 1 << (longest - size[size > LIMIT])
    return ids, bits, np.repeat(order[size > LIMIT], spans), np.repeat(size[size > LIMIT], spans)


def encode(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream, first bit highest, and the bit offset of every ``STRIDE``-th id."""
    if not len(ids):
        return b"", np.empty(0, np.int64)
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    at = ends - bits
    # A code of 32 bits at most touches two words of 32 bits, and a code begins in every word.
    wide = codes[ids].astype(np.uint64) << (64 - bits - (at & 31)).astype(np.uint64)
    word = at >> 5
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(int(ends[-1] + 31 >> 5) + 1, np.uint64)
    out[: len(first)] = np.add.reduceat(wide >> np.uint64(32), first)
    out[1 : len(first) + 1] += np.add.reduceat(wide & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes()[: int(ends[-1] + 7 >> 3)], at[::STRIDE]


def decode(stream: bytes, n: int, checkpoints: np.ndarray, table: tuple[np.ndarray, ...]) -> np.ndarray:
    """The ``n`` ids of a stream. Every checkpoint decodes on its own; they advance side by side."""
    if len(table) > 2:
        return _decode_long(stream, n, checkpoints, *table)
    ids, bits = table
    data = np.frombuffer(stream + bytes(8), np.uint8).astype(np.uint32)
    window = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    at = np.array(checkpoints, np.int64)
    out = np.empty((len(at), STRIDE), np.uint32)
    end = len(window) - 1
    for step in range(min(STRIDE, n)):
        value = window[at >> 3] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        out[:, step] = ids[value]
        at = np.minimum(at + bits[value], end << 3)  # the last checkpoint may run past the end
    return out.reshape(-1)[:n]


def _decode_long(stream: bytes, n: int, checkpoints: np.ndarray, ids: np.ndarray, bits: np.ndarray, more_ids: np.ndarray, more_bits: np.ndarray) -> np.ndarray:
    """As ``decode``, with codes of up to 32 bits."""
    longest = int(more_bits.max())
    begin = (1 << longest) - len(more_ids)  # the first code of more than LIMIT bits, filled up to the longest
    data = np.frombuffer(stream + bytes(8), np.uint8).astype(np.int64)
    window = data[:-4] << 32 | data[1:-3] << 24 | data[2:-2] << 16 | data[3:-1] << 8 | data[4:]
    at = np.array(checkpoints, np.int64)
    out = np.empty((len(at), STRIDE), np.uint32)
    end = len(window) - 1
    for step in range(min(STRIDE, n)):
        value = window[at >> 3] >> (40 - longest - (at & 7)) & (1 << longest) - 1
        first, place = value >> (longest - LIMIT), np.maximum(value - begin, 0)
        out[:, step] = np.where(value < begin, ids[first], more_ids[place])
        at = np.minimum(at + np.where(value < begin, bits[first], more_bits[place]), end << 3)
    return out.reshape(-1)[:n]
