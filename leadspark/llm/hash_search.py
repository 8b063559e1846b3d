"""Approximate nearest neighbours by multi-index hashing.

A rotation learned from a sample turns every vector into a code of 64 bits, so that near vectors differ in few bits.
Codes are split into four parts and every part is indexed. By the pigeonhole principle, a code within the radius of a
query's is within a fourth of the radius in at least one part, so looking up each part's neighbouring values finds
every code within the radius. Those are ranked by the inner products of the vectors themselves.

The radius isn't guessed: an exact search for a few sampled queries shows how far apart the codes of true neighbours
are. A query that finds too few codes is searched again with a larger radius.

In Spark, values of a part with the same leading bits form a cell, of which large ones are split. Queries go to the
cells in reach, and a task searches one cell for a bounded number of queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspark.session import materialize

BITS, PARTS = 64, 4
WIDTH = BITS // PARTS
LEARNED = 10_000  # vectors that the rotation is learned from
SAMPLED = 256  # queries that the radius is learned from
RECALL = 0.96  # share of their true neighbours within the radius
CELL = 8_192  # vectors of a cell
ASKING = 65_536  # queries that a task searches a cell for
PAIRS = 1 << 14  # pairs of vectors that are multiplied at once


@dataclass(frozen=True)
class Coder:
    """Signs of the learned projections. Vectors are scaled by ``longest`` and get a component that makes up for a
    shorter length, so that the largest inner product is the smallest angle."""

    longest: float
    mean: np.ndarray
    directions: np.ndarray

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])

    def _codes(self, rows: np.ndarray) -> np.ndarray:
        return np.packbits((rows - self.mean) @ self.directions > 0, axis=1).view(np.int64).ravel()

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(self.lengthened(vectors))

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors))]))


def learn(sample: np.ndarray, longest: float, rounds: int = 30) -> Coder:
    """Principal directions, rotated until the projections lie close to their signs. Short vectors get several rotations."""
    start = Coder(longest, np.zeros(1), np.zeros(1))
    rows = start.lengthened(sample)
    mean = rows.mean(axis=0)
    rows = rows - mean
    main = np.linalg.svd(rows.T @ rows)[0][:, :BITS]
    seen, rng, found = rows @ main, np.random.default_rng(0), []
    while sum(f.shape[1] for f in found) < BITS:
        turn = np.linalg.qr(rng.normal(size=(main.shape[1], main.shape[1])))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(seen.T @ np.where(seen @ turn > 0, 1.0, -1.0))
            turn = u @ v
        found.append(main @ turn)
    return Coder(longest, mean, np.column_stack(found)[:, :BITS])


def reaches(radius: int) -> list[int]:
    """How many bits each part may differ by (-1: it needn't be looked up), so that no code within ``radius`` is missed."""
    return [min(WIDTH, (radius + 1) // PARTS + (part < (radius + 1) % PARTS) - 1) for part in range(PARTS)]


def part_of(codes: np.ndarray, part: int) -> np.ndarray:
    return (codes >> (WIDTH * part) & (1 << WIDTH) - 1).astype(np.uint16)


def bits(codes: np.ndarray) -> np.ndarray:
    """Set bits of 64-bit codes; numpy counts those of the absolute value in signed numbers."""
    return np.bitwise_count(codes.view(np.uint64)).astype(np.int64)


def search_cell(part: int, radius: int, k: int, keys: np.ndarray, ids: np.ndarray, codes: np.ndarray, vectors: np.ndarray,
                asking: np.ndarray, ask_codes: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query's place, vector's place, score) of each query's ``k`` best vectors among the codes within ``radius``.

    A code that an earlier part finds too is left to that part. ``keys`` and ``asking`` tell a query's own vector.
    """
    reach = reaches(radius)
    order = np.argsort(part_of(codes, part), kind="stable")
    values, first, size = np.unique(part_of(codes, part)[order], return_index=True, return_counts=True)
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    step = max(1, (1 << 18) // len(codes))
    for begin in range(0, len(asking), step):
        here = slice(begin, begin + step)
        query, value = np.nonzero(np.bitwise_count(part_of(ask_codes[here], part)[:, None] ^ values) <= reach[part])
        n = size[value]
        vector = order[np.repeat(first[value] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        query = np.repeat(query, n) + begin
        differ = codes[vector] ^ ask_codes[query]
        near = (bits(differ) <= radius) & (keys[vector] != asking[query])
        query, vector, differ = query[near], vector[near], differ[near]
        for earlier in range(part):
            new = np.bitwise_count(part_of(differ, earlier)) > reach[earlier]
            query, vector, differ = query[new], vector[new], differ[new]
        score = np.concatenate([np.empty(0), *(np.einsum("ij,ij->i", asked[query[a : a + PAIRS]], vectors[vector[a : a + PAIRS]]) for a in range(0, len(query), PAIRS))])
        best = np.lexsort((ids[vector], -score, query))
        query, vector, score = query[best], vector[best], score[best]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        out.append((query[rank < k], vector[rank < k], score[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(float)


def _learn_radius(rows: DataFrame, coder: Coder, k: int) -> int:
    """The radius that holds ``RECALL`` of the ``k`` true neighbours of ``SAMPLED`` queries, by an exact search for these."""
    sample = rows.where("asks").orderBy(F.xxhash64("key"), "key").limit(SAMPLED).select("key", "v").toPandas()
    if not len(sample):
        return 0
    asking, asked = sample["key"].to_numpy(), _stacked(sample["v"])
    ask_codes = coder.query_codes(asked)

    def best(batches):
        for batch in batches:
            if len(batch):
                score = asked @ _stacked(batch["v"]).T
                score[asking[:, None] == batch["key"].to_numpy()] = -np.inf
                top = np.argsort(-score, axis=1)[:, :k]
                differ = bits(ask_codes[:, None] ^ batch["code"].to_numpy()[top])
                found = pd.DataFrame({"query": np.repeat(asking, top.shape[1]), "score": np.take_along_axis(score, top, 1).ravel(), "differ": differ.ravel()})
                yield found[found["score"] > -np.inf]

    found = rows.select("key", "v", "code").mapInPandas(best, "query long, score double, differ int")
    top = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("rank") <= k)
    return int(np.ceil(top.agg(F.percentile("differ", F.lit(RECALL))).first()[0] or 0))


def _search(rows: DataFrame, queries: DataFrame, radius: int, k: int, total: int) -> DataFrame:
    """``asking, found`` (negative score, vec_id) for every query and cell with codes within ``radius``."""
    lead = min(WIDTH, max(0, int(np.ceil(np.log2(max(1, total / CELL))))))  # bits that name a cell
    reach = reaches(radius)
    value = lambda code, part: F.shiftright(code, WIDTH * part).bitwiseAND((1 << WIDTH) - 1)
    cell = lambda code, part: F.shiftright(value(code, part), WIDTH - lead).cast("int")
    used = [part for part in range(PARTS) if reach[part] >= 0]
    at = lambda part, c: F.struct(F.lit(part).alias("part"), c.alias("cell"))
    stored = rows.select("*", F.inline(F.array(*(at(p, cell("code", p)) for p in used))))

    def in_reach(part: int):
        masks = F.filter(F.sequence(F.lit(0), F.lit((1 << lead) - 1)), lambda m: F.bit_count(m) <= reach[part])
        return F.transform(masks, lambda m: at(part, m.bitwiseXOR(cell("ask_code", part))))

    sent = queries.select("*", F.inline(F.concat(*map(in_reach, used))))
    # At most 4 * 2 ** 16 cells.
    cells = stored.groupBy("part", "cell").agg(F.ceil(F.count("*") / CELL).cast("int").alias("splits"))
    cells = cells.join(sent.groupBy("part", "cell").agg(F.ceil(F.count("*") / ASKING).cast("int").alias("turns")), ["part", "cell"])
    cells = F.broadcast(materialize(cells))
    number = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = stored.join(cells, ["part", "cell"]).select("part", "cell", F.pmod(F.xxhash64("key"), "splits").cast("int").alias("split"), number("turns").alias("turn"), "key", "id", "code", "v")
    sent = sent.join(cells, ["part", "cell"]).select("part", "cell", number("splits").alias("split"), F.pmod(F.xxhash64("asking"), "turns").cast("int").alias("turn"), "asking", "ask_code", "asked")

    def visit(cell_rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(cell_rows) or not len(asking):
            return pd.DataFrame({"asking": [], "scores": [], "ids": []}, dtype=object)
        cell_rows = cell_rows.sort_values(["id", "key"])
        vectors = _stacked(cell_rows["v"])
        # Of equal vectors, the k + 1 with the smallest ids are enough (one may be the query's own).
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        by = np.argsort(same, kind="stable")
        keep = np.sort(by[np.arange(len(by)) - np.searchsorted(same[by], same[by]) <= k])
        keys, ids, codes = (cell_rows[c].to_numpy()[keep] for c in ("key", "id", "code"))
        query, vector, score = search_cell(int(cell_rows["part"].iloc[0]), radius, k, keys, ids, codes, vectors[keep],
                                           asking["asking"].to_numpy(), asking["ask_code"].to_numpy(), _stacked(asking["asked"]))
        own, first = np.unique(query, return_index=True)
        lists = lambda values: pd.Series(np.split(values, first[1:])[: len(own)], dtype=object)
        return pd.DataFrame({"asking": asking["asking"].to_numpy()[own], "scores": lists(score), "ids": lists(ids[vector])})

    where = ["part", "cell", "split", "turn"]
    found = stored.groupBy(*where).cogroup(sent.groupBy(*where)).applyInPandas(visit, "asking long, scores array<double>, ids array<long>")
    return found.select("asking", F.arrays_zip(F.transform("scores", lambda s: -s).alias("lost"), F.col("ids").alias("vec_id")).alias("found"))


def nearest_by_codes(vectors: DataFrame, k: int, every: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` largest inner products for each vector whose id ``every`` divides.

    Every vector is indexed. Scores are exact, in double precision; ties go to the smaller id. A query gets ``k`` rows
    whenever there are so many other vectors of its length. Each row is a vector of its own: where an id is repeated,
    every row of it is searched for, with ranks from 1, and may be found by the others. Null ids and vectors that are
    null, empty or zero, or have null or non-finite components, take no part.
    """
    x = F.transform(vector, lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.col(id_column).isNotNull() & F.coalesce(whole, F.lit(False)))
    rows = materialize(rows.select(F.monotonically_increasing_id().alias("key"), F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v"),
                                   (F.col(id_column) % every == 0).alias("asks")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    results = [_of_one_length(rows.where(F.size("v") == width), k, n, longest)
               for width, n, longest in rows.groupBy(F.size("v")).agg(F.count("*"), F.max(norm)).collect()]
    found = results[0] if results else vectors.sparkSession.createDataFrame([], "id long, found array<struct<lost: double, vec_id: long>>")
    for more in results[1:]:
        found = found.union(more)
    return found.select(F.col("id").alias("query_id"), F.posexplode("found").alias("place", "f")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "f.vec_id", (-F.col("f.lost")).alias("score"))


def _of_one_length(rows: DataFrame, k: int, total: int, longest: float) -> DataFrame:
    """``id, found`` of every query among vectors of one length."""
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(LEARNED).select("v").toPandas()
    coder = learn(_stacked(sample["v"]), longest)

    def code(batches):
        for batch in batches:
            v = _stacked(batch["v"]) if len(batch) else np.zeros((0, len(coder.mean) - 1))
            yield batch.assign(code=coder.codes(v), ask_code=coder.query_codes(v))

    coded = materialize(rows.mapInPandas(code, "key long, id long, v array<double>, asks boolean, code long, ask_code long"))
    radius = _learn_radius(coded, coder, k)
    stored, queries = coded.select("key", "id", "v", "code"), coded.where("asks").select(F.col("key").alias("asking"), F.col("v").alias("asked"), "ask_code")
    wanted, done = min(k, total - 1), []
    while wanted:
        found = _search(stored, queries, radius, k, total).groupBy("asking").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
        found = materialize(found)
        enough = found.where(F.size("found") >= wanted)
        done.append(enough)
        queries = queries.join(enough, "asking", "left_anti")
        if radius == BITS or queries.isEmpty():
            break
        radius = BITS if len(done) > 1 else (radius + BITS) // 2
    found = done[0] if done else coded.where("false").select(F.col("key").alias("asking"), F.expr("cast(array() as array<struct<lost: double, vec_id: long>>)").alias("found"))
    for more in done[1:]:
        found = found.union(more)
    return found.join(coded.select(F.col("key").alias("asking"), "id"), "asking").select("id", "found")
