"""Exact search for the vectors of largest inner product, by KD-trees over shards.

Each shard's tree splits at medians of its widest dimension; every node has a tight box around its vectors. A box
bounds the score that any vector in it can reach. A block of queries visits nodes best bound first and leaves out
those that can't reach a query's k-th score so far. Blocks first search one shard each; the k-th scores found there
go along to all other shards, where they prune from the start. A copy of a tree serves ``TOGETHER`` blocks, so the bytes
that are moved follow the queries.
"""

from __future__ import annotations

import heapq
import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspark.session import materialize

SHARD = 16_384  # vectors of a shard
BLOCK = 1_024  # queries of a block
TOGETHER = 64  # blocks that a task searches a tree for
LEAF = 128
FOUND = "key long, query_id long, vec_id long, score long"


def build(keys: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """The tree: vectors in leaf order; a row for each node with its span, box and first child (0: a leaf)."""
    order = np.argsort(ids, kind="stable")
    nodes, low, high = [[0, len(ids), 0]], [], []
    for node in nodes:  # grows while it is read
        start, end, _ = node
        part = vectors[order[start:end]]
        low.append(part.min(axis=0))
        high.append(part.max(axis=0))
        widest = int((high[-1] - low[-1]).argmax())
        if end - start > LEAF and high[-1][widest] > low[-1][widest]:
            half = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(part[:, widest], half)]
            node[2] = len(nodes)
            nodes += [[start, start + half, 0], [start + half, end, 0]]
    return {"keys": keys[order], "ids": ids[order], "vectors": vectors[order], "nodes": np.array(nodes), "low": np.array(low), "high": np.array(high)}


def search(tree: dict[str, np.ndarray], keys: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best vectors, its own row left out; only scores of ``floor`` or more matter.

    Products are summed as doubles where these are exact, else as 64-bit integers.
    """
    whole, queries = queries.astype(np.int64), queries.astype(float)
    widest = np.maximum(np.abs(tree["low"].astype(float)), np.abs(tree["high"].astype(float)))
    large = np.abs(queries).max() * widest.max() * queries.shape[1] >= 2.0**53
    bound = np.maximum(queries, 0) @ tree["high"].T.astype(float) + np.minimum(queries, 0) @ tree["low"].T.astype(float)
    if large:  # room for rounding
        bound += np.abs(queries) @ widest.T * 2.0**-40
    none = np.iinfo(np.int64).min if large else -np.inf
    score = np.full((len(keys), k), none)
    found = np.full((len(keys), k), np.iinfo(np.int64).max)
    last = floor.astype(float)
    heap = [(0.0, 0)]
    while heap:
        _, node = heapq.heappop(heap)
        start, end, child = tree["nodes"][node]
        open_ = np.flatnonzero(bound[:, node] >= last)
        if not len(open_):
            continue
        if child:
            for c in (int(child), int(child) + 1):
                heapq.heappush(heap, (-float((bound[open_, c] - np.maximum(last[open_], -1e18)).max()), c))
            continue
        part = tree["vectors"][start:end].T
        near = queries[open_] @ part.astype(float)
        if large:
            if (np.abs(queries[open_]) @ np.abs(part.astype(float))).max() >= 2.0**63:
                raise OverflowError("an inner product exceeds 64 bits")
            near = whole[open_] @ part.astype(np.int64)
        near[keys[open_, None] == tree["keys"][None, start:end]] = none
        better = near.max(axis=1) >= last[open_]
        open_, near = open_[better], near[better]
        both = np.concatenate([score[open_], near], axis=1)
        names = np.concatenate([found[open_], np.broadcast_to(tree["ids"][start:end], near.shape)], axis=1)
        best = np.lexsort((names, ~both if large else -both), axis=-1)[:, :k]
        score[open_], found[open_] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        last[open_] = np.maximum(last[open_], score[open_, -1])
    return score, found


def _stacked(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_list())
    return v.astype(np.int32) if -(2**31) <= v.min() and v.max() < 2**31 else v


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def top_products(vectors: DataFrame, k: int, every: int, id_column: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest integer products for each vector whose id ``every`` divides.

    Components become floor(``scale`` * x). Ties go to the smaller id; a query meets every vector of its own length
    but itself. Each row is a vector of its own: where an id is repeated, every row of it is searched for, with ranks from
    1, and may be found by the others. Vectors that are null or empty, or have null or non-finite components, take no part, nor
    do null ids. A product too large for a long is an error.
    """
    x = F.col(vector)
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    step = lambda v: F.floor(v.cast("double") * scale)
    rows = materialize(vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & whole & (F.size(x) > 0))
                       .select(F.monotonically_increasing_id().alias("key"), F.col(id_column).cast("long").alias("id"), F.transform(x, step).alias("v")))
    asks = F.col("id") % every == 0
    # Each length has shards and blocks of its own, numbered on from those of the lengths before.
    spans, first, first_block = [], 0, 0
    for width, n, asking in rows.groupBy(F.size("v")).agg(F.count("*"), F.count_if(asks)).collect():
        shards, blocks = -(-n // SHARD), -(-asking // BLOCK) or 1
        spans.append((width, first, shards, first_block, blocks))
        first, first_block = first + shards, first_block + blocks
    lengths = vectors.sparkSession.createDataFrame(spans, "width int, first int, shards int, first_block int, blocks int")
    rows = rows.join(F.broadcast(lengths), F.size("v") == F.col("width"))
    shard = (F.col("first") + F.pmod(F.xxhash64("key"), "shards")).cast("int")
    block = (F.col("first_block") + F.pmod(F.xxhash64(F.lit(1), "key"), "blocks")).cast("int")

    def plant(part: pd.DataFrame) -> pd.DataFrame:
        tree = build(part["key"].to_numpy(), part["id"].to_numpy(), _stacked(part["v"]))
        return pd.DataFrame({"shard": [part["shard"].iloc[0]], "tree": [_packed(**tree)]})

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        packed = _packed(keys=part["key"].to_numpy(), ids=part["id"].to_numpy(), queries=_stacked(part["v"]), floor=np.full(len(part), -np.inf))
        return part[["block", "first", "shards"]].head(1).assign(queries=[packed])

    trees = materialize(rows.select("key", "id", "v", shard.alias("shard")).groupBy("shard").applyInPandas(plant, "shard int, tree binary"))
    asked = materialize(rows.where(asks).select("key", "id", "v", "first", "shards", block.alias("block")).groupBy("block").applyInPandas(gather, "block int, first int, shards int, queries binary"))

    def visit(tree_rows: pd.DataFrame, query_rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"block": [], "shard": [], "queries": [], "found": []})]
        # A shard that got no vector has no tree; its blocks still go on to the others.
        trees_here = [_unpacked(tree) for tree in tree_rows["tree"]] or [None]
        for tree, (block, shard, packed) in ((t, q) for t in trees_here for q in query_rows[["block", "shard", "queries"]].itertuples(index=False)):
            q = _unpacked(packed)
            if tree is None:
                none = np.empty(0, np.int64)
                out.append(pd.DataFrame({"block": [block], "shard": [shard], "queries": [packed], "found": [_packed(key=none, query=none, vec=none, score=none)]}))
                continue
            score, ids = search(tree, q["keys"], q["queries"], k, q["floor"])
            hit = score > (-np.inf if score.dtype == float else np.iinfo(np.int64).min)
            rows = _packed(key=np.repeat(q["keys"], hit.sum(axis=1)), query=np.repeat(q["ids"], hit.sum(axis=1)), vec=ids[hit], score=score[hit].astype(np.int64))
            known = _packed(keys=q["keys"], ids=q["ids"], queries=q["queries"], floor=np.maximum(q["floor"], score[:, -1]))
            out.append(pd.DataFrame({"block": [block], "shard": [shard], "queries": [known], "found": [rows]}))
        return pd.concat(out[1:] or out)

    def meet(blocks_at: DataFrame) -> DataFrame:
        """Each shard of ``blocks_at`` searched for ``TOGETHER`` blocks at a time."""
        turn = F.floor(F.col("block") / TOGETHER)
        pairs = blocks_at.select(F.col("shard").alias("at"), turn.alias("for")).distinct()
        wanted = trees.join(pairs, F.col("shard") == F.col("at")).select("at", "for", "tree").groupBy("at", "for")
        return materialize(wanted.cogroup(blocks_at.withColumn("turn", turn).groupBy("shard", "turn")).applyInPandas(visit, "block int, shard int, queries binary, found binary"))

    home = meet(asked.select("block", "queries", (F.col("first") + F.pmod("block", "shards")).alias("shard")))
    every_shard = F.sequence("first", F.col("first") + F.col("shards") - 1)
    others = home.join(asked.select("block", "first", "shards"), "block").select("block", "queries", F.explode(F.filter(every_shard, lambda s: s != F.col("shard"))).alias("shard"))

    def unpack(batches):
        for batch in batches:
            for packed in batch["found"]:
                part = _unpacked(packed)
                yield pd.DataFrame({"key": part["key"], "query_id": part["query"], "vec_id": part["vec"], "score": part["score"]})

    found = home.select("found").union(meet(others).select("found")).mapInPandas(unpack, FOUND)
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
