"""Identity matching by ordered key tiers, and key maps with one value per key.

Candidates are reduced to one winner and a count per ``(tier, key)`` before they
meet the records, so a key shared by many entities (a team inbox, a test contact)
never multiplies record rows: every record joins at most one summary row per tier.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.operators.ranking import earliest_by_key


@dataclass(frozen=True)
class Tier:
    """One matching tier.

    ``record_key`` is evaluated on the records; ``candidates`` has columns ``key``,
    the entity columns and ``pref`` (a struct; the smallest wins among several
    candidates of one key, so put tie-breaks in it).
    """

    method: str
    score: float
    record_key: Column
    candidates: DataFrame


def tiered_match(
    records: DataFrame,
    record_id: Sequence[str],
    tiers: Sequence[Tier],
    entity_cols: Sequence[str],
) -> DataFrame:
    """Best candidate per record: first tier (in list order) with any candidate wins.

    Output per record: ``record_id`` columns, the entity columns of the winner,
    ``match_method``, ``match_score`` (decimal(3,2)), ``candidate_count`` (distinct
    entities of the key in the winning tier). Unmatched records get NULL entity,
    method NULL, score NULL and count 0; callers label them.
    """
    record_id, entity_cols = list(record_id), list(entity_cols)
    entity = F.struct(*[F.col(c) for c in entity_cols])
    summaries = []
    probes = []
    for order, tier in enumerate(tiers):
        cand = tier.candidates.where(F.col("key").isNotNull())
        summary = cand.groupBy("key").agg(
            F.count_distinct(entity).alias("candidate_count"),
            F.min(F.struct(F.col("pref"), entity.alias("entity"))).alias("_best"),
        )
        summaries.append(summary.select(F.lit(order).alias("_tier"), "key", "candidate_count", F.col("_best.entity").alias("entity")))
        probes.append(
            records.select(*record_id, F.lit(order).alias("_tier"), tier.record_key.alias("key")).where(
                F.col("key").isNotNull()
            )
        )
    summary_all = summaries[0]
    for s in summaries[1:]:
        summary_all = summary_all.unionByName(s)
    probe_all = probes[0]
    for p in probes[1:]:
        probe_all = probe_all.unionByName(p)

    hits = probe_all.join(summary_all, on=["_tier", "key"], how="inner")
    best = earliest_by_key(hits.select(*record_id, "_tier", "candidate_count", "entity"), record_id, ["_tier"])

    method = F.create_map(*[x for order, t in enumerate(tiers) for x in (F.lit(order), F.lit(t.method))])
    score = F.create_map(*[x for order, t in enumerate(tiers) for x in (F.lit(order), F.lit(t.score))])
    out = records.join(best, on=record_id, how="left")
    cols = [F.col(c) for c in records.columns]
    cols += [F.col(f"entity.{c}").alias(c) for c in entity_cols]
    cols += [
        method[F.col("_tier")].alias("match_method"),
        score[F.col("_tier")].cast("decimal(3,2)").alias("match_score"),
        F.coalesce(F.col("candidate_count"), F.lit(0)).cast("int").alias("candidate_count"),
    ]
    return out.select(*cols)


def unique_key_map(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """Keys that map to exactly one distinct non-NULL value: columns ``key``, ``value``."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    pairs = df.select(k.alias("key"), v.alias("value")).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return (
        pairs.groupBy("key")
        .agg(F.min("value").alias("_lo"), F.max("value").alias("value"))
        .where(F.col("_lo") == F.col("value"))
        .select("key", "value")
    )
