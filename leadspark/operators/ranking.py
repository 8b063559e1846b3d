"""Top row per key.

``latest_by_key`` aggregates ``max(struct(order..., rest...))`` per key instead of
ranking rows in a window. The aggregate combines partially on the map side, so a
key with millions of versions never arrives whole in one task, and only one row
per key and partition crosses the shuffle. Struct comparison is field by field
with NULL below any value, which is exactly "greatest wins, NULL lowest".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.session import materialize


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` compared in turn, NULL lowest.

    Remaining columns take part in the comparison after ``order``, so exact repeats
    collapse into one row and the winner never depends on input order.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    winners = df.groupBy(*keys).agg(F.max(packed).alias("_winner"))
    return winners.select(*[F.col(k) for k in keys], *[F.col(f"_winner.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def earliest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order``, NULL values of the order columns last."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for c in order:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    packed = F.struct(*fields, *[F.col(c) for c in rest])
    winners = df.groupBy(*keys).agg(F.min(packed).alias("_winner"))
    return winners.select(*[F.col(k) for k in keys], *[F.col(f"_winner.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def top_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key by an arbitrary mixed-direction ordering.

    Plans as a window with a group limit; use it when the ordering mixes directions.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in a total ``order`` without moving all rows into one task.

    A window with an ``orderBy`` and no partition runs in a single task. Here the
    rows are range-partitioned by a global sort and written with their partition's
    number. From that one copy rows are numbered inside each partition and offset by
    the row counts of the partitions before them (one row per partition). Sorting
    twice would not do: each sort draws its own partition bounds. ``order`` must be
    total (end it with a unique key).
    """
    part = "_rank_part"
    ordered = materialize(df.orderBy(*order).withColumn(part, F.spark_partition_id()))
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy(part).orderBy(*order)))
    sizes = local.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select(part, "_offset")
    ranked = local.join(F.broadcast(offsets), part)
    return ranked.withColumn(name, F.col("_offset") + F.col("_local")).drop(part, "_local", "_offset")
