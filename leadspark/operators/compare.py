"""What differs between two tables of the same columns, found without moving what is equal.

Keys are dealt into ranges by a hash. Each table gives a checksum for every range, which costs one partial aggregate
and no shuffle of rows; only rows of ranges whose checksums differ are joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import materialize

RANGES = 4096


def checksums(rows: DataFrame, key: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """``part``, the number of its rows and a 128-bit checksum of them, in whatever order they come."""
    part = F.pmod(F.xxhash64(*key), F.lit(ranges)).cast("int").alias("part")
    # A hash skips NULLs, so where they are is hashed as well.
    values = [*rows.columns, *(F.col(c).isNull() for c in rows.columns)]
    return rows.groupBy(part).agg(F.count("*").alias("n"), *(F.bit_xor(F.xxhash64(F.lit(seed), *values)).alias(f"x{seed}") for seed in (0, 1)))


def differing_parts(before: DataFrame, after: DataFrame, key: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """The ranges of keys whose rows aren't the same in both tables, at most ``ranges`` rows."""
    both = checksums(before, key, ranges).union(checksums(after, key, ranges))
    same = both.groupBy("part", "n", "x0", "x1").agg(F.count("*").alias("tables"))
    return same.where("tables < 2").select("part").distinct()


def compare_tables(before: DataFrame, after: DataFrame, key: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """The ``key`` of every row that isn't the same in both, with ``change`` and ``changed_columns``.

    ``change`` is added, removed or changed; ``changed_columns`` names the columns that differ, ascending, and is
    empty for added and removed rows. ``key`` is unique in either table; NULL equals NULL in keys and values.
    """
    key, columns = list(key), before.columns
    others = [c for c in sorted(columns) if c not in key]
    differ = F.broadcast(materialize(differing_parts(before, after.select(*columns), key, ranges)))  # at most ``ranges`` numbers
    part = F.pmod(F.xxhash64(*key), F.lit(ranges)).cast("int")
    side = lambda rows, name: rows.withColumn("part", part).join(differ, "part", "left_semi").select(F.struct(*key).alias(f"{name}_key"), F.struct(*others).alias(name))
    old, new = side(before, "old"), side(after, "new")
    match = reduce(and_, (F.col(f"old_key.{c}").eqNullSafe(F.col(f"new_key.{c}")) for c in key))
    changed = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others)))
    none = F.array().cast("array<string>")
    change = F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed").otherwise("changed")
    found = old.join(new, match, "full").select(F.coalesce("new_key", "old_key").alias("key"), change.alias("change"), F.when(change == "changed", changed).otherwise(none).alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0)).select("key.*", "change", "changed_columns")
