"""Sums over the events inside a window of time, without pairing windows with events.

A running total read at both ends of a window tells what happened in between. Windows and events are sorted into one
line of time per key; each window reads the total at its start and at its end and keeps the difference. Windows may
overlap as they like, and cost two rows each.

The running total is built in two steps, inside an hour and over the totals of the hours before, so a key that holds a
large share of all events is spread over its hours.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_in_windows(
    windows: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    ids: Sequence[str],
    start: str,
    end: str,
    at: str,
    sums: Mapping[str, Column],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Adds to each window the sums over events of the same ``by`` with ``start <= at < end``.

    ``sums`` maps new columns to whole numbers taken from each event (``F.lit(1)`` counts them; NULL adds nothing).
    ``ids`` name a window uniquely. A window without events, without a key or end, or that ends at or before its start
    gets 0. Events without a key or time belong to no window.
    """
    by, ids, names = list(by), list(ids), list(sums)
    number = lambda c: F.coalesce(c.cast("long"), F.lit(0))
    happened = events.dropna(subset=[*by, at]).select(*by, F.col(at).alias("_at"), *(number(c).alias(n) for n, c in sums.items()))
    ends = F.explode(F.array(F.struct(F.col(start).alias("_at"), F.lit(-1).alias("_sign")), F.struct(F.col(end).alias("_at"), F.lit(1).alias("_sign"))))
    asked = windows.where(F.col(start) < F.col(end)).dropna(subset=by).select(*by, F.struct(*ids).alias("_window"), ends.alias("_e")).select(*by, "_window", "_e.*")
    line = asked.unionByName(happened, allowMissingColumns=True).fillna(0, names)
    line = line.withColumn("_hour", F.floor(F.unix_micros("_at") / (bucket_seconds * 1_000_000)))

    # At equal times windows come first: an event at the end is outside, one at the start is inside.
    before = Window.partitionBy(*by, "_hour").orderBy("_at", F.col("_window").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = line.withColumns({n: F.sum(n).over(before) for n in names}).where(F.col("_window").isNotNull())
    hours = line.groupBy(*by, "_hour").agg(*(F.sum(n).alias(n) for n in names))
    earlier = Window.partitionBy(*by).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*by, "_hour", *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in names))
    read = inside.join(hours, [*by, "_hour"])
    found = read.groupBy("_window").agg(*(F.sum(F.col("_sign") * (F.col(n) + F.col(f"_{n}"))).alias(n) for n in names))
    return windows.join(found.select("_window.*", *names), ids, "left").fillna(0, names)
