"""As-of and nearest-in-time joins without pair explosion.

Spark has no native as-of join, and the textbook rewrite (join every later pair,
then rank) is quadratic per key. Here both sides are unioned once and a running
``min``/``max`` of a struct ``(ts, tie-breaks..., payload...)`` is taken over
windows, so that a key holding a large share of either side cannot overload one task:

1. Within ``(key, time bucket)``: the exact answer when a match lies in the same
   bucket as the left row. The last row of a bucket has seen all of its right rows
   and so yields the bucket's best one.
2. Per key, over one best right row and one left row a bucket: the answer from a
   later (forward) or earlier (backward) bucket. A partition grows with the key's
   span of time, not with its rows.
3. Within ``(key, time bucket)`` again, that answer reaches the bucket's other left rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_ts: str,
    right_ts: str,
    payload: Sequence[str],
    direction: str = "forward",
    tie: Sequence[Column] = (),
    prefix: str = "m_",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Attach to every left row its first (forward) or last (backward) right row in time.

    forward: the earliest right row with ``right_ts >= left_ts``; ties by ``tie`` ascending.
    backward: the latest right row with ``right_ts <= left_ts``; ties by ``tie`` descending
    (so a larger id wins). There is no upper bound on the gap. Left rows are all kept;
    unmatched ones get NULL match columns. Output: left columns plus ``prefix + ts`` and
    ``prefix + c`` for each payload column.
    """
    picks = {prefix: (F.lit(True), payload)}
    return asof_join_each(left, right, by, left_ts, right_ts, picks, direction, tie, bucket_seconds)


def asof_join_each(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_ts: str,
    right_ts: str,
    picks: Mapping[str, tuple[Column, Sequence[str]]],
    direction: str = "forward",
    tie: Sequence[Column] = (),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Several as-of joins with the same sides in one pass, each among the right rows that meet its condition.

    ``picks`` maps a column prefix to (condition on right rows, payload columns); otherwise as ``asof_join``.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    by = list(by)
    forward = direction == "forward"
    pick = F.min if forward else F.max
    n = range(len(picks))

    tie_cols = [t.alias(f"_tie{i}") for i, t in enumerate(tie)]
    matches = [
        F.when(cond, F.struct(F.col(right_ts).alias("ts"), *tie_cols, *[F.col(c).alias(c) for c in payload])).alias(f"_m{i}")
        for i, (cond, payload) in enumerate(picks.values())
    ]
    r = right.dropna(subset=[*by, right_ts]).select(*by, F.col(right_ts).alias("_ts"), *matches, F.lit(False).alias("_left"))
    r = r.where(reduce(or_, [F.col(f"_m{i}").isNotNull() for i in n]))
    l = left.withColumns({"_ts": F.col(left_ts), "_left": F.lit(True)})
    both = l.unionByName(r, allowMissingColumns=True).withColumn("_b", _bucket(F.col("_ts"), bucket_seconds))

    # Level 1. At equal times right rows come first, so that an equal timestamp is a match in both directions.
    direct = Window.partitionBy(*by, "_b").orderBy(F.col("_ts").desc() if forward else F.col("_ts").asc(), "_left")
    running = direct.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = both.withColumns({
        **{f"_n{i}": pick(f"_m{i}").over(running) for i in n},
        "_nth": F.count_if("_left").over(running),
        "_last": F.lead(F.lit(True)).over(direct).isNull(),
    })
    found_any = reduce(or_, [F.col(f"_n{i}").isNotNull() for i in n])
    # A row goes on as itself (1) if it is a left row, and as its bucket's best right row (2) if it is the last.
    roles = F.array_compact(F.array(F.when(F.col("_left"), 1), F.when(F.col("_last") & found_any, 2)))
    near = near.withColumn("_role", F.explode(roles))

    # Level 2. Of a bucket's left rows the first stands for all: if it has a match in the bucket, so have the others.
    # It sorts before its own bucket's best, which therefore does not count.
    stands = (F.col("_role") == 2) | ((F.col("_nth") == 1) & F.col("_ts").isNotNull())
    near = near.withColumn("_stands", stands)
    across = (
        Window.partitionBy(*by, "_stands", F.when(~F.col("_stands"), F.col("_b")))
        .orderBy(F.col("_b").desc() if forward else F.col("_b").asc(), "_role")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    far = near.withColumns({f"_f{i}": pick(F.when(F.col("_role") == 2, F.col(f"_n{i}"))).over(across) for i in n})

    # Level 3.
    bucket = Window.partitionBy(*by, "_b")
    found = far.where(F.col("_role") == 1).withColumns(
        {f"_r{i}": F.coalesce(F.col(f"_n{i}"), pick(f"_f{i}").over(bucket)) for i in n}
    )
    out_cols = [F.col(c) for c in left.columns]
    for i, (prefix, (_, payload)) in enumerate(picks.items()):
        out_cols += [F.col(f"_r{i}")[c].alias(f"{prefix}{c}") for c in ("ts", *payload)]
    return found.select(*out_cols)


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_ts: str,
    right_ts: str,
    payload: Sequence[str],
    unit: str,
    tolerance: int | None = None,
    tie: Sequence[Column] = (),
    prefix: str = "n_",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Attach the right row nearest in time, gaps counted in whole ``unit``s (truncated).

    Smallest absolute gap wins; among rows with the same whole-unit gap the later row
    wins, and among rows at one timestamp the greater ``tie``. With ``tolerance`` set, matches with a gap above it are dropped (the left row
    stays). Adds ``prefix + gap`` and the payload columns.

    Three as-of passes, no pair enumeration: the nearest earlier and later rows give
    the smallest whole-unit gap g; the latest row before ``left_ts + (g + 1) units`` is
    then the latest row with that gap.
    """
    unit = unit.upper()
    micros = {"SECOND": 1_000_000, "MINUTE": 60_000_000, "HOUR": 3_600_000_000, "DAY": 86_400_000_000}[unit]
    fwd = asof_join(left, right, by, left_ts, right_ts, [], "forward", tie, "_f_", bucket_seconds)
    both = asof_join(fwd, right, by, left_ts, right_ts, [], "backward", tie, "_p_", bucket_seconds)
    gap_f = F.timestamp_diff(unit, F.col(left_ts), F.col("_f_ts"))
    gap_p = F.timestamp_diff(unit, F.col("_p_ts"), F.col(left_ts))
    gap = F.least(gap_f, gap_p)  # least skips NULLs
    probe = both.withColumn("_gap", gap).withColumn(
        "_probe_ts",
        F.when(
            F.col("_gap").isNotNull(),
            F.timestamp_micros(F.unix_micros(F.col(left_ts)) + (F.col("_gap") + 1) * F.lit(micros) - 1),
        ),
    )
    final = asof_join(probe, right, by, "_probe_ts", right_ts, payload, "backward", tie, "_z_", bucket_seconds)
    final_gap = F.abs(F.timestamp_diff(unit, F.col(left_ts), F.col("_z_ts")))
    keep = F.col("_z_ts").isNotNull()
    if tolerance is not None:
        keep = keep & (final_gap <= tolerance)
    cols = [F.col(c) for c in left.columns]
    cols.append(F.when(keep, F.col("_z_ts")).alias(f"{prefix}ts"))
    cols.append(F.when(keep, final_gap).alias(f"{prefix}gap"))
    cols += [F.when(keep, F.col(f"_z_{c}")).alias(f"{prefix}{c}") for c in payload]
    return final.select(*cols)
