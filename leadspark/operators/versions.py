"""Values as they were at a moment, from versions that may overlap.

Where versions overlap, the one that began last counts while it lasts, and then an earlier one that still lasts. A
timeline without overlaps says the same, and a moment finds its place in it by an as-of join, whatever the number of
versions. Only keys with a version inside another need work to get there; all others are such a timeline already.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspark.operators.asof import asof_join
from leadspark.session import materialize

FOREVER = 2**62


def pieces(starts: list[int], ends: list[int]) -> list[tuple[int, int, int]]:
    """(start, end, version) of a timeline from versions in rising order of preference at their start."""
    out: list[tuple[int, int, int]] = []
    open_: list[int] = []  # negated numbers: the version that began last comes first
    at = 0
    for moment in sorted({*starts, *ends}):
        while at < len(starts) and starts[at] <= moment:
            heapq.heappush(open_, -at)
            at += 1
        while open_ and ends[-open_[0]] <= moment:
            heapq.heappop(open_)
        best = -open_[0] if open_ else None
        if out and out[-1][1] == FOREVER and out[-1][2] != best:
            out[-1] = (out[-1][0], moment, out[-1][2])
        if best is not None and not (out and out[-1][1] == FOREVER):
            out.append((moment, FOREVER, best))
    return out


def timeline(versions: DataFrame, by: Sequence[str], start: str, end: str, prefer: Sequence[str] = ()) -> DataFrame:
    """The versions with ``piece_start`` and ``piece_end`` (NULL: open), cut so that no two pieces of a key overlap.

    Of versions that begin together the one with the greatest ``prefer`` counts. Versions without a key or start, or
    that end at or before it, cover no moment and are left out. A version that outlives a later one comes back after it.
    """
    by = list(by)
    rows = versions.dropna(subset=[*by, start]).where(F.col(end).isNull() | (F.col(start) < F.col(end)))
    order = Window.partitionBy(*by).orderBy(start, *prefer)
    last = F.coalesce(F.unix_micros(end), F.lit(FOREVER))
    ahead = order.rowsBetween(Window.unboundedPreceding, -1)
    # The last of those that begin together is ahead of none, so a version inside an earlier one is seen here.
    rows = rows.withColumns({"_no": F.row_number().over(order), "_from": F.unix_micros(start), "_to": last, "_nested": F.coalesce(F.max(last).over(ahead) > last, F.lit(False))})
    rows = materialize(rows.withColumn("_next", F.lead("_from").over(order)))
    nested = rows.where("_nested").select(*by).distinct()
    # A plain version lasts until the next begins.
    plain = rows.join(nested, by, "left_anti").withColumn("_to", F.least("_to", "_next"))

    def cut(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_no")
        found = pieces(part["_from"].tolist(), part["_to"].tolist())
        out = pd.DataFrame(found, columns=["_piece_from", "_piece_to", "_place"])
        return out.assign(_no=part["_no"].to_numpy()[out.pop("_place").to_numpy(dtype=int)], **{c: part[c].iloc[0] for c in by})

    types = dict(rows.dtypes)
    keyed = ", ".join(f"`{c}` {types[c]}" for c in by)
    mended = rows.join(nested, by, "left_semi")
    found = mended.select(*by, "_no", "_from", "_to").groupBy(*by).applyInPandas(cut, f"_piece_from long, _piece_to long, _no int, {keyed}")
    again = mended.drop("_from", "_to").join(found, [*by, "_no"]).withColumnsRenamed({"_piece_from": "_from", "_piece_to": "_to"})
    moment = lambda c: F.when(F.col(c) < FOREVER, F.timestamp_micros(c))
    both = plain.where("_from < _to").unionByName(again.select(*plain.columns))
    return both.select(*versions.columns, moment("_from").alias("piece_start"), moment("_to").alias("piece_end"))


def point_in_time_join(left: DataFrame, versions: DataFrame, by: Sequence[str], at: str, start: str, end: str, payload: Sequence[str],
                       prefer: Sequence[str] = (), prefix: str = "v_") -> DataFrame:
    """Adds to every left row the ``payload`` that its key had at ``at``; NULL where no version covers that moment.

    A version covers its start but not its end.
    """
    line = timeline(versions, by, start, end, prefer).withColumn("_there", F.lit(True))
    found = asof_join(left, line, by, at, "piece_start", ["piece_end", "_there", *payload], "backward", prefix="_v_")
    holds = F.col("_v__there") & (F.col("_v_piece_end").isNull() | (F.col(at) < F.col("_v_piece_end")))
    return found.select(*left.columns, *(F.when(holds, F.col(f"_v_{c}")).alias(f"{prefix}{c}") for c in payload))
