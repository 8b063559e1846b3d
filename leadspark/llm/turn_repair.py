"""Repair of damaged conversations with the fewest edits, and an audit of what was done.

A sound conversation is an optional system turn, then user and assistant in turn, each pair complete, and no turn is
blank, repeated or cut off. Every row becomes one character for its role and fault. Equal characters in a row form a
run. A character's costs between the four states of a conversation (begun, after system, after user, after assistant)
are a min-plus matrix; its binary powers, computed once, carry costs over a run of any length. The choices are then
unrolled from the front.

A conversation travels as one character a row, so one that holds a third of all rows is a small value. Texts never
meet in one place before the repaired conversation is asked for.
"""

from __future__ import annotations

from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import materialize

BEGUN, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = "uuau"  # the turn that may follow in each state
AFTER = [USER, USER, ASSISTANT, USER]
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1  # costs; keeping is free, a row that stays cut off adds CUT_OFF
END = np.array([0, 2 * INSERT, INSERT, 0])  # cost of completing the last pair
NEVER = 1 << 40
# A row's character: its role's initial, in capitals if the text is cut off, a digit if the row must go.
INITIALS, CUT, GONE = "suax", "SUAX", "1234"
BLOCK_BITS = 14  # rows meet in blocks of 2 ** 14 first


def edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, next state, cost) of each edit that a row allows in a state, by ASCII order of the edit."""
    out = [("D", state, DELETE)]
    if symbol in GONE:
        return out
    role, extra = symbol.lower(), CUT_OFF * symbol.isupper()
    if role == EXPECTED[state]:
        out.append(("K", AFTER[state], extra))
    elif role == "s" and state == BEGUN:
        out.append(("K", SYSTEM, extra))
    return [*out, ("R", AFTER[state], REROLE + extra)]


@cache
def power(symbol: str, k: int) -> np.ndarray:
    """Least costs between states over 2 ** k rows of a character, insertions before each row included."""
    if k:
        half = power(symbol, k - 1)
        return (half[:, :, None] + half[None]).min(axis=1)
    costs = np.full((4, 4), NEVER)
    for begin in range(4):
        state = begin
        for inserted in range(4):
            for _, after, cost in edits(symbol, state):
                costs[begin, after] = min(costs[begin, after], inserted * INSERT + cost)
            state = AFTER[state]
    return costs


def before(symbol: str, n: int, rest: np.ndarray) -> np.ndarray:
    """Least cost from each state at the begin of a run of ``n``, given that at its end."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            rest = (power(symbol, k) + rest).min(axis=1)
    return rest


def unroll(symbol: str, n: int, state: int, rest: np.ndarray, out: list[str]) -> int:
    """Appends each row's edits to ``out`` and returns the state after the run. Long runs are halved."""
    if n > 1:
        state = unroll(symbol, n // 2, state, before(symbol, n - n // 2, rest), out)
        return unroll(symbol, n - n // 2, state, rest, out)
    left, done = int(before(symbol, 1, rest)[state]), ""
    while True:
        choices = {edit: (after, cost) for edit, after, cost in edits(symbol, state) if cost + rest[after] == left}
        insert = INSERT + int(before(symbol, 1, rest)[AFTER[state]]) == left
        edit = min([*choices, *["I"] * insert])
        done += edit
        if edit != "I":
            out.append(done)
            return choices[edit][0]
        state, left = AFTER[state], left - INSERT


def cheapest_edits(symbols: str) -> tuple[int, list[str]]:
    """The least cost of a conversation and the edits of each row; of equally cheap audits the first by ASCII.

    ``I`` inserts a turn, before the row or, at the end, after it; ``K`` keeps the row, ``R`` gives it the role that
    is due and ``D`` deletes it.
    """
    runs = [(symbol, len(list(rows))) for symbol, rows in groupby(symbols)]
    rests = [END]
    for symbol, n in reversed(runs):
        rests.append(before(symbol, n, rests[-1]))
    state, out = BEGUN, []
    for (symbol, n), rest in zip(runs, rests[-2::-1]):
        state = unroll(symbol, n, state, rest, out)
    if out:
        out[-1] += "I" * int(END[state] // INSERT)
    return int(rests[-1][BEGUN]), out


@lru_cache(1 << 16)
def short_edits(symbols: str) -> tuple[int, list[str]]:
    """``cheapest_edits``, remembered: most conversations share a few patterns."""
    return cheapest_edits(symbols)


def roles_after(all_edits: list[str], symbols: str) -> list[str]:
    """For each row the initials of the turns that it leaves, one for each edit but ``D``."""
    state, out = BEGUN, []
    for row, symbol in zip(all_edits, symbols):
        left = ""
        for edit in row:
            if edit == "K" and symbol.lower() == "s":
                left, state = left + "s", SYSTEM
            elif edit != "D":
                left, state = left + EXPECTED[state], AFTER[state]
        out.append(left)
    return out


def illegal_neighbours(symbols: str) -> int:
    """Neighbouring rows whose roles can't follow each other."""
    roles = symbols.lower().translate(str.maketrans(GONE, INITIALS))
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))


def find_faults(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, at, fault`` of all rows; ``at`` numbers them by conversation and turn.

    ``fault`` is the first that applies: blank (nothing but white space), duplicate (role and text were there
    earlier), truncated (the text doesn't end in a full stop, exclamation or question mark), else null. Null roles
    and texts become one space, null turns come first, rows of one turn follow by role and text. Null is a
    conversation of its own. Other columns are left out.
    """
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ordered = rows.select("conv_id", "turn", *filled).orderBy(F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text")
    ordered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()))
    # The first rows are found by an aggregate and met by number: a text that fills a conversation is no hot key.
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return ordered.join(first, "at", "left").select("conv_id", "turn", "role", "text", "at", fault.alias("fault"))


def plan_edits(faults: DataFrame) -> DataFrame:
    """``conv_id, cost, illegal, audit, parts`` of each conversation with rows.

    ``parts`` holds, for each stretch of rows, the number of its first row, every row's edits and the initials of
    the turns that they leave.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(letter, INITIALS, GONE))
              .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    row = F.array_sort(F.collect_list(F.struct("at", symbol.alias("s"))))
    stretch = faults.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(F.min("at").alias("start"), F.array_join(F.transform(row, lambda r: r["s"]), "").alias("symbols"))
    whole = stretch.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "symbols"))).alias("stretches"))

    @F.pandas_udf("cost long, illegal long, audit string, parts array<struct<start: long, edits: array<string>, roles: array<string>>>")
    def solve(starts: pd.Series, stretches: pd.Series) -> pd.DataFrame:
        out = []
        for begins, texts in zip(starts, stretches):
            symbols = "".join(texts)
            cost, done = (short_edits if len(symbols) < 64 else cheapest_edits)(symbols)
            roles, parts, at = roles_after(done, symbols), [], 0
            for begin, text in zip(begins, texts):
                parts.append({"start": int(begin), "edits": done[at : at + len(text)], "roles": roles[at : at + len(text)]})
                at += len(text)
            out.append((cost, illegal_neighbours(symbols), "".join(done), parts))
        return pd.DataFrame(out, columns=["cost", "illegal", "audit", "parts"])

    return materialize(whole.select("conv_id", solve("stretches.start", "stretches.symbols").alias("r")).select("conv_id", "r.*"))


def repaired_turns(faults: DataFrame, plan: DataFrame) -> DataFrame:
    """``conv_id, at, place, role, text``: the turns of all repaired conversations, in order of ``at`` and ``place``.

    Inserted turns have an empty text and share ``at`` with the row beside them.
    """
    part = plan.select(F.explode("parts").alias("p")).select("p.start", F.posexplode(F.arrays_zip("p.edits", "p.roles")).alias("k", "row"))
    changes = part.select((F.col("start") + F.col("k")).alias("at"), F.regexp_replace("row.edits", "D", "").alias("edits"), "row.roles").where("roles <> ''")
    left = faults.join(changes, "at").select("*", F.posexplode(F.split("roles", "")).alias("place", "initial"))
    edit = F.substring("edits", F.col("place") + 1, F.lit(1))
    named = F.when(F.col("initial") == "u", "user").otherwise("assistant")
    return left.select("conv_id", "at", "place", F.when(edit == "K", F.col("role")).otherwise(named).alias("role"), F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each id of ``conversations(conv_id)``: faults found in its ``rows``, the edits made, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each other. A conversation
    without rows has zeros, an empty audit and the digest of an empty text. The digest needs a conversation's whole
    repaired text at one place; use ``repaired_turns`` for the turns themselves.
    """
    faults = materialize(find_faults(rows))
    plan = plan_edits(faults)
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    found = faults.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
    line = F.struct("at", "place", F.concat_ws(":", "role", "text").alias("line"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"]), "\n")
    digests = repaired_turns(faults, plan).groupBy("conv_id").agg(F.sha2(text, 256).alias("repaired_sha256"))
    report = conversations.select("conv_id").distinct()
    for part in (found, plan.drop("parts"), digests):
        part = part.withColumnRenamed("conv_id", "_id")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return report.select("conv_id", *map(number, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]), F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
