"""Repairs against a plain search over all edits, and reports on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from leadspark.llm import turn_repair as tr


def plain(symbols: str) -> tuple[int, str]:
    """Least (cost, audit) by trying every edit; roles are tracked as text and judged by the rule itself."""
    fits = lambda roles: re.fullmatch(r"s?(ua)*u?", roles) is not None

    @cache
    def best(i: int, last: str) -> tuple[int, str]:
        tries = []
        if i == len(symbols) and re.fullmatch(r"(s?(ua)+)?", last):
            tries.append((0, ""))
        if len(last) < 2 * len(symbols) + 4:
            tries += [(c + 2, "I" + a) for r in "ua" if fits(last + r) for c, a in [best(i, last + r)]]
        if i < len(symbols):
            s = symbols[i]
            tries += [(c + 3, "D" + a) for c, a in [best(i + 1, last)]]
            if not s.isdigit():
                extra = int(s.isupper())
                if s.lower() != "x" and fits(last + s.lower()):
                    tries += [(c + extra, "K" + a) for c, a in [best(i + 1, last + s.lower())]]
                tries += [(c + 2 + extra, "R" + a) for r in "ua" if fits(last + r) for c, a in [best(i + 1, last + r)]]
        return min(tries, default=(10**6, ""))

    return best(0, "")


def test_every_short_pattern_is_repaired_as_cheaply_as_possible():
    rng = random.Random(3)
    for _ in range(400):
        symbols = "".join(rng.choices("suaxSUA24", k=rng.randint(0, 6)))
        cost, edits = tr.cheapest_edits(symbols)
        assert (cost, "".join(edits)) == plain(symbols), symbols
        assert re.fullmatch(r"(s?(ua)+)?", "".join(tr.roles_after(edits, symbols)))


def test_long_runs_cost_what_single_steps_cost():
    rest = tr.END
    for n in range(1, 200):
        rest = tr.before("U", 1, rest)
        assert (tr.before("U", n, tr.END) == rest).all()
    cost, edits = tr.cheapest_edits("u" * 100_000)
    assert cost == 2 * 50_000 and len(edits) == 100_000


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports(spark, monkeypatch):
    monkeypatch.setattr(tr, "BLOCK_BITS", 1)  # conversations span blocks
    rows = [  # made up
        (1, 1, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 3, "assistant", "So."),
        (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 5, "assistant", "and then"), (2, 6, "assistant", " \t"),
        (3, None, None, None), (4, 2, "user", "Alone?"), (None, 1, "assistant", "Yes.\n"), (5, None, "tool", "Done!"), (5, 7, "assistant", "Fine."),
    ]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, at int")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, None, 1)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in tr.repair_report(df, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Why?", "assistant:So.")),
        2: (3, 1, 1, 1, 2, 7, "KDKD", digest("user:Hi.", "assistant:and then")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        4: (0, 0, 0, 0, 0, 2, "KI", digest("user:Alone?", "assistant:")),
        5: (0, 0, 0, 0, 1, 2, "RK", digest("user:Done!", "assistant:Fine.")),
        6: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Yes.\n")),
    }


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert tr.repair_report(empty, empty).collect() == []
