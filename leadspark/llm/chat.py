"""Chat formatting: records of many layouts to one marked-up text with a loss mask, and back.

A record's layout is recognised by its schema fingerprint, a hash of its nested field paths. The fingerprint selects
a declarative mapping that says where roles and texts lie. Canonical turns are then written between turn marks.
Control strings inside a text get a backslash after their first character (one more if backslashes are there
already), so no text can end or begin a turn, and removing one backslash restores it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
CONTROL = re.compile(r"(<)(\\*)(/?s>|\|)|(\[)(\\*)(/?(?:INST|SYS)\])")
ESCAPED = re.compile(r"(<)\\(\\*)(/?s>|\|)|(\[)\\(\\*)(/?(?:INST|SYS)\])")
TURN = re.compile(f"{BEGIN}([^\n]*)\n(.*?){END}", re.S)
TOGETHER = 100  # records that a worker holds parsed at once; a batch of Spark's has thousands
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Where turns lie: lists of messages as (list, role field, text field), single fields as (role, field).
# Fields after "optional" may be missing.
LAYOUTS = {
    "messages": {"list": ("messages", "role", "content")},
    "conversations": {"list": ("conversations", "from", "value"), "optional": [("system", "system")]},
    "prompt_response": {"fields": [("user", "prompt"), ("assistant", "response")], "optional": [("system", "system")]},
    "prompt_completion": {"fields": [("user", "prompt"), ("assistant", "completion")], "optional": [("system", "system")]},
    "question_answer": {"fields": [("user", "question"), ("assistant", "answer")], "optional": [("system", "system")]},
    "instruction": {"fields": [("user", "instruction"), ("assistant", "output")], "optional": [("system", "system"), ("user", "input")]},
}


def paths(value: object, at: str = "") -> set[str]:
    """The paths of all fields within a record; items of a list share one path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in {f"{at}.{k}"} | paths(v, f"{at}.{k}")}
    if isinstance(value, list):
        return {p for v in value for p in paths(v, f"{at}[]")}
    return set()


def fingerprint(fields: set[str]) -> int:
    import xxhash

    return xxhash.xxh64_intdigest("\n".join(sorted(fields)))


def known_layouts() -> dict[int, str]:
    """Layout by fingerprint, for every choice of optional fields and for lists without items."""
    out = {}
    for name, layout in LAYOUTS.items():
        optional = [f".{field}" for _, field in layout.get("optional", [])]
        needed = [{f".{field}" for _, field in layout.get("fields", [])}]
        if "list" in layout:
            items, role, text = layout["list"]
            needed = [{f".{items}", f".{items}[].{role}", f".{items}[].{text}"}, {f".{items}"}]
        for fields in needed:
            for n in range(len(optional) + 1):
                out |= {fingerprint(fields | set(some)): name for some in combinations(optional, n)}
    return out


def turns(record: dict, layout: str) -> list[tuple[str, str]]:
    """Canonical (role, text) turns by the layout's mapping; null roles and texts are empty."""
    mapping = LAYOUTS[layout]
    optional = [(role, record[field]) for role, field in mapping.get("optional", []) if field in record]
    found = [(role, record[field]) for role, field in mapping.get("fields", [])]
    if "list" in mapping:
        items, role, text = mapping["list"]
        found = [(m[role], m[text]) for m in record[items] or []]
    before = [t for t in optional if t[0] == "system"]
    after = [t for t in optional if t[0] != "system" and t[1]]
    if after:  # further input belongs to the first text
        found[0] = (found[0][0], "\n\n".join([found[0][1] or "", *(t[1] for t in after)]))
    return [(ROLES.get(role, role) or "", text or "") for role, text in before + found]


def _more(match: re.Match) -> str:
    a, slashes, rest = match.groups()[:3] if match[1] else match.groups()[3:]
    return f"{a}\\{slashes}{rest}"


def _fewer(match: re.Match) -> str:
    return "".join(g or "" for g in match.groups())


def escape(text: str) -> str:
    return CONTROL.sub(_more, text)


def unescape(text: str) -> str:
    return ESCAPED.sub(_fewer, text)


def render(conversation: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The marked-up text and the loss mask: begin and end of each assistant text in it, one after the other."""
    out, mask, at = [], [], 0
    for role, text in conversation:
        head = BEGIN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == "assistant":
            mask += [at + len(head), at + len(head) + len(body)]
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a marked-up text."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r))
    return [(role(r), unescape(t)) for r, t in TURN.findall(formatted)]


def records_of_rows(rows: DataFrame) -> DataFrame:
    """``conv_id, record`` from rows of ``conv_id, turn, role, text``: one JSON record with all messages, by turn.

    Rows of the same turn follow by role and text; null turns come first, null roles and texts are empty.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("m"))
    return grouped.select("conv_id", F.to_json(F.struct(F.transform("m", lambda x: F.struct(x["role"].alias("role"), x["content"].alias("content"))).alias("messages"))).alias("record"))


def _each(one: Callable, kind: pa.DataType, *columns: pa.Array) -> pa.Array:
    """``one`` of every row, a few rows at a time: parsed records take many times the memory of their columns."""
    parts = (zip(*(c.slice(at, TOGETHER).to_pylist() for c in columns)) for at in range(0, len(columns[0]) or 1, TOGETHER))
    return pa.concat_arrays([pa.array([one(*row) for row in part], kind) for part in parts])


def format_chats(records: DataFrame) -> DataFrame:
    """``conv_id, layout, formatted, loss_mask`` of each ``conv_id, record`` (JSON).

    Records of an unknown layout, or no JSON objects, have a null layout and a null text. Repeated rows stay.
    """

    @F.arrow_udf("layout string, formatted string, loss_mask array<int>")
    def formatted(values: pa.Array) -> pa.Array:
        known = known_layouts()

        def one(value: str | None) -> dict:
            try:
                record = json.loads(value or "null")
            except ValueError:
                record = None
            layout = known.get(fingerprint(paths(record))) if isinstance(record, dict) else None
            text, mask = render(turns(record, layout)) if layout else (None, None)
            return {"layout": layout, "formatted": text, "loss_mask": mask}

        return _each(one, pa.struct({"layout": pa.string(), "formatted": pa.string(), "loss_mask": pa.list_(pa.int32())}), values)

    return records.select("conv_id", formatted("record").alias("f")).select("conv_id", "f.*")


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def read(values: pa.Array) -> pa.Array:
        said = lambda v: None if v is None else [{"role": r, "text": t} for r, t in parse(v)]
        return _each(said, pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})), values)

    return read(F.col(formatted))


def loss_text(formatted: str, loss_mask: str) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""

    @F.arrow_udf("string")
    def read(values: pa.Array, masks: pa.Array) -> pa.Array:
        said = lambda v, m: None if v is None else "".join(unescape(v[a:b]) for a, b in zip(m[::2], m[1::2]))
        return _each(said, pa.string(), values, masks)

    return read(F.col(formatted), F.col(loss_mask))


def chat_digests(records: DataFrame) -> DataFrame:
    """What the formatted texts of records say when read back: turns, text under the loss mask, and their lengths."""
    chats = format_chats(records).select("conv_id", "formatted", read_turns("formatted").alias("turns"), loss_text("formatted", "loss_mask").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
