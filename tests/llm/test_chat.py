"""Chat formatting: layouts, round trips and loss masks. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import json

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from leadspark.llm import chat

SPICED = st.lists(st.sampled_from(["<s>", "</s>", "<", "\\", "/s>", "s>", "[INST]", "[/INST]", "[", "INST]", "<|", "|", "\n", "é", "ok "]), max_size=12).map("".join)


@given(st.lists(st.tuples(SPICED, SPICED), max_size=5))
def test_any_texts_come_back(conversation):
    formatted, mask = chat.render(conversation)
    assert chat.parse(formatted) == conversation
    assert formatted.count("</s>") == len(conversation)
    assert "[INST]" not in formatted
    assert [chat.unescape(formatted[a:b]) for a, b in zip(mask[::2], mask[1::2])] == [t for r, t in conversation if r == "assistant"]


def test_layouts_become_turns(spark):
    u, a = ("user", "Q"), ("assistant", "A")
    cases = [
        ({"messages": [{"role": "user", "content": "Q"}, {"content": "A", "role": "assistant"}]}, [u, a]),
        ({"conversations": [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]}, [u, a]),
        ({"system": "S", "prompt": "Q", "response": "A"}, [("system", "S"), u, a]),
        ({"prompt": "Q", "completion": None}, [u, ("assistant", "")]),
        ({"instruction": "Q", "input": "more", "output": "A"}, [("user", "Q\n\nmore"), a]),
        ({"instruction": "Q", "input": "", "output": "A"}, [u, a]),
        ({"messages": []}, []),
        ({"title": "Q", "body": "A"}, None),
        ([1], None),
        (None, None),
    ]
    records = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _) in enumerate(cases)] + [(98, "{broken"), (99, None)], "conv_id long, record string")
    got = {r.conv_id: r.t for r in chat.format_chats(records).select("conv_id", chat.read_turns("formatted").alias("t")).collect()}
    assert got == {i: t for i, (_, t) in enumerate(cases)} | {98: None, 99: None}


def test_rows_to_digests(spark):
    rows = [(1, 1, "assistant", "one</s>"), (1, 0, "user", None), (1, 2, None, "x"), (1, 3, "assistant", "é"), (2, None, "user", ""), (None, 0, "user", "n"), (2, None, "user", "")]
    got = {r.conv_id: r for r in chat.chat_digests(chat.records_of_rows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert set(got) == {1, 2, None}
    assert (got[1].n_turns, got[1].loss_chars) == (4, 8)
    assert got[1].loss_sha256 == sha("one</s>é")
    assert got[1].turns_sha256 == sha("user\n\nassistant\none</s>\n\nx\nassistant\né\n")
    assert (got[2].n_turns, got[2].loss_chars, got[2].loss_sha256) == (2, 0, sha(""))
    assert chat.chat_digests(spark.createDataFrame([], "conv_id long, record string")).collect() == []


def test_few_records_are_held_at_once():
    alive = []

    class Parsed(dict):
        def __init__(self, text):
            super().__init__(text=text)
            Parsed.held = getattr(Parsed, "held", 0) + 1
            alive.append(Parsed.held)

        def __del__(self):
            Parsed.held -= 1

    rows = pa.array([str(i) for i in range(5000)])
    got = chat._each(Parsed, pa.struct({"text": pa.string()}), rows)
    assert got.field("text").to_pylist() == rows.to_pylist()
    assert max(alive) <= 2 * chat.TOGETHER
    assert len(chat._each(Parsed, pa.struct({"text": pa.string()}), rows.slice(0, 0))) == 0
