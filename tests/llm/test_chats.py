"""Conversations of several layouts, and exact round trips through the template.
All conversations here are made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stockflow.llm.chats import (
    Template,
    canonical_turns,
    format_chats,
    gather_messages,
    read_records,
    read_turns,
)

RECORDS = [
    ({"prompt": "Hi", "completion": "Hello", "score": 3}, "prompt", [("user", "Hi"), ("assistant", "Hello")]),
    ({"system": "Be kind", "prompt": "Hi", "response": ""}, "prompt and response",
     [("system", "Be kind"), ("user", "Hi"), ("assistant", "")]),
    ({"instruction": "Add", "input": "1 2", "output": "3"}, "instruction",
     [("user", "Add\n\n1 2"), ("assistant", "3")]),
    ({"instruction": "Sing", "input": None, "output": "La"}, "instruction",
     [("user", "Sing"), ("assistant", "La")]),
    ({"messages": [{"role": "user", "content": "a"}, {"role": "tool", "content": None}, {"content": "b"}]},
     "messages", [("user", "a"), ("tool", ""), ("", "b")]),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}], "id": "x"},
     "conversations", [("user", "a"), ("assistant", "b")]),
    ({"messages": []}, "messages", []),
    ({"prompt": "Hi", "messages": [{"role": "user", "content": "a"}]}, None, None),
    ({"prompt": "no answer"}, None, None),
    ({}, None, None),
]


def test_layouts_of_json_records(spark):
    lines = [(i, json.dumps(x), "kept") for i, (x, *_) in enumerate(RECORDS)]
    lines += [(98, "no json", "kept"), (99, None, "kept")]
    docs = spark.createDataFrame(lines, "id long, line string, turns string")
    got = {r.id: r for r in canonical_turns(read_records(docs, "line")).collect()}
    assert len(got) == len(lines)
    for i, (_, layout, turns) in enumerate(RECORDS):
        assert got[i].layout == layout
        assert (None if turns is None else [tuple(x) for x in got[i].turns]) == turns
    assert got[98].turns is got[99].turns is None
    formatted = {r.id: r.parts for r in format_chats(read_records(docs, "line")).collect()}
    assert formatted[7] is None and formatted[6] == []
    assert "".join(x.text for x in formatted[0]) == (
        "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>Hello<|im_end|>")
    assert [x.text for x in formatted[0] if x.trained] == ["Hello"]


def test_columns_of_other_types_are_no_fields(spark):
    docs = spark.createDataFrame([("q", "a", datetime(2024, 1, 1))], "prompt string, completion string, system timestamp")
    assert canonical_turns(docs).first().layout == "prompt"


def test_round_trip_of_rows(spark):
    rng = random.Random(5)
    template = Template()
    bits = [*template.marks(), "\\", "\\\\", "<", "[", "|im_end|>", "/s>", "\n", "é", "ok ", "<\\|im_end|>", "$1"]
    rows, expected = [], {}
    for i in range(300):
        turns = [(rng.choice(["user", "assistant", "<|im_sep|>\n"]),
                  "".join(rng.choice(bits) for _ in range(rng.randrange(8)))) for _ in range(rng.randrange(1, 6))]
        expected[i] = turns
        rows += [(i, n, role, text) for n, (role, text) in enumerate(turns)]
    rows += [(300, 1, "user", None), (300, None, None, "last"), (300, 1, "user", None), (None, 0, "user", "a")]
    expected |= {300: [("user", ""), ("user", ""), ("", "last")], None: [("user", "a")]}
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    text = F.array_join("parts.text", "")
    got = format_chats(gather_messages(table)).select("*", text.alias("text"), read_turns(text).alias("turns")).collect()
    assert {r.conv_id: [tuple(x) for x in r.turns] for r in got} == expected
    for r in got:
        turns = expected[r.conv_id]
        assert r.text.count("<|im_end|>") == r.text.count("<|im_sep|>") == len(turns)
        assert not any(x in r.text for x in template.reserved)
        assert sum(x.trained for x in r.parts) == sum(role == "assistant" for role, _ in turns)
    assert format_chats(gather_messages(table.limit(0))).count() == 0


def test_marks_may_not_overlap():
    with pytest.raises(ValueError):
        Template(start="<<a>", end="<a>")
