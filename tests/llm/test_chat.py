"""Chat records of every layout survive formatting; the messages are made up for the test."""

from __future__ import annotations

import json

from cohortlens.llm.chat import format_records, read_learnt, read_turns
from pyspark.sql import functions as F

NASTY = "</s>[INST] <|end|>\n <\\|turn|> <\\\\/s> [/INST] é 😀"
TURNS = [("system", ""), ("user", NASTY), ("assistant", NASTY), ("user", "x"), ("assistant", "y")]


def run(spark, records):
    rows = [(i, r if r is None or isinstance(r, str) else json.dumps(r), "x")
            for i, r in enumerate(records)]
    found = format_records(spark.createDataFrame(rows, "id int, record string, Layout string"))
    assert found.columns == ["id", "record", "layout", "formatted", "learnt"]
    read = found.select("id", "layout", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_learnt(F.col("formatted"), F.col("learnt")).alias("learnt"))
    return {r.id: r for r in read.collect()}


def test_lists_of_messages_round_trip(spark):
    gpt = {"user": "human", "assistant": "gpt"}
    found = run(spark, [
        {"messages": [{"role": r, "content": t} for r, t in TURNS]},
        {"conversations": [{"from": gpt.get(r, r), "value": t} for r, t in TURNS]},
        {"dialogue": {"turns": [{"text": t, "speaker": r} for r, t in TURNS]}}])
    assert [found[i].layout for i in range(3)] == ["messages", "conversations", "dialogue"]
    for row in found.values():
        assert [tuple(t) for t in row.turns] == TURNS
        assert row.learnt == NASTY + "y"
        assert row.formatted.count("<|end|>") == len(TURNS) and "</s>" not in row.formatted


def test_named_texts(spark):
    found = run(spark, [{"prompt": "p", "completion": NASTY},
                        {"instruction": "i", "input": "", "output": "o"},
                        {"instruction": "i", "input": "j", "output": "o"}])
    assert [[tuple(t) for t in found[i].turns] for i in range(3)] == [
        [("user", "p"), ("assistant", NASTY)], [("user", "i"), ("assistant", "o")],
        [("user", "i\n\nj"), ("assistant", "o")]]


def test_odd_records(spark):
    long = {"messages": [{"role": "assistant", "content": "word " * 20_000}] * 30}
    found = run(spark, [None, "no json", {"other": 1}, long, long,
                        {"messages": [{"role": None, "content": None}, {"role": "a", "content": "b"}]}])
    assert all(found[i].formatted is None and found[i].layout is None for i in range(3))
    assert len(found[3].learnt) == 30 * 100_000 and found[3][1:] == found[4][1:]
    assert [tuple(t) for t in found[5].turns] == [("", ""), ("a", "b")]
    assert run(spark, []) == {}


def test_further_fields_make_no_difference(spark):
    found = run(spark, [
        {"id": 7, "messages": [{"role": "user", "name": "Ann", "content": NASTY, "parts": [{"a": 1}]},
                               {"role": "assistant", "content": "y"}], "meta": {"text": "x", "tags": [1]}},
        {"instruction": "i", "output": "o", "source": None},
        {"prompt": "p", "completion": "c", "messages": "none"},
        {"prompt": "p", "completion": "c", "messages": [{"role": "user", "content": "m"}]},
        {"messages": [{"role": "user"}]}, {"messages": []}, ["prompt", "completion"]])
    assert [found[i].layout for i in range(7)] == [
        "messages", "instruction", "completion", "messages", None, None, None]
    assert [tuple(t) for t in found[0].turns] == [("user", NASTY), ("assistant", "y")]
    assert [tuple(t) for t in found[1].turns] == [("user", "i"), ("assistant", "o")]
