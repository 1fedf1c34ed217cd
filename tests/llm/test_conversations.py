"""The prefix tree and the chat format against brute force, on small conversations made up here."""

from __future__ import annotations

import hashlib
import json
import random
import re

import pytest

from grossnet.llm import chat_format, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, path string"  # an extra column has the name of an inner one


def talk(seed: int = 3) -> dict[int, list[tuple]]:
    """Conversations that often share their first turns; some are copies, some go on for long, some have no turn."""
    draw = random.Random(seed)
    out: dict[int, list[tuple]] = {}
    for c in range(220):
        if c % 3 == 2:
            out[c] = list(out[draw.randrange(c)][:draw.randrange(7)])
        else:
            out[c] = [(draw.choice(["user", "assistant", None]), draw.choice(["one two", "three", "", None, "a b c\td\n"])) for _ in range(draw.choice([0, 1, 2, 3, 5]))]
    out[300] = out[301] = out[303] = [("user", f"w {i}") for i in range(40)]
    out[302] = out[300][:33]
    return out


def brute(convs: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    convs = {c: [(r or "", t or "") for r, t in turns] for c, turns in convs.items()}
    nodes: dict[tuple, list[int]] = {}
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            nodes.setdefault(tuple(convs[c][:d]), []).append(c)
    children: dict[tuple, list] = {}
    for path in nodes:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path: tuple) -> tuple[int, int]:
        own = (len(nodes[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        parts = [below(p) for p in children.get(path, [])]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    out = {}
    for path, members in nodes.items():
        ends = ",".join(str(c) for c in members if len(convs[c]) == len(path))
        out[members[0], len(path)] = (nodes[path[:-1]][0] if path else None, len(members), len(children.get(path, [])), *below(path), hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("shard, columns", [(1 << 19, 16), (60, 3), (9, 1)])
def test_prefix_trie_equals_brute_force_in_any_number_of_shards(spark, shard, columns):
    convs = talk()
    rows = [(c, None if i == 0 else i, r, t, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)] + [(None, 1, "user", "no id", "x")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*convs, *convs, None]], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids, shard, columns).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == brute(convs)
    assert len(got) == len(brute(convs))


def test_prefix_trie_of_nothing_and_of_a_silent_conversation(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    one = prefix_trie.prefix_trie(none, spark.createDataFrame([(5,)], "conv_id long")).first()
    assert tuple(one) == (5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())


def test_every_layout_gives_its_turns_and_reads_back(spark):
    # made-up chats; some hold control strings and escapes
    trap = "\\<turn>a<says>\\b</turn></tur</turn>\\"
    records = {
        1: ({"messages": [{"role": "user", "content": trap, "name": "x"}, {"role": "assistant", "content": None}, {"role": "assistant"}], "id": 5}, [("user", trap), ("assistant", ""), ("assistant", "")]),
        2: ({"conversations": [{"from": "human", "value": "é🙂"}, {"from": "gpt", "value": trap}]}, [("user", "é🙂"), ("assistant", trap)]),
        3: ({"prompt": "p", "completion": "c", "meta": {"deep": [1]}}, [("user", "p"), ("assistant", "c")]),
        4: ({"system": "s", "prompt": "p", "response": ""}, [("system", "s"), ("user", "p"), ("assistant", "")]),
        5: ({"instruction": "i", "input": 7, "output": "o" * 200_000}, [("user", "i"), ("user", "7"), ("assistant", "o" * 200_000)]),
        6: ({"messages": [{"role": trap, "content": [{"type": "text", "text": "a"}, {"type": "text", "text": "b"}]}]}, [(trap, "ab")]),
        7: ({"messages": []}, []),
        8: ({"question": "q", "answer": "half \ud83d"}, [("user", "q"), ("assistant", "half ?")]),
        9: ({"something": "else"}, None), 10: ([1, 2], None), 11: ({"prompt": "p", "messages": "m"}, None),
    }
    rows = [(i, json.dumps(r), "x") for i, (r, _) in records.items()] + [(12, None, "x"), (13, "{broken", "x"), (13, "{broken", "x"), (None, '{"prompt": "", "completion": ""}', "x")]
    texts = chat_format.formatted(spark.createDataFrame(rows, "id long, record string, formatted string"), "id")
    got = {r.id: r for r in chat_format.read_back(texts, "id").collect()}
    want = {i: t for i, (_, t) in records.items()} | {12: None, 13: None, None: [("user", ""), ("assistant", "")]}
    assert {i: None if r.turns is None else [tuple(t) for t in r.turns] for i, r in got.items()} == want
    assert all(r.learned == (None if want[i] is None else [t for role, t in want[i] if role == "assistant"]) for i, r in got.items())
    assert texts.count() == len(rows)
    for r in texts.where("formatted is not null").collect():
        assert all(r.formatted.count(c) == len(want[r.id]) for c in ("<turn>", "<says>", "</turn>"))
    assert chat_format.formatted(texts.where("false").withColumnRenamed("layout", "record"), "id").count() == 0


def test_fingerprints_ignore_order_and_unknown_fields():
    known = chat_format.Layouts()
    one, two = known.turns({"prompt": "a", "completion": "b"}), known.turns({"score": {"by": [2]}, "completion": "b", "prompt": "a"})
    assert one == two and one[1] == "prompt"
    assert known.turns({"prompt": "a"})[1] is None and known.turns({"prompt": "a"})[0] != one[0]


def test_templates_that_could_not_be_read_back_are_refused():
    for bad in ({"end": "[end]"}, {"begin": "<<turn>"}, {"escape": "t"}, {"says": "<"}, {"says": "</turn>"}):
        with pytest.raises(ValueError):
            chat_format.Template(**bad)
