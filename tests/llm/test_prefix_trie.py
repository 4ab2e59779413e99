"""The prefix trie against a walk over every beginning of every conversation."""

import hashlib
import random

import pytest

from llm.prefix_trie import gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def brute_force(conversations):
    members, ends = {}, {}
    for conv_id, turns in conversations:
        turns = tuple(turns or ())
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv_id)
        ends.setdefault(turns, []).append(conv_id)
    children = {node: [m for m in members if len(m) == len(node) + 1 and m[:-1] == node] for node in members}
    out = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        out.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), sum(not children[m] for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations with shared beginnings, one of them very common, and some without turns."""
    draw = random.Random(5)
    turns = [("user" if i % 2 else "assistant", "é" * i) for i in range(4)]
    rows = [(i, [draw.choice(turns) for _ in range(draw.randrange(6))]) for i in range(150)]
    rows += [(i, [turns[1]] * 3) for i in range(9_000, 9_080)] + [(-3, []), (500, [turns[2]] * 40)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_turns", [1, 25, 100_000])
def test_nodes_equal_brute_force_whatever_the_block(spark, conversations, block_turns):
    found = prefix_trie(spark.createDataFrame(conversations, SCHEMA), block_turns).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(conversations)


def test_odd_conversations(spark):
    rows = [(1, None), (None, [("user", "lost")]), (2, [("user", "a")]), (2, [("user", "a")]), (3, [("usera", "")])]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == brute_force([r for r in rows if r[0] is not None])
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c", 0), (1, None, None, "a", 0), (1, 1, "user", None, 0), (None, 1, "user", "lost", 0), (2, 1, "user", "b", 0)]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {1: [("", "a"), ("user", ""), ("user", "c")], 2: [("user", "b")]}
