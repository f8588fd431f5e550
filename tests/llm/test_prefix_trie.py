"""The prefix tree against a plain one, on conversations made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from tabula.llm import prefix_trie
from tabula.llm.prefix_trie import ZFastTrie, fattest, ordered_turns, prefix_tree


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node worked out from the full list of members."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        child = lambda n: [m for m in members if len(m) == len(n) + 1 and m[:len(n)] == n]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(child(node)),
                  sum(not child(n) for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    """Chats over few words, so that many begin alike; some are equal, some empty, one is long."""
    draw = random.Random(seed)
    chats = {draw.randrange(10**6) - 1000: [(draw.choice(["user", "bot"]), draw.choice(["hi", "no", "", "é中"])) for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))]
             for _ in range(count)}
    chats[7] = [("user", "hi")] * 60
    chats[8] = [("user", "hi")] * 45 + [("bot", "end")]
    return chats


@pytest.mark.parametrize("batch_turns", [20, 100_000])
def test_tree_equals_plain_one(spark, monkeypatch, batch_turns):
    monkeypatch.setattr(prefix_trie.beginnings, "__defaults__", (batch_turns,))
    chats = made_up(batch_turns, 150)
    table = spark.createDataFrame(list(chats.items()), "conv_id long, turns array<struct<role string, text string>>").repartition(3)
    assert {tuple(r) for r in prefix_tree(table).collect()} == plain_tree(chats)


def test_turn_table_with_nulls_ties_and_repeats(spark):
    rows = [(1, 2, "bot", "b"), (1, None, None, None), (1, 1, "user", "x"), (2, None, "", ""), (2, 1, "user", "x"), (2, 1, "user", "x"), (None, 1, "user", "lost")]
    table = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn int, role string, text string, node string")
    turns = ordered_turns(table)
    chats = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in turns.collect()}
    assert chats == {1: [("", ""), ("user", "x"), ("bot", "b")], 2: [("", ""), ("user", "x"), ("user", "x")]}
    assert {tuple(r) for r in prefix_tree(turns).collect()} == plain_tree(chats)


def test_no_conversations_give_no_rows(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turns array<struct<role string, text string>>")).count() == 0


def test_exit_node_equals_a_walk_from_the_root():
    draw = random.Random(5)
    trie, known = ZFastTrie(), set()
    for c in range(3000):
        word = [draw.choice("ab") for _ in range(draw.randrange(40))]
        path = [b"".join(x.encode() for x in word[:d]) or prefix_trie.ROOT for d in range(len(word) + 1)]
        shared = max((d for d in range(len(path)) if path[d] in known), default=0)
        node = trie.exit_node(path)
        assert node.top < shared or shared == 0
        assert node.depth >= shared and (shared == 0 or node.path[shared] == path[shared])
        trie.add(path, [0] * len(path), c)
        known |= set(path)
    assert {b[0] for b in trie.beginnings()} == known | {prefix_trie.ROOT}


def test_fattest_is_the_most_divisible_length():
    for high in range(1, 70):
        for low in range(high):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
