"""The prefix trie against one built in memory.  All chat turns are made up for the test."""

import hashlib
import random

import pytest

from streamgate.llm import conversation_trie, running

TURNS = "conv_id long, turn long, role string, text string, depth string, x int"


def trie(conversations):
    nodes, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    found = {}
    for node in sorted(nodes, key=len, reverse=True):
        members, below = nodes[node], [found[c] for c in children.get(node, [])]
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        saved = (len(members) - 1) * len(node[-1][1].encode()) if node else 0
        found[node] = (
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(below),
            sum(b[5] for b in below) if below else 1, saved + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(found.values(), key=lambda n: n[:2])


def made_up_conversations():
    random.seed(4)
    made = {}
    for c in range(-3, 300):
        made[c] = [("user", "abc"[random.randrange(3)] * random.randrange(3)) for _ in range(random.randrange(7))]
        if c % 7 == 0:
            made[c] = [("user", "hello"), ("bot", "é")] * (c % 4)
        if c % 50 == 0:
            made[c] = [("user", str(random.random())) for _ in range(30)] + made[c]
    return made | {1000: [("user", "x")] * 300, 100_000: [("user", "x")] * 500, 200_000: []}


@pytest.mark.parametrize("widest", [1 << 24, 1 << 8])
def test_equals_trie_in_memory(spark, widest):
    made = made_up_conversations()
    rows = [(c, None if i == 0 else i, role or None, text or None, "z", 0) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "z", 0)], TURNS).repartition(6)
    ids = spark.createDataFrame([(c,) for c in [*made, None]], "conv_id long")
    got = conversation_trie.prefix_trie(turns, ids, widest_sketch=widest).collect()
    assert sorted(map(tuple, got), key=lambda n: n[:2]) == trie(made)


def test_repeated_turn_numbers_have_one_order(spark):
    rows = [(c, 1, "user", text, "", 0) for c in (1, 2) for text in (("a", "b", "b") if c == 1 else ("b", "a", "b"))]
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((n["conv_id"], n["depth"], n["n_convs"]) for n in got) == [(1, d, 2) for d in range(4)]


def test_empty_table(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_running_sums_cross_partitions(spark):
    random.seed(5)
    rows = [(random.choice([1, 1, 1, 2, 3]), i, random.randrange(-9, 9)) for i in range(3_000)]
    df = spark.createDataFrame(rows, "g long, i long, v long").repartition(7)
    got = {r["i"]: (r["total_before"], r["total"]) for r in running.running(df, "g", ["i"], {"total": (None, "v")}).collect()}
    sums, want = {}, {}
    for g, i, v in rows:
        want[i] = (sums.get(g, 0), sums.get(g, 0) + v)
        sums[g] = want[i][1]
    assert got == want
