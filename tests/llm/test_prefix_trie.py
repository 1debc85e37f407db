"""The trie of conversation beginnings against brute force.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from lendwise.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path string"


def expected(conversations):
    """Every node by definition, from {conversation: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = {node: [m for m in members if m[:len(node)] == node] for node in members}
    leaves = {node for node in members if len(below[node]) == 1}
    return sorted((
        min(cs), len(node), min(members[node[:-1]]) if node else -1, len(cs), sum(len(m) == len(node) + 1 for m in below[node]),
        sum(m in leaves for m in below[node]), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below[node] if m),
        hashlib.sha256(",".join(str(c) for c in sorted(cs) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, cs in members.items())


def found(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_nodes_match_brute_force(spark, shards):
    r = random.Random(shards)
    turns = [("user", "hello"), ("user", ""), ("system", "hé"), ("", "hello"), ("a", "b:c"), ("ab", ":c")]
    conversations = {c: [r.choice(turns[:1 + (c + d) % 6]) for d in range(r.randrange(7))] for c in range(-5, 150)}
    conversations |= {c: [turns[0], turns[2], turns[4]] for c in range(200, 290)}
    conversations[300] = [turns[0]] * 600
    conversations[301] = [turns[0]] * 550
    rows = [(c, None if d == 0 else d, role or None, text or None, "x", "y")
            for c, told in conversations.items() for d, (role, text) in enumerate(told)]
    r.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "", "")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert found(prefix_trie(table, ids)) == expected(conversations)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_repeated_turns_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 1, "user", "a", "", ""), (1, 1, "user", "a", "", ""), (2, 1, "user", "a", "", "")], SCHEMA)
    assert found(prefix_trie(table)) == expected({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert prefix_trie(table.limit(0)).count() == 0
