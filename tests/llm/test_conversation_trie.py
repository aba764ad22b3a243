"""The conversation trie against a version that lists all members of all prefixes. All turns are made up."""

import collections
import hashlib
import random
import re

from riskloom.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected_nodes(conversations):
    """The nodes of {conv_id: [(role, text), ...]}."""
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, nodes = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        ids, below = members[prefix], children[prefix]
        words = len(re.findall(r"[^ \t-\r]+", prefix[-1][1])) if prefix else 0
        leaves[prefix] = sum(leaves[child] for child in below) or 1
        saved[prefix] = sum(saved[child] for child in below) + (len(ids) - 1) * words
        ends = ",".join(str(each) for each in sorted(ids) if len(conversations[each]) == len(prefix))
        nodes.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(below),
                      leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


def rows_of(conversations):
    return [(conv_id, at, role, text, "extra") for conv_id, turns in conversations.items() for at, (role, text) in enumerate(turns)]


def test_nodes_equal_those_of_all_prefixes(spark):
    rng = random.Random(3)
    conversations = {at: [(rng.choice(["user", "assistant"]), rng.choice(["a b", "c"])) for _ in range(rng.randint(1, 6))]
                     for at in range(200)}
    opening = [("user", f"turn {at}") for at in range(150)]
    conversations |= {500 + at: opening[:size] + [("user", "end")] for at, size in enumerate((7, 8, 9, 63, 64, 65, 150, 150))}
    conversations |= {5000: [], 9001: []}
    turns = spark.createDataFrame(rows_of(conversations), TURNS).repartition(5)
    ids = spark.createDataFrame([(each,) for each in conversations], "conv_id long")
    assert sorted((tuple(row) for row in conversation_trie(turns, ids).collect()), key=str) == expected_nodes(conversations)


def test_long_conversation_is_numbered_in_parts(spark):
    conversations = {1: [("user", str(at % 7)) for at in range(2500)], 2: [("user", str(at % 7)) for at in range(2100)]}
    nodes = conversation_trie(spark.createDataFrame(rows_of(conversations), TURNS))
    assert sorted((tuple(row) for row in nodes.collect()), key=str) == expected_nodes(conversations)


def test_odd_turns(spark):
    rows = [(1, 5, "user", "last", ""), (1, None, None, None, ""), (1, 2, "user", "b", ""), (1, 2, "user", "b", ""), (1, 2, "user", "a", ""),
            (2, None, "", "", ""), (None, 1, "user", "no conversation", "")]
    same = {1: [("", ""), ("user", "a"), ("user", "b"), ("user", "b"), ("user", "last")], 2: [("", "")]}
    nodes = conversation_trie(spark.createDataFrame(rows, TURNS))
    assert sorted((tuple(row) for row in nodes.collect()), key=str) == expected_nodes(same)
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
