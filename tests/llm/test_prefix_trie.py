"""The prefix tree against a plain dictionary of all beginnings, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlens.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations):
    members, children, found = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in sorted(members, key=len, reverse=True):
        below = [found[child] for child in children[node]]
        words = len(node[-1][1].split()) if node else 0
        ends = ",".join(str(conv) for conv in sorted(members[node]) if len(conversations[conv]) == len(node))
        found[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                       sum(child[5] for child in below) or 1, (len(members[node]) - 1) * words + sum(child[6] for child in below),
                       hashlib.sha256(ends.encode()).hexdigest())
        if node:
            children[node[:-1]].append(node)
    return sorted(found.values(), key=str)


@pytest.mark.parametrize("shard", [3, 10_000])
def test_tree_matches_a_plain_one(spark, monkeypatch, shard):
    """Small shards make shared paths meet over several levels; a third of all conversations are equal."""
    monkeypatch.setattr(prefix_trie, "SHARD_PATHS", shard)
    monkeypatch.setattr(prefix_trie, "FEW_PATHS", shard)
    choose = random.Random(5)
    conversations = {n: [(choose.choice(["user", "assistant"]), choose.choice(["a b", "c", "", "d e f"])) for _ in range(choose.randint(0, 5))]
                     if n % 3 else [("user", "same words")] * 3 for n in range(300)}
    conversations[1000] = [("user", f"word {n}") for n in range(400)]
    rows = [(conv, n, *turn, "") for conv, turns in conversations.items() for n, turn in enumerate(turns)]
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert sorted(map(tuple, found), key=str) == plain_tree(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None, ""), (1, 5, "user", "x", ""), (2, 0, "", "", ""), (2, 1, "user", "x", ""), (None, 0, "", None, "")]
    found = {(r.depth, r.conv_id): r for r in prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(found) == {(0, 1), (1, 1), (2, 1)} and found[1, 1].n_convs == 3 and found[2, 1].saved_tokens == 1
    assert found[2, 1].ends_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
