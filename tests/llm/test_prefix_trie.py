"""The trie of conversation openings against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from termsight.llm import prefix_trie as trie


def nodes_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, totals = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        own = totals[node]
        own[1] = own[1] or 1
        if node:
            own[2] += (len(members[node]) - 1) * len(node[-1][1].encode())
            above = totals[node[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + own[1], above[2] + own[2]
    ending = {n: ",".join(str(c) for c in m if len(conversations[c]) == len(n)) for n, m in members.items()}
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), *totals[n], hashlib.sha256(ending[n].encode()).hexdigest())
        for n, m in members.items()
    }


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: most share one opening, many are equal, one is long, and ids are far apart."""
    said = [("user", "Hello"), ("assistant", "Good morning, é"), ("user", "A ferry?"), ("", ""), ("user", "")]
    chats = {i * 70_001: [said[0], *(said[(i >> k) % 5] for k in range(i % 6))] for i in range(300)}
    return chats | {-5: [], 7: [], 8: said * 40, 9: said * 39}


@pytest.mark.parametrize("top_nodes", [2, 40, 10_000])
def test_the_trie_equals_one_built_in_memory(spark, conversations, monkeypatch, top_nodes):
    monkeypatch.setattr(trie.SpillingQueue.__init__, "__defaults__", (20,))
    rows = [(c, k, r or None, t or None, 0) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert {tuple(r) for r in trie.prefix_trie(turns, ids, top_nodes).collect()} == nodes_of(conversations)


def test_odd_turns(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    # A turn without a number comes first, and a repeated row is a repeated turn.
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (3, 1, "user", "b"), (3, 1, "user", "b"), (None, 0, "user", "x")]
    chats = {1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "b")], 3: [("user", "b")] * 2}
    assert {tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()} == nodes_of(chats)


def test_a_queue_that_spills_keeps_the_order():
    queue, numbers = trie.SpillingQueue(limit=7), [(i * 37) % 101 for i in range(100)]
    for i in numbers:
        queue.push((i, "row"))
    assert [queue.pop()[0] for _ in numbers] == sorted(numbers)
    assert queue.least() is None
