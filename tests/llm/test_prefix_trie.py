"""The prefix trie against one built in plain Python; conversations are made up for these tests."""

from __future__ import annotations

import collections
import hashlib

import numpy as np
import pytest

from ordersight.llm.prefix_trie import prefix_trie

TURN = "conv_id long, turn long, role string, text string, depth string, head int"


def made_up_turns():
    rng = np.random.default_rng(2)
    rows = []
    for conv in range(1, 120):
        for turn in range(int(rng.integers(1, 6))):
            text = "hello" if turn == 0 and conv % 3 else ["yes", "no", "", None, "naïve 🎉"][rng.integers(0, 5)]
            rows.append((conv, None if turn == 0 and conv % 2 else turn, [None, "user", "assistant"][turn % 3], text))
    rows += [(conv, t, "user", f"step {t}") for conv in (500, 501, 502) for t in range(40)]
    return rows + [(600, 0, "a", "bc"), (601, 0, "ab", "c"), (602, 0, "user", "long " * 20_000)]


def by_brute_force(rows, ids):
    told = {c: [] for c in ids}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        told[conv].append((role or "", text or ""))
    members = collections.defaultdict(list)
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    own = {node: (len(m) - 1) * len(node[-1][1]) if node else 0 for node, m in members.items()}
    children = collections.Counter(node[:-1] for node in members if node)
    found = set()
    for node, m in members.items():
        below = [x for x in members if x[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(c for c in m if len(told[c]) == len(node)))
        found.add((
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], sum(not children[x] for x in below),
            sum(own[x] for x in below), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("container_rows", [20_000, 10, 1])
def test_trie_matches_brute_force(spark, container_rows):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURN)
    silent = spark.createDataFrame([(700,), (3,)], "conv_id long")
    got = prefix_trie(turns, silent, container_rows).collect()
    want = by_brute_force(rows, {r[0] for r in rows} | {700})
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], TURN)).count() == 0
