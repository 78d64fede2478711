"""The conversation trie against a plain one built from dictionaries; turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from icehouse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(rows: list[tuple], ids: set[int]) -> dict:
    conversations = {i: [] for i in ids}
    for key, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        conversations[key].append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(list)
    for key in sorted(conversations):
        turns = conversations[key]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        under = [below[child] for child in children[node]]
        below[node] = (sum(u[0] for u in under) or 1, own + sum(u[1] for u in under))
    return {
        (held[0], len(node)): (members[node[:-1]][0] if node else None, len(held), len(children[node]), *below[node])
        for node, held in members.items()
    }


def measured(trie) -> dict:
    rows = trie.nodes.collect()
    found = {
        (r["conv_id"], r["depth"]): (r["parent"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_chars"]) for r in rows
    }
    assert len(found) == len(rows)
    return found


def grown(seed: int) -> list[tuple]:
    """Conversations that branch from each other, with copies, odd turns and a very long pair."""
    rng = random.Random(seed)
    talks: list[list[tuple]] = [[]]
    for _ in range(60):
        start = rng.choice(talks)
        talks.append(start[: rng.randint(0, len(start))] + [(rng.choice(["user", None]), rng.choice("abc") * rng.randint(0, 3)) for _ in range(rng.randint(0, 4))])
    talks += [[("user", str(i)) for i in range(1200)]] * 2
    return [(i, None if t == 0 and i % 7 == 0 else t, *turn, "x") for i, talk in enumerate(talks) for t, turn in enumerate(talk)]


# Few cells let many single beginnings through to the exact grouping.
@pytest.mark.parametrize("max_cells", [8, 1 << 28])
def test_trie_equals_a_plain_one(spark, max_cells):
    rows = grown(5)
    ids = {r[0] for r in rows} | {900, 901}
    turns = spark.createDataFrame(rows, SCHEMA)
    everyone = spark.createDataFrame([(i,) for i in sorted(ids)] + [(900,), (None,)], "conv_id bigint")
    trie = prefix_trie(turns, everyone, max_cells=max_cells)
    assert measured(trie) == plain_trie(rows, ids)
    assert sorted(r["key"] for r in trie.ends.collect()) == sorted(ids)


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert measured(prefix_trie(nothing)) == {}
    silent = spark.createDataFrame([(4,), (2,)], "conv_id bigint")
    assert measured(prefix_trie(nothing, silent)) == {(2, 0): (None, 2, 0, 1, 0)}
