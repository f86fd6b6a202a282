import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from pitlane.llm import conversation_trie as ct

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node int, depth string"


def plain_trie(rows, others=()):
    """All nodes, by walking every prefix of every conversation."""
    talks = {c: [] for c in others} | {r[0]: [] for r in rows}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        talks[row[0]].append((row[2] or "", row[3] or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
        ends[tuple(talks[c])].append(c)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        children = [found[x] for x in found if len(x) == len(node) + 1 and x[: len(node)] == node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        found[node] = {
            "conv_id": members[node][0],
            "depth": len(node),
            "parent_conv_id": members[node[:-1]][0] if node else None,
            "n_convs": len(members[node]),
            "n_children": len(children),
            "n_leaves": sum(x["n_leaves"] for x in children) or 1,
            "saved_tokens": (len(members[node]) - 1) * words + sum(x["saved_tokens"] for x in children),
            "ends_sha256": hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        }
    return sorted(tuple(x.values()) for x in found.values())


def made_up_turns(seed, conversations, longest):
    """Made-up conversations of few different turns, so that many share their beginnings."""
    rng = Random(seed)
    for c in range(conversations):
        for turn in range(rng.randrange(longest)):
            yield c * 97, turn, ("user", "assistant")[turn % 2], rng.choice(["yes", "no  it is\tnot", "yes", ""]), 1, "x"


@pytest.mark.parametrize("part_nodes, block_turns", [(500, 1024), (4, 3)])
def test_trie_equals_walking_all_prefixes(spark, monkeypatch, part_nodes, block_turns):
    monkeypatch.setattr(ct, "PART_NODES", part_nodes)
    monkeypatch.setattr(ct, "BLOCK_TURNS", block_turns)
    monkeypatch.setattr(ct.math, "isqrt", lambda n: 0)
    rows = [*made_up_turns(1, 150, 9), (5, None, None, None, 1, "x"), (5, 2, "user", "yes", 1, "x"), (6, 0, "", "", 1, "x")]
    rows += [(7, 3, "user", "again", 1, "x")] * 3 + [(8, k, "user", f"turn {k}", 1, "x") for k in range(40)]
    others = [(9,), (5,)]
    found = ct.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(others, "conv_id bigint"))
    assert sorted(map(tuple, found.collect())) == plain_trie(rows, [9, 5])


def test_no_conversations(spark):
    empty = spark.createDataFrame([(None, 1, "user", "no conversation", 1, "x")], SCHEMA)
    assert ct.prefix_trie(empty, empty).collect() == []


def test_roll_up_equals_adding_to_all_ancestors():
    rng = Random(3)
    for nodes in (1, 2, 3, 50, 400):
        for reach in (1, 3, nodes):
            parents = [-1] + [max(-1, k - rng.randint(1, reach)) for k in range(1, nodes)]
            weights = np.array([[rng.randrange(9), 1] for _ in parents])
            expected = np.zeros_like(weights)
            for node in range(nodes):
                at = node
                while at >= 0:
                    expected[at] += weights[node]
                    at = parents[at]
            assert (ct.roll_up(parents, weights) == expected).all()
