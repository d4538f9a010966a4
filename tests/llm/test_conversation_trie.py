"""The trie of made-up conversations against one built opening by opening."""

import hashlib
import os
import random

import numpy as np
import pytest

from tripleframe.llm import conversation_trie as trie


def brute_trie(talks):
    """``talks``: conv_id -> list of (role, text)."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = {}
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(talks[c]) == len(path)))
        nodes[min(convs), len(path)] = (
            min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:len(p)] == p and len(q) == len(p) + 1 for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def result(frame):
    rows = frame.collect()
    assert frame.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(nodes) == len(rows)
    return nodes


@pytest.mark.parametrize("shard_turns", [1 << 20, 9, 3])
def test_trie_equals_brute_force(spark, shard_turns):
    rng = random.Random(shard_turns)
    talks = {c: [(rng.choice(["user", "", "system"]), rng.choice(["", "hi", "hello there"])) for _ in range(rng.choice([0, 1, 2, 3, 7]))]
             for c in range(60)}
    for c in range(60, 100):  # one conversation many times, and extensions of it
        talks[c] = [("user", "hi"), ("user", "hi"), ("assistant", "ok")][:3 if c % 5 else 2]
    talks[300] = [("user", "on")] * 150
    rows = [(c, None if t == 0 else t, role or None, text or None, "clash") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "clash"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    assert result(trie.conversation_trie(turns, ids, shard_turns)) == brute_trie(talks)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert result(trie.conversation_trie(none)) == {}
    ids = spark.createDataFrame([(7,), (5,)], "conv_id long")
    assert result(trie.conversation_trie(none, ids)) == brute_trie({7: [], 5: []})


@pytest.mark.parametrize("slab", [1, 2, 5])
def test_order_of_conversations_that_need_several_matrices(monkeypatch, slab):
    monkeypatch.setattr(trie, "SLAB", slab)
    rng = np.random.default_rng(slab)
    paths = [rng.integers(1, 3, rng.integers(0, 9)).tolist() for _ in range(300)]
    lengths, convs = np.array([len(p) for p in paths]), rng.permutation(300)
    starts, ids = np.cumsum(lengths) - lengths, np.array(sum(paths, []))
    order = trie.sequence_order(ids, starts, lengths, convs)
    ranked = sorted((p, c) for p, c in zip(paths, convs.tolist()))
    assert [(paths[i], convs[i]) for i in order] == ranked
    shared = trie.shared_turns(ids, starts[order], lengths[order]).tolist()
    assert shared[1:] == [len(os.path.commonprefix([a, b])) for (a, _), (b, _) in zip(ranked, ranked[1:])]
