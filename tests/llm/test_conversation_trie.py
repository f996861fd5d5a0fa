from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from statusflow.llm import conversation_trie
from statusflow.llm.conversation_trie import number_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def _trie(spark, rows, silent=()):
    turns = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    ids = sorted({r[0] for r in rows} | set(silent))
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, prefix_trie(number_turns(turns), conversations).collect()), key=repr)


def _plain(rows, silent=()):
    """The same trie from nested prefixes held in memory."""
    turns = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    out = []
    for node, convs in members.items():
        depth = len(node)
        below = [k for k in members if k[:depth] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == depth)))
        children = sum(len(k) == depth + 1 for k in below)
        leaves = sum(not any(len(o) > len(k) and o[: len(k)] == k for o in below) for k in below)
        saved = sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below if k)
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), depth, parent, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def _chats(n, seed):
    # made up for the test: few different turns, so that beginnings are shared
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", None]), rng.choice(["é", "b", "", None])) for c in range(n) for t in range(rng.randrange(12))]


def test_trie_equals_one_held_in_memory(spark):
    rows = _chats(60, 3)
    assert _trie(spark, rows, silent=[-4, 900]) == _plain(rows, silent=[-4, 900])


def test_long_conversations_are_chained_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CHUNK", 2)
    rows = [(c, t, "user", str(t if t < 30 + c else -c)) for c in range(4) for t in range(40)]
    assert _trie(spark, rows) == _plain(rows)


def test_odd_rows(spark):
    assert _trie(spark, []) == []
    assert _trie(spark, [], silent=[3]) == _plain([], silent=[3])
    rows = [(1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (2, None, "", ""), (2, 5, "user", "x"), (2, 5, "b", "x")]
    assert _trie(spark, rows) == _plain(rows)
    # role and text do not run into each other
    assert len(_trie(spark, [(1, 0, "ab", "c"), (2, 0, "a", "bc")])) == 3


def test_ids_of_many_equal_conversations_are_hashed_in_order(spark):
    rows = [(c, 0, "user", "hello") for c in range(1, 25_000)]
    ends = {r[1]: r[-1] for r in _trie(spark, rows)}
    assert ends[1] == hashlib.sha256(",".join(map(str, range(1, 25_000))).encode()).hexdigest()
