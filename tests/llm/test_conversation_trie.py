"""The prefix tree against one built by listing every beginning."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from streamfeatures.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string, text:string>>, depth int, path string"


def listed(conversations):
    """The nodes as sorted tuples, from every beginning of every conversation."""
    told = [(i, tuple((r or "", t or "") for r, t in (turn or (None, None) for turn in turns or []))) for i, turns in conversations if i is not None]
    members, children = defaultdict(list), defaultdict(list)
    for i, turns in told:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((i, len(turns)))
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        ids = [i for i, _ in members[path]]
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = (len(ids) - 1) * len(path[-1][1]) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
        parent = min(i for i, _ in members[path[:-1]]) if path else None
        ends = ",".join(str(i) for i, length in sorted(members[path]) if length == len(path))
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(path), parent, len(ids), len(children[path]), leaves[path], saved[path], digest))
    return sorted(rows, key=str)


def nodes(spark, conversations, **options):
    frame = spark.createDataFrame([(i, turns, 1, "x") for i, turns in conversations], SCHEMA)
    return sorted((tuple(r) for r in conversation_trie.prefix_nodes(frame, **options).collect()), key=str)


@pytest.mark.parametrize("run_sequences", [4, 37, 4096])
def test_nodes_of_made_up_conversations(spark, run_sequences):
    source = random.Random(run_sequences)
    turns = [("user", "a"), ("user", "b€"), ("bot", "a"), ("", "user:a"), ("user", "😀😀")]
    conversations = [(i, [source.choice(turns) for _ in range(source.randint(0, 6))]) for i in range(600)]
    assert nodes(spark, conversations, run_sequences=run_sequences) == listed(conversations)


def test_copies_over_many_id_blocks(spark):
    same = [("user", "hello")]
    conversations = [(i * 1500, same) for i in range(50)] + [(-3, same + same), (5, [])]
    assert nodes(spark, conversations) == listed(conversations)


def test_nulls_repeats_and_long_conversations(spark):
    conversations = [
        (1, None), (2, []), (3, [None]), (4, [(None, None)]), (5, [("", "")]), (5, [("", "")]), (None, [("user", "lost")]),
        (6, [("user", "x")] * 3000), (7, [("user", "x")] * 2999 + [("user", "y" * 100_000)]),
    ]
    assert nodes(spark, conversations) == listed(conversations)


def test_no_conversations(spark):
    assert nodes(spark, []) == []
