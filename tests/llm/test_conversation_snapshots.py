"""Collapse of conversation logs, compared with a search over all pairs."""

from __future__ import annotations

import random

from streamfeatures.llm import conversation_snapshots

TURNS = "conv_id long, turn int, role string, text string, position string"


def test_final_conversations_against_all_pairs(spark):
    # Made-up chat turns with few different texts, so that many conversations share beginnings.
    chance = random.Random(5)
    logged = {c: [(chance.choice(["user", None]), chance.choice(["a", "b", "", None])) for _ in range(chance.randrange(1, 6))] for c in range(400)}
    logged[900] = [("user", str(i)) for i in range(700)]
    logged[901] = logged[900][:520]
    rows = [(c, i * 3, *turn, "x") for c, turns in logged.items() for i, turn in enumerate(turns)]
    rows += chance.sample(rows, 200)
    chance.shuffle(rows)
    final = {
        c
        for c, turns in logged.items()
        if not any(o[: len(turns)] == turns and (len(o) > len(turns) or d < c) for d, o in logged.items() if d != c)
    }
    found = conversation_snapshots.final_conversations(spark.createDataFrame(rows, TURNS)).collect()
    told = sorted((r["conv_id"], r["position"], r["length"], r["role"], r["text"]) for r in found if r["conv_id"] == 900)
    assert told == [(900, i + 1, 700, "user", str(i)) for i in range(700)]
    got = {}
    for r in sorted(found, key=lambda r: (r["conv_id"], r["position"])):
        got.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert got == {c: logged[c] for c in final}


def test_rendered_table(spark, tmp_path):
    rows = [(1, 0, "user", "hi", "x"), (2, 0, "user", "hi", "x"), (2, 1, None, None, "x")]
    spark.createDataFrame(rows, TURNS).write.parquet(f"{tmp_path}/conversations.parquet")
    rendered = conversation_snapshots.rendered_conversations(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rendered] == [(2, 0, 1, 2, "<|user|>\nhi\n<||>\n\n")]
