"""The prefix tree of invented conversations against a walk over all of them."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from buyerlens.llm import conversation_trie
from buyerlens.llm.conversation_trie import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def walked(rows, extra=()) -> list[tuple]:
    said = defaultdict(list)
    for c, turn, role, text in sorted((r[:4] for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        said[c].append((role or "", text or ""))
    whole = {c: tuple(said[c]) for c in {*said, *extra}}
    nodes = {w[:d] for w in whole.values() for d in range(len(w) + 1)}
    members = {n: sorted(c for c, w in whole.items() if w[:len(n)] == n) for n in nodes}
    children = {n: [m for m in nodes if m and m[:-1] == n] for n in nodes}
    found = []
    for n in nodes:
        under = [m for m in nodes if m[:len(n)] == n]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in under if m)
        ends = ",".join(str(c) for c in members[n] if whole[c] == n)
        found.append((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]),
                      sum(not children[m] for m in under), saved, sha256(ends.encode()).hexdigest()))
    return sorted(found)


def tree(spark, rows, extra=None) -> list[tuple]:
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(7)
    ids = extra and spark.createDataFrame([(c,) for c in {*extra, *(r[0] for r in rows)}], "conv_id long")
    return sorted(map(tuple, prefix_tree(turns, ids).fillna(-1, ["parent_conv_id"]).collect()))


def conversations(count: int, seed: int):
    """Made-up turns of few words, so that many conversations share openings; some end early or lack a value."""
    chance = random.Random(seed)
    rows = []
    for c in range(count):
        for turn in range(chance.randint(1, 5)):
            text = chance.choice(["a b", "a  b c", "", None]) if turn else "hello there"
            rows.append((c * 40_000, turn or None, chance.choice(["user", None]), text))
    return rows


def test_shared_openings_ends_and_savings(spark):
    rows = conversations(80, 1) + [(None, 1, "user", "of no conversation")]
    assert tree(spark, rows, {5, 80_001}) == walked(rows, {5, 80_001})


def test_parents_of_few_nodes_are_joined_by_digest(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CROWDED", 4)
    rows = conversations(60, 2)
    assert tree(spark, rows) == walked(rows)


def test_no_conversations(spark):
    assert tree(spark, []) == []
