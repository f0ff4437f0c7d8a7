"""The tree of conversation beginnings against brute force, on turns made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from regflow.llm.conversation_tree import conversation_tree, numbered_turns

RNG = np.random.default_rng(13)
SCHEMA = "conv_id long, turn int, role string, text string, node string, part int"


def brute_force(rows: list[tuple], turnless: list[int]) -> list[tuple]:
    turns: dict[int, list] = {c: [] for c in turnless}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for said in members:
        if said:
            children[said[:-1]] += 1
    for said, convs in members.items():
        for depth in range(len(said) + 1):
            saved[said[:depth]] += (len(convs) - 1) * len(said[-1][1].encode()) if said else 0
            leaves[said[:depth]] += children[said] == 0
    return sorted(
        (min(convs), len(said), min(members[said[:-1]]) if said else None, len(convs), children[said], leaves[said], saved[said],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(said)).encode()).hexdigest())
        for said, convs in members.items()
    )


def rows() -> list[tuple]:
    made = []
    for conv in range(60):
        for turn in range(RNG.integers(1, 9)):
            made.append((conv, turn, "user" if turn % 2 else None, f"ø{RNG.integers(0, 2)}" if turn else "hello", "n", 1))
    made += [(100 + i // 40, i % 40, "user", "deep", "n", 1) for i in range(120)]
    # Turns without a number, repeated rows, equal numbers, and a row of no conversation.
    return made + [(200, None, "b", None, "n", 1), (200, None, "a", "x" * 5000, "n", 1), (201, 1, "a", "y", "n", 1), (201, 1, "a", "y", "n", 1), (None, 1, "a", "y", "n", 1)]


ROWS = rows()


@pytest.mark.parametrize("part_weight", [10, 10**6])
def test_same_as_brute_force(spark, part_weight):
    table = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    turnless = spark.createDataFrame([(300,), (5,), (None,)], "conv_id long")
    got = conversation_tree(numbered_turns(table), turnless, part_weight=part_weight).collect()
    assert sorted(map(tuple, got)) == brute_force(ROWS, [300, 5])


def test_no_conversations(spark):
    assert conversation_tree(numbered_turns(spark.createDataFrame([], SCHEMA))).collect() == []
