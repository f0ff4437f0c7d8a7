"""Periodic runs against brute force on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from regflow.llm.periodic_runs import SHORTEST, periodic_runs, run_digests, runs

RNG = np.random.default_rng(12)


def brute_force(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(SHORTEST, 2 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("kinds", [1, 2, 3, 5])
def test_runs_of_random_words(kinds):
    for _ in range(200):
        words = RNG.integers(0, kinds, RNG.integers(0, 60))
        words = np.concatenate([words, np.resize(RNG.integers(0, 9, RNG.integers(1, 15)), RNG.integers(0, 50))])
        assert runs(words.astype(np.uint64)) == brute_force(words.tolist())


def test_texts_keep_the_first_period_of_each_run(spark):
    texts = [None, "", " \n", "la " * 11, "la " * 12, "x " + "é b\tc\n" * 5 + "d", "long " * 30_000, "one two three"]
    table = spark.createDataFrame([*((i, t, "k") for i, t in enumerate(texts)), (None, "la " * 12, "k")], "doc_id long, text string, key string")
    got = {r.doc_id: r for r in periodic_runs(table).collect()}
    assert {i: [tuple(run) for run in r.runs] for i, r in got.items() if r.runs} == {4: [(0, 12, 1)], 5: [(1, 15, 3)], 6: [(0, 30_000, 1)], None: [(0, 12, 1)]}
    assert {i: bytes(r.kept).decode() for i, r in got.items()} == {
        0: "", 1: "", 2: "", 3: " ".join(["la"] * 11), 4: "la", 5: "x é b c d", 6: "long", 7: "one two three", None: "la"
    }
    assert periodic_runs(table.limit(0)).collect() == []


def test_digests_name_the_longest_run(spark):
    table = spark.createDataFrame([(1, "a " * 12 + "z " + "b c " * 6), (2, "short")], "doc_id long, text string")
    first, second = run_digests(periodic_runs(table)).orderBy("doc_id").collect()
    assert first[1:6] == (2, 0, 12, 1, 12_000)
    assert second[1:6] == (0, None, None, None, None)
