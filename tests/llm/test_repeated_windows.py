"""Removal of word passages that were written before, against brute force on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from regflow.llm.repeated_windows import remove_repeated_windows

RNG = np.random.default_rng(11)


def brute_force(rows: list[tuple], window: int) -> dict:
    """Result of each distinct row (key, text), whose order among equal keys is given."""
    seen, result = set(), {}
    for key, text in dict.fromkeys(rows):
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                gone[start : start + window] = True
            seen.add(passage)
        result[key, text] = (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g))
    return result


def words(n: int, kinds: int = 1000) -> str:
    return " ".join(f"w{i}" for i in RNG.integers(0, kinds, n))


def texts() -> list[tuple]:
    shared, line = words(40), words(6)
    made = [None, "", " \n\t ", "one two", words(50), shared, shared + " " + words(10), words(30) + "\x0b" + shared, "a " * 500, "a " * 30, words(2000, 2)]
    made += [words(15) + " " + line + " " + line + " " + line for _ in range(20)]
    made += [words(3) + " " + shared[: 20 * i] + " " + words(9) for i in range(10)]
    made += ["no break é x " * 9]
    return list(enumerate(made))


@pytest.mark.parametrize("sizes", [{}, {"block": 200, "share_bytes": 500, "fan_out": 3}])
def test_same_as_brute_force(spark, sizes):
    rows = texts()
    stored = rows + rows[3:8] + [(None, words(30)), (None, None)]
    table = spark.createDataFrame([(k, t, "x", 1) for k, t in stored], "doc_id long, text string, key string, code int").repartition(5)
    got = remove_repeated_windows(table, window=6, **sizes).collect()
    assert len(got) == len(stored)
    expected = brute_force(rows, 6)
    by_key = {}
    for r in got:
        figures = (r.n_words, sum(s.end - s.start for s in r.spans), bytes(r.kept))
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
        if r.doc_id is not None:
            assert by_key.setdefault(r.doc_id, figures) == figures
    assert by_key == {k: v for (k, _), v in expected.items()}
    assert any(n for _, n, _ in by_key.values())


def test_copies_without_an_id_come_last(spark):
    text = words(30)
    got = remove_repeated_windows(spark.createDataFrame([(None, text), (7, text)], "doc_id long, text string")).collect()
    assert {r.doc_id: len(r.kept) for r in got} == {7: len(text), None: 0}


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).collect() == []
