"""Runs: stretches of a text that repeat the same words with a fixed period.

A run is a stretch of consecutive words, at least ``SHORTEST`` long and at least twice its period, whose
words ``period`` apart are equal, which no neighbouring word extends and which has no smaller period.

Two suffixes of the text that begin ``d`` words apart and share at least ``d`` words cover a stretch
with period ``d``. To find them, suffixes are united into classes by decreasing length of the prefix
that they share. A class keeps its positions in order, and when two classes meet, only positions that
become neighbours are looked at: one in between would mean a smaller period. Each run shows up once
as the pair that begins where it begins.

The shared prefixes of interest have ``SHORTEST`` / 2 words or more, so most texts are done once their
windows of that length prove to be different. Texts are read one by one, each by a single task, with
about 200 bytes of memory for each word of a repetitive text.

Null and empty texts have no words and no runs. Equal rows get equal results. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import Remembered, batches_of, utf8_values, word_code
from regflow.llm.repeated_windows import window_hashes

SHORTEST = 12
SHARED = SHORTEST // 2
RUNS = "array<struct<start:int,length:int,period:int>>"


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The number of smaller distinct keys, for each key."""
    return np.unique(keys, return_inverse=True)[1].reshape(-1)


def shared_prefixes(words: np.ndarray, least: int = SHARED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(length, one, other): neighbours among the sorted suffixes of ``words`` that share ``least`` words or
    more, and how many they share."""
    n = len(words)
    # levels[k] ranks the suffixes by their first 2**k words; a suffix that has ended ranks first.
    levels = [np.append(_ranks(words) + 1, 0)]
    width = 1
    while levels[-1].max() < n:
        after = np.append(levels[-1][width:], np.zeros(min(width, n + 1), np.int64))[:n]
        levels.append(np.append(_ranks(levels[-1][:n] * (n + 1) + after) + 1, 0))
        width *= 2
    order = np.argsort(levels[-1][:n])
    one, other = order[:-1], order[1:]
    length = np.zeros(n - 1, np.int64)
    for k in reversed(range(len(levels))):
        length += (levels[k][one + length] == levels[k][other + length]) * 2**k
    far = length >= least
    return length[far], one[far], other[far]


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start, then period. ``words`` are numbers, equal for equal
    words."""
    windows = np.sort(window_hashes(words, SHARED))
    if not (windows[1:] == windows[:-1]).any():
        return []
    length, one, other = shared_prefixes(words)
    order = np.argsort(-length, kind="stable")
    words = words.tolist()
    classes: dict[int, list[int]] = {}
    joined: dict[int, int] = {}

    def class_of(position: int) -> int:
        path = []
        while position in joined:
            path.append(position)
            position = joined[position]
        joined.update(dict.fromkeys(path, position))
        return position

    found = []
    for shared, a, b in zip(length[order].tolist(), one[order].tolist(), other[order].tolist()):
        a, b = class_of(a), class_of(b)
        large, small = classes.pop(a, [a]), classes.pop(b, [b])
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        joined[b] = a
        classes[a] = large
        if len(small) * 16 < len(large):
            for position in small:
                insort(large, position)
        else:
            large += small
            large.sort()
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            # Neighbours that were in one class before have met at a longer prefix.
            before = large[at - 1] if at and not (i and large[at - 1] == small[i - 1]) else None
            after = large[at + 1] if at + 1 < len(large) and not (i + 1 < len(small) and large[at + 1] == small[i + 1]) else None
            for start, again in ((before, position), (position, after)):
                if start is None or again is None:
                    continue
                period = again - start
                if period <= shared and period + shared >= SHORTEST and (start == 0 or words[start - 1] != words[again - 1]):
                    found.append((start, period + shared, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, found: list[tuple[int, int, int]]) -> list:
    """``words`` without those that a run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in found):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())])
    schema = pa.schema([("key", pa.int64()), ("runs", pa.list_(run)), ("kept", pa.binary())])
    codes = Remembered(word_code)

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), utf8_values(batch.column("text"))):
                words = text.split()
                found = runs(np.fromiter((codes[w] for w in words), np.uint64, len(words)))
                yield key, [dict(zip(("start", "length", "period"), r)) for r in found], b" ".join(without_repeats(words, found))

    yield from batches_of(rows(), schema, 500)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``runs``, ``kept``) for each row: the runs of its words, by start, then period, and as
    UTF-8 the words that no run repeats, joined by single spaces. ``key`` is an integer column."""
    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return read.mapInArrow(_find, f"key long, runs {RUNS}, kept binary").withColumnRenamed("key", key)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each row of :func:`periodic_runs` the number of runs, the longest one (of equals the first, then
    that of the smallest period), and digests of all runs and of the words kept."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    named = found.withColumn("longest", longest)
    length, period = F.col("longest.length").cast("long"), -F.col("longest.shorter").cast("long")
    return named.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before").cast("long")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
