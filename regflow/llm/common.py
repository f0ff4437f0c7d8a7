"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.session import cut_lineage

# Distinct words a task remembers before it starts afresh; bounds a Python worker's memory.
REMEMBERED_WORDS = 400_000


class Remembered(dict):
    """Results of ``make`` by key, each computed on first use; forgets all when full."""

    def __init__(self, make: Callable, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.make = make
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def word_code(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_values(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the checkpoint folder and read back: computed once, and a lost
    executor costs no more than a file read."""
    return cut_lineage(df, df.sparkSession, name)


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled rows in hash order, as (key, label). The bound keeps what is
    fitted on the driver, and what is broadcast to find the rows' texts, at a fixed size."""
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
    return (
        known.groupBy(F.col(key).alias("key"))
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_rows)
    )


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows gathered into Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
