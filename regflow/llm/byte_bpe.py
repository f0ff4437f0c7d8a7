"""Byte-level BPE over a table of texts, each distinct word encoded once.

1. A task cuts its texts at white space into words (the space before a word belongs to it) and
   numbers the distinct ones of each block of texts. The distinct words are dealt by their hash; the
   texts, as word numbers, come from a second reading, so that they are shuffled only once.
2. So all blocks' copies of a word meet in one task, which encodes it once.
3. Each block's token ids return to the texts' word numbers, and are put together by position.

The cuts are cuts of the tokenizer's split pattern too, so the ids are those of the whole text. A
word goes out once for each block however often it occurs, so frequent words weigh no more than
others, and a task holds one block of texts or one share of the distinct words.

Null and empty texts have no ids. Rows are kept as they are, repeated or without a key. Other columns
are ignored. ``docs`` must give the same rows when it is read again, as stored tables do.
"""

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import Remembered, batches_of

# How the tokenizer splits a text before it merges bytes; ids depend on it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_WORDS = 200_000  # distinct words of a block, at which it ends
SHARES = 256

_WORD = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
_PARTS = pa.schema([("block", pa.int64()), ("share", pa.int32()), ("n", pa.int64()), ("keys", pa.list_(pa.int64())), ("lengths", pa.binary()), ("body", pa.binary())])
_SPARK_PARTS = "block long, share int, n long, keys array<long>, lengths binary, body binary"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file, by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _narrow(numbers: np.ndarray) -> bytes:
    """Integers below 2**24, lowest bytes first, then the middle ones, then the highest: each kind
    compresses better on its own."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T[:3]
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def _widen(data: bytes, n: int) -> np.ndarray:
    numbers = np.zeros((n, 4), np.uint8)
    numbers[:, :3] = np.frombuffer(pa.decompress(data, 3 * n, codec="zstd", asbytes=True), np.uint8).reshape(3, n).T
    return numbers.reshape(-1).view("<u4")


def _split_blocks(parts):
    """Cut the task's texts into blocks, and give each block's rows as ``parts`` makes them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            vocabulary, keys, order = defaultdict(count().__next__), [], []
            numbers = None
            for batch in batches:
                if numbers is None and batch.num_rows:
                    numbers = count(batch.column("part")[0].as_py() << 32)
                for at in range(0, batch.num_rows, 200):
                    piece = batch.slice(at, 200)
                    for key, text in zip(piece.column("key").to_pylist(), piece.column("text").to_pylist()):
                        words = _WORD.findall(text or "")
                        keys.append(key)
                        order.append(np.fromiter(map(vocabulary.__getitem__, words), np.uint32, len(words)))
                        if len(vocabulary) >= BLOCK_WORDS:
                            yield from parts(next(numbers), keys, order, [w.encode() for w in vocabulary])
                            vocabulary, keys, order = defaultdict(count().__next__), [], []
            if keys:
                yield from parts(next(numbers), keys, order, [w.encode() for w in vocabulary])

        yield from batches_of(rows(), _PARTS, 64)

    return run


def _shares(words: list[bytes]) -> np.ndarray:
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(SHARES)).astype(np.uint8)


def _texts(block: int, keys: list, order: list[np.ndarray], words: list[bytes]) -> Iterator[tuple]:
    """One row with the texts. Words are numbered as they first occur, so first occurrences go as 0
    and the others as number + 1."""
    lengths = np.fromiter(map(len, order), np.uint32, len(order))
    sequence = np.concatenate(order)
    highest = np.maximum.accumulate(sequence)
    again = np.concatenate([[False], sequence[1:] <= highest[:-1]])[: len(sequence)]
    yield block, -1, block, keys, lengths.tobytes() + _shares(words).tobytes(), _narrow(np.where(again, sequence + 1, 0))


def _words(block: int, keys: list, order: list[np.ndarray], words: list[bytes]) -> Iterator[tuple]:
    """One row for each share of the distinct words."""
    share = _shares(words)
    by_share = np.argsort(share, kind="stable")
    ends = np.searchsorted(share[by_share], np.arange(SHARES + 1))
    for s in np.flatnonzero(np.diff(ends)):
        mine = [words[i] for i in by_share[ends[s] : ends[s + 1]]]
        sizes = np.fromiter(map(len, mine), np.uint32, len(mine))
        yield block, int(s), len(mine), None, _narrow(sizes), pa.compress(b"".join(mine), codec="zstd", asbytes=True)


def _encode_words(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        ids = Remembered(lambda word: np.array(encoder.encode_ordinary(word.decode()), "<u4").tobytes(), 200_000)

        def rows():
            for batch in batches:
                for r in batch.to_pylist():
                    ends = _widen(r["lengths"], r["n"]).cumsum().tolist()
                    body = pa.decompress(r["body"], ends[-1], codec="zstd", asbytes=True)
                    found = [ids[body[a:b]] for a, b in zip([0, *ends], ends)]
                    sizes = np.fromiter(map(len, found), np.uint32, len(found)) // 4
                    yield r["block"], r["share"], r["n"], None, _narrow(sizes), _narrow(np.frombuffer(b"".join(found), "<u4"))

        yield from batches_of(rows(), _PARTS, 64)

    return run


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts arrive by block, its texts first and then its words' ids by share."""
    schema = pa.schema([("key", pa.int64()), ("ids", pa.binary())])

    def blocks():
        held: list[dict] = []
        for batch in batches:
            for r in batch.to_pylist():
                if r["share"] < 0 and held:
                    yield held
                    held = []
                held.append(r)
        if held:
            yield held

    def rows():
        for texts, *shares in blocks():
            n = len(texts["keys"])
            lengths = np.frombuffer(texts["lengths"][: 4 * n], np.uint32)
            order = _widen(texts["body"], int(lengths.sum()))
            first = order == 0
            order -= 1
            order[first] = np.arange(np.count_nonzero(first))
            by_share = np.argsort(np.frombuffer(texts["lengths"][4 * n :], np.uint8), kind="stable")
            sizes = [_widen(s["lengths"], s["n"]) for s in shares]
            ids = np.concatenate([_widen(s["body"], int(z.sum())) for s, z in zip(shares, sizes)] or [np.empty(0, "<u4")])
            size, start = np.zeros((2, len(by_share)), np.int64)
            size[by_share] = np.concatenate(sizes or [np.empty(0, np.int64)])
            start[by_share] = size[by_share].cumsum() - size[by_share]
            at = 0
            for key, length in zip(texts["keys"], lengths.tolist()):
                words = order[at : at + length]
                at += length
                of = size[words]
                ends = of.cumsum()
                yield key, ids[np.repeat(start[words] - ends + of, of) + np.arange(ends[-1] if length else 0)].tobytes()

    yield from batches_of(rows(), schema, 500)


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``ids``) for each row: the text's token ids as little-endian unsigned 32-bit
    integers, without special tokens."""
    texts = docs.select(F.spark_partition_id().alias("part"), F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    words = texts.mapInArrow(_split_blocks(_words), _SPARK_PARTS).repartition("share")
    parts = words.mapInArrow(_encode_words(ranks), _SPARK_PARTS).union(texts.mapInArrow(_split_blocks(_texts), _SPARK_PARTS))
    return parts.repartition("block").sortWithinPartitions("block", "share").mapInArrow(_join_blocks, "key long, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "bytes") -> DataFrame:
    """``encoded`` with the bytes that ``ids`` stand for, from the table of token bytes (as large as
    the vocabulary). An id outside the vocabulary fails the job; null stays null."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token

    @F.pandas_udf("binary")
    def joined(column: pd.Series) -> pd.Series:
        return column.map(lambda x: None if x is None else b"".join(map(table.__getitem__, np.frombuffer(x, "<u4").tolist())))

    return encoded.withColumn(into, joined(ids))
