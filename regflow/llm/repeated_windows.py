"""Word passages that were written before: every window of ``WINDOW`` words is counted by a rolling
hash, and windows that also start earlier merge into maximal intervals to remove.

1. Words become 64-bit numbers, and each window a Rabin-Karp polynomial of its words.
2. A task looks at a block of documents. A window that occurs again within the block is decided there,
   so however common a window is, a block passes on one occurrence.
3. The others are dealt to shares that fit in memory. Each share sorts its windows, and all but the
   earliest of equals are decided. The share follows from the least hash among the short groups of words
   in the window, which neighbouring windows mostly have in common: so they stay together, and what is
   decided of them is one row. Windows travel in packets, as a row for each would take several times
   their size. Where there are more shares than a block can fill packets for, packets are dealt
   again, ``FAN_OUT`` ways at a time.
4. What was decided for a document merges into intervals of words.

Earlier means a smaller key, or an earlier start in the same document. Documents without a key come
last; of several texts with one key, the order is that of a hash. Equal rows are one document, which is
reported as often as it is stored. Null texts have no words; a text shorter than a window loses
nothing. Other columns are ignored. Two windows of a corpus of 10^13 words share a hash by chance about
once in a million words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import Remembered, batches_of, mix, utf8_values, word_code

WINDOW = 20
BASE = 0x9E3779B97F4A7C15
GROUP = 4
# Windows that a task sorts at once, and bytes of text whose windows make one share.
BLOCK_WINDOWS = 1_000_000
SHARE_BYTES = 5_000_000
FAN_OUT = 1000

PACKET_DDL = "share long, known boolean, docs binary, counts binary, starts binary, routes binary, hashes binary"
PACKET = pa.schema([("share", pa.int64()), ("known", pa.bool_()), *((name, pa.binary()) for name in ("docs", "counts", "starts", "routes", "hashes"))])
DECIDED_DDL = "place long, code long, start int, end int"
DECIDED = pa.schema([("place", pa.int64()), ("code", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def window_hashes(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The hash of each ``window`` consecutive words. The polynomial of a long window is put together
    from those of its halves."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    total, done, power, width, rolled = None, 0, BASE, 1, words
    while True:
        if window & width:
            # ``total`` covers the first ``done`` words of a window, ``rolled`` the ``width`` after them.
            if total is None:
                total = rolled
            else:
                total = total[: len(rolled) - done] * np.uint64(power) + rolled[done:]
            done += width
        if done == window:
            return mix(total[: len(words) - window + 1])
        rolled = rolled[:-width] * np.uint64(power) + rolled[width:]
        power = power * power % 2**64
        width *= 2


def window_routes(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """A number for each window that follows from its words, and is mostly that of its neighbours."""
    groups = window_hashes(words, min(GROUP, window))
    wanted = window - min(GROUP, window) + 1
    least, width = groups, 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    count = len(words) - window + 1
    return (mix(np.minimum(least[:count], least[wanted - width :][:count])) >> np.uint64(32)).astype(np.uint32)


def _steps(numbers: np.ndarray) -> bytes:
    """32-bit numbers as the steps between them, all lowest bytes first: neighbours are nearly always
    alike, so Spark compresses most bytes away."""
    return np.diff(numbers.view(np.int32), prepend=np.int32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(steps: bytes) -> np.ndarray:
    each = np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T)
    return np.cumsum(each.view(np.int32).reshape(-1), dtype=np.int32)


class Windows:
    """Windows of several documents, in the order of documents and starts: for each its document, as an
    index into ``docs`` (rows of place and code), its start, route and hash."""

    def __init__(self, docs: np.ndarray, doc: np.ndarray, start: np.ndarray, route: np.ndarray, hashes: np.ndarray):
        self.docs, self.doc, self.start, self.route, self.hashes = docs, doc, start, route, hashes

    def at(self, index: np.ndarray) -> Windows:
        return Windows(self.docs, self.doc[index], self.start[index], self.route[index], self.hashes[index])

    def earliest(self) -> np.ndarray:
        """Whether no equal window lies before each one."""
        order = np.argsort(self.hashes, kind="stable")
        ordered = self.hashes[order]
        result = np.empty(len(order), bool)
        result[order] = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        return result

    def packets(self, shares: int, again: bool, known: bool = False) -> Iterator[tuple]:
        """The windows dealt by route, a packet for each share that gets any. Routes are sent on if there
        are shares to deal ``again``, and hashes unless the windows are known to have occurred before."""
        share = (self.route.astype(np.uint64) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(share, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(share[order])) + 1):
            mine = self.at(part)
            opens = np.flatnonzero(np.concatenate([[True], mine.doc[1:] != mine.doc[:-1]]))
            counts = np.diff(np.append(opens, len(part))).astype(np.int32)
            yield int(share[part[0]]), known, self.docs[mine.doc[opens]].tobytes(), counts.tobytes(), _steps(mine.start), _steps(mine.route) if again else b"", b"" if known else mine.hashes.tobytes()

    def runs(self, window: int) -> Iterator[tuple]:
        """(place, code, start, end) of the words that consecutive windows cover."""
        opens = np.flatnonzero(np.concatenate([[True], (np.diff(self.start) != 1) | (np.diff(self.doc) != 0)]))
        last = np.append(opens[1:], len(self.start)) - 1
        place, code = self.docs[self.doc[opens]].T.tolist()
        yield from zip(place, code, self.start[opens].tolist(), (self.start[last] + window).tolist())


def _opened(packets: list[dict]) -> Windows:
    """The windows of several packets. Equal rows of several blocks bring the same window more than once;
    it is kept once."""
    docs = np.concatenate([np.frombuffer(p["docs"], np.int64).reshape(-1, 2) for p in packets])
    docs, rank = np.unique(docs, axis=0, return_inverse=True)
    doc = np.repeat(rank.reshape(-1), np.concatenate([np.frombuffer(p["counts"], np.int32) for p in packets]))
    start = np.concatenate([_numbers(p["starts"]) for p in packets])
    route = np.concatenate([_numbers(p["routes"]) for p in packets]).view(np.uint32)
    hashes = np.concatenate([np.frombuffer(p["hashes"], np.uint64) for p in packets])
    _, order = np.unique(doc << 32 | start, return_index=True)
    # What the packets leave out isn't asked for.
    return Windows(docs, doc[order], start[order], *(column[order] if len(column) else np.zeros(len(order), column.dtype) for column in (route, hashes)))


def _deal_blocks(shares: int, again: bool, window: int, block: int) -> Callable:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Remembered(word_code)

        def sent(held: dict[tuple[int, int], np.ndarray]) -> Iterator[tuple]:
            docs = np.array(sorted(held), np.int64).reshape(-1, 2)
            words = [held[place, code] for place, code in docs.tolist()]
            sizes = [len(w) - window + 1 for w in words]
            whole = Windows(
                docs,
                np.repeat(np.arange(len(docs)), sizes),
                np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]),
                np.concatenate([window_routes(w, window) for w in words]),
                np.concatenate([window_hashes(w, window) for w in words]),
            )
            new = whole.earliest()
            yield from whole.at(new).packets(shares, again)
            if not new.all():
                yield from whole.at(~new).packets(shares, again, known=True)

        def rows() -> Iterator[tuple]:
            held: dict[tuple[int, int], np.ndarray] = {}
            size = 0
            for batch in batches:
                for place, code, text in zip(batch.column("place").to_pylist(), batch.column("code").to_pylist(), utf8_values(batch.column("text"))):
                    words = text.split()
                    if len(words) >= window:
                        held[place, code] = np.fromiter((codes[w] for w in words), np.uint64, len(words))
                        size += len(words)
                    if size >= block:
                        yield from sent(held)
                        held, size = {}, 0
            if held:
                yield from sent(held)

        yield from batches_of(rows(), PACKET, 200)

    return deal


def _deal_again(shares: int, again: bool, block: int) -> Callable:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            held: dict[bool, list[dict]] = {False: [], True: []}
            size = {False: 0, True: 0}
            for batch in batches:
                for packet in batch.to_pylist():
                    known = packet["known"]
                    held[known].append(packet)
                    size[known] += len(packet["starts"]) // 4
                    if size[known] >= block:
                        yield from _opened(held[known]).packets(shares, again, known)
                        held[known], size[known] = [], 0
            for known, packets in held.items():
                if packets:
                    yield from _opened(packets).packets(shares, again, known)

        yield from batches_of(rows(), PACKET, 200)

    return deal


def _judge(window: int) -> Callable:
    """All but the earliest of equal windows in one share, and those that were known to be."""

    def judge(share: pa.Table) -> pa.Table:
        packets = share.to_pylist()

        def rows() -> Iterator[tuple]:
            for known in (False, True):
                mine = [p for p in packets if p["known"] == known]
                if mine:
                    windows = _opened(mine)
                    old = windows if known else windows.at(~windows.earliest())
                    if len(old.start):
                        yield from old.runs(window)

        return pa.Table.from_batches(batches_of(rows(), DECIDED, 20_000), DECIDED)

    return judge


def intervals(found: list[dict]) -> list[tuple[int, int]]:
    """Maximal intervals of words from the stretches ``found``."""
    result: list[tuple[int, int]] = []
    for start, end in sorted((f["start"], f["end"]) for f in found):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for key, text, found in zip(batch.column("key").to_pylist(), utf8_values(batch.column("text")), batch.column("found").to_pylist()):
                words = text.split()
                spans = intervals(found or [])
                kept, at = [], 0
                for start, end in spans:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                yield key, len(words), [{"start": a, "end": b} for a, b in spans], b" ".join(kept)

    yield from batches_of(rows(), schema, 500)


def remove_repeated_windows(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, block: int = BLOCK_WINDOWS, share_bytes: int = SHARE_BYTES, fan_out: int = FAN_OUT
) -> DataFrame:
    """(``key``, ``n_words``, ``spans``, ``kept``) for each row of ``docs``: the number of words, the
    intervals of words that windows with an earlier occurrence cover, and the other words, joined by
    single spaces, as UTF-8. ``key`` is an integer column."""
    read = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    read = read.select("*", F.coalesce("key", F.lit(2**63 - 1)).alias("place"), F.xxhash64("key", "text").alias("code"))
    size = read.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shares = 1 + size // share_bytes
    dealt = min(shares, fan_out)
    packets = read.select("place", "code", "text").mapInArrow(_deal_blocks(dealt, dealt < shares, window, block), PACKET_DDL)
    while dealt < shares:
        packets = packets.repartition(dealt, "share")
        dealt = min(shares, dealt * fan_out)
        packets = packets.mapInArrow(_deal_again(dealt, dealt < shares, block), PACKET_DDL)
    decided = packets.groupBy("share").applyInArrow(_judge(window), DECIDED_DDL)
    found = decided.groupBy("place", "code").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    cut = read.join(found, ["place", "code"], "left").select("key", "text", "found")
    result = cut.mapInArrow(_cut, "key long, n_words long, spans array<struct<start:int,end:int>>, kept binary")
    return result.withColumnRenamed("key", key)
