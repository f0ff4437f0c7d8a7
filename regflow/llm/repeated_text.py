"""Long byte strings that occur more than once, found by naming sampled suffixes.

Like a difference cover, a sample of positions stands for all suffixes: any two equal strings of
``LENGTH`` bytes hold sampled positions at the same offset. Here the text itself chooses them. For
each start, the sampled position is the one with the least 16-byte hash among the next ``WINDOW``,
the last of equals. It needs one position in about 130, where a cover by remainders takes so many
that their names outweigh the texts.

1. Each sampled position is named by the bytes after it that all its starts share. Names that occur
   once end here, and so do the texts that have no others.
2. The starts before a sampled position are named in zones of ``ZONE``. If the string around a whole
   zone repeats, so does each of its starts; if the string that its starts share doesn't, none does.
3. Only zones between the two, at the ends of repeated passages, have each start named by its own
   ``LENGTH`` bytes.

Names are 128-bit hashes of the bytes. Every byte of a repeated string is marked, in all places where
it occurs. Strings don't cross texts.

Null and empty texts have no bytes. Rows are reported as they are, repeated or without a key; a
repeated row is a copy of the other. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import batches_of, mix, staged, utf8_values

LENGTH = 400
GRAM = 16
WINDOW = 256
ZONE = 32


def sampled_positions(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, first start, last start) for each sampled position; its starts are consecutive."""
    starts = len(text) - LENGTH + 1
    if starts <= 0:
        return (np.empty(0, np.int64),) * 3
    eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), 8)
    eight = np.ascontiguousarray(eight[: starts + WINDOW + GRAM - 9]).view(np.uint64).reshape(-1)
    grams = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:])
    # The hash above the position counted backwards, so that the least is the last of equals.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - np.arange(len(grams), dtype=np.uint64))
    width = 1
    while width < WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    at = (np.uint64(0xFFFFFFFF) - (least[:starts] & np.uint64(0xFFFFFFFF))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return at[first], first, np.concatenate([first[1:], [starts]]) - 1


def _name(text: bytes, start: int, end: int, zone: int = 0) -> bytes:
    return xxhash.xxh3_128_digest(text[start:end], zone)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("name", pa.int64()), ("code", pa.int64()), ("at", pa.int32())])

    def rows():
        for batch in batches:
            for code, text in zip(batch.column("code").to_pylist(), utf8_values(batch.column("text"))):
                for at in sampled_positions(text)[0].tolist():
                    yield xxhash.xxh3_64_intdigest(text[at : at + LENGTH - WINDOW + 1]) - (1 << 63), code, at

    yield from batches_of(rows(), schema, 20_000)


def _zones(at: int, first: int, last: int) -> Iterator[tuple[int, int, int]]:
    """(number, first start, last start) of the zones before a sampled position. They are counted
    backwards from it, so equal strings have equal zones."""
    for zone in range((at - last) // ZONE, (at - first) // ZONE + 1):
        yield zone, max(first, at - (zone + 1) * ZONE + 1), min(last, at - zone * ZONE)


def _name_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("shared", pa.binary()), ("whole", pa.binary()), ("code", pa.int64()), ("low", pa.int32()), ("high", pa.int32())])

    def rows():
        for batch in batches:
            for code, text, wanted in zip(batch.column("code").to_pylist(), utf8_values(batch.column("text")), batch.column("places").to_pylist()):
                wanted = set(wanted)
                for at, first, last in zip(*(x.tolist() for x in sampled_positions(text))):
                    if at in wanted:
                        for zone, low, high in _zones(at, first, last):
                            begin, end = at - (zone + 1) * ZONE + 1, at - zone * ZONE
                            # A zone cut short by the text's ends has no string around it all.
                            whole = _name(text, begin, end + LENGTH, zone) if begin >= 0 and end + LENGTH <= len(text) else None
                            yield _name(text, end, begin + LENGTH, zone), whole, code, low, high

    yield from batches_of(rows(), schema, 10_000)


def _name_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("name", pa.binary()), ("code", pa.int64()), ("start", pa.int32())])

    def rows():
        for batch in batches:
            for code, text, zones in zip(batch.column("code").to_pylist(), utf8_values(batch.column("text")), batch.column("zones").to_pylist()):
                for zone in zones:
                    for start in range(zone["low"], zone["high"] + 1):
                        yield _name(text, start, start + LENGTH), code, start

    yield from batches_of(rows(), schema, 10_000)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("code", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])

    def rows():
        for batch in batches:
            for code, text, found in zip(batch.column("code").to_pylist(), utf8_values(batch.column("text")), batch.column("found").to_pylist()):
                spans: list[list[int]] = []
                for low, high in sorted((f["low"], f["high"] + LENGTH) for f in found):
                    if spans and low <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], high)
                    else:
                        spans.append([low, high])
                ends = [0, *(end for _, end in spans)]
                kept = b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(text)]))
                yield code, [{"start": a, "end": b} for a, b in spans], kept

    yield from batches_of(rows(), schema, 500)


def repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_bytes``, ``text_sha256``, ``spans``, ``kept``) for each row: size and digest of the
    whole text, the maximal runs of bytes that repeated strings cover, and the remaining bytes;
    ``kept`` is null where all remain."""
    read = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("code", F.xxhash64("key", "text"))
    long = read.filter(F.octet_length("text") >= LENGTH).select("code", "text")
    names = staged(long.mapInArrow(_sample, "name long, code long, at int"), "sampled-names")
    again = names.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("name")
    places = names.join(again, "name").groupBy("code").agg(F.collect_set("at").alias("places"))
    suspects = staged(long.join(places, "code"), "suspect-texts")

    zones = staged(suspects.mapInArrow(_name_zones, "shared binary, whole binary, code long, low int, high int"), "zones")
    whole = zones.filter("whole IS NOT NULL").groupBy("whole").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("whole", F.lit(True).alias("repeats"))
    # From here on, whole strings are only told apart among those with the same shared one.
    repeated = F.when(F.col("repeats"), F.xxhash64("whole")).alias("whole")
    judged = staged(zones.join(whole, "whole", "left").select("shared", repeated, "code", "low", "high", "repeats"), "judged-zones")
    # A zone whose own string doesn't repeat may still share starts with others. Of each string that
    # repeats, one copy is enough to meet them.
    ones = judged.filter("repeats").groupBy("shared", "whole").agg(F.min(F.struct("code", "low", "high")).alias("z")).select("shared", "z.code", "z.low", "z.high")
    open_zones = judged.filter("repeats IS NULL").select("shared", "code", "low", "high")
    met = open_zones.groupBy("shared").agg(F.count(F.lit(1)).alias("n_open"))
    mixed = met.join(ones.groupBy("shared").agg(F.count(F.lit(1)).alias("n_ones")), "shared", "left").filter("n_open + coalesce(n_ones, 0) > 1").select("shared")
    close = open_zones.union(ones).join(mixed, "shared").groupBy("code").agg(F.collect_set(F.struct("low", "high")).alias("zones"))
    starts = staged(suspects.select("code", "text").join(close, "code").mapInArrow(_name_starts, "name binary, code long, start int"), "starts")
    twice = starts.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("name")
    single = starts.join(twice, "name").select("code", F.col("start").alias("low"), F.col("start").alias("high"))

    found = judged.filter("repeats").select("code", "low", "high").union(single).groupBy("code").agg(F.collect_set(F.struct("low", "high")).alias("found"))
    cut = suspects.select("code", "text").dropDuplicates(["code"]).join(found, "code").mapInArrow(_cut, "code long, spans array<struct<start:int,end:int>>, kept binary")
    sizes = read.select("key", "code", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    return sizes.join(cut, "code", "left").select(F.col("key").alias(key), "n_bytes", "text_sha256", "spans", "kept")
