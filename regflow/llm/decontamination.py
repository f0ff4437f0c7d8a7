"""Benchmark passages in training documents, found by spaced seeds.

Texts are compared word by word, ignoring case and punctuation. A seed is the hash of eight
neighbouring words of which a fixed mask leaves two out, so a seed still matches when those two
differ. Several masks leave out different places.

1. The seeds of all benchmark texts set bits of a filter of fixed size, which every task receives.
   It only spares work: seeds that pass it by chance fail the join.
2. Documents whose seeds pass it are joined with the benchmark's seeds. A shared seed says which
   passage may stand where in the document.
3. There the passage is laid over the document word by word. They overlap if a stretch of at least
   ``MIN_WORDS`` words (or the whole passage, if shorter) has four words in five in common, its first
   and last among them.

A passage of fewer than eight words has no seed and is never found. Null and empty texts, and
passages or documents without a key, match nothing. A document holding several passages, or one of
them repeatedly, is one row. Repeated rows of a document count once. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import Remembered, batches_of, mix, staged, word_code

MASKS = ("11101101", "11011011", "10110111")
SPAN = 8
MIN_WORDS = 13
ALIKE = 0.8
FILTER_BITS = 24

_NOT_WORD = re.compile(r"[\W_]+")


def _letters_code(chunk: str) -> int:
    """Code of the chunk without case and punctuation; 0 if nothing is left."""
    letters = _NOT_WORD.sub("", chunk.lower())
    return word_code(letters.encode()) | 1 if letters else 0


def _seeds(codes: np.ndarray, mask: int) -> np.ndarray:
    n = len(codes) - SPAN + 1
    h = np.full(n, mask + 1, np.uint64)
    for k, used in enumerate(MASKS[mask]):
        if used == "1":
            h = mix(h * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n])
    return h


def _words(text: str | None, codes: Remembered) -> np.ndarray:
    chunks = (text or "").split()
    found = np.fromiter(map(codes.__getitem__, chunks), np.uint64, len(chunks))
    return found[found != 0]


def _find_seeds(passes: np.ndarray | None):
    """Rows (key, words, seeds, places) of texts with seeds; with a filter, of those that pass."""
    schema = pa.schema([("key", pa.int64()), ("words", pa.binary()), ("seeds", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Remembered(_letters_code)
        bits = None if passes is None else np.unpackbits(passes, bitorder="little").view(bool)

        def rows():
            for batch in batches:
                for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                    words = _words(text, codes)
                    if len(words) < SPAN or key is None:
                        continue
                    seeds = np.concatenate([_seeds(words, m) for m in range(len(MASKS))])
                    places = np.tile(np.arange(len(words) - SPAN + 1, dtype=np.int32), len(MASKS))
                    if bits is not None:
                        kept = np.flatnonzero(bits[seeds >> np.uint64(64 - FILTER_BITS)])
                        kept = kept[bits[seeds[kept] & np.uint64((1 << FILTER_BITS) - 1)]]
                        seeds, places = seeds[kept], places[kept]
                    if len(seeds):
                        yield key, words.tobytes(), seeds.view(np.int64), places

        yield from batches_of(rows(), schema, 500)

    return run


_FOUND = "key long, words binary, seeds array<long>, places array<int>"


def _filter_bits(seeds: DataFrame) -> np.ndarray:
    """Two bits for each seed, in a bitmap of 2**FILTER_BITS bits whatever the number of seeds."""
    size = 1 << FILTER_BITS
    bit = F.explode(F.array(F.shiftrightunsigned("seed", 64 - FILTER_BITS), F.col("seed").bitwiseAND(size - 1)))
    words = seeds.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 31))")).alias("bits")).toPandas()
    out = np.zeros(size // 32, np.uint32)
    out[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return out.view(np.uint8)


def _best_stretch(same: np.ndarray, least: int) -> tuple[int, int] | None:
    """The longest stretch with at least ALIKE of its places equal and equal ends, if it has
    ``least`` places or more."""
    equal = np.flatnonzero(same)
    if len(equal) < ALIKE * least:
        return None
    # A stretch from i to j qualifies when score[j + 1] >= score[i].
    score = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - ALIKE, -ALIKE))]) + 1e-9 * np.arange(len(same) + 1)
    highest_after = np.maximum.accumulate(score[equal + 1][::-1])[::-1]
    ends = len(equal) - np.searchsorted(highest_after[::-1], score[equal], side="left") - 1
    lengths = np.where(ends >= 0, equal[np.maximum(ends, 0)] - equal + 1, 0)
    best = int(lengths.argmax())
    return (int(equal[best]), int(equal[ends[best]]) + 1) if lengths[best] >= least else None


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.int64()), ("item", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])

    def rows():
        for batch in batches:
            for r in batch.to_pylist():
                words, passage = np.frombuffer(r["words"], np.uint64), np.frombuffer(r["passage"], np.uint64)
                least = min(MIN_WORDS, len(passage))
                for shift in sorted(r["shifts"]):
                    start, end = max(0, shift), min(len(words), shift + len(passage))
                    found = _best_stretch(words[start:end] == passage[start - shift : end - shift], least)
                    if found:
                        yield r["key"], r["item"], start + found[0], start + found[1]

    yield from batches_of(rows(), schema)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document of ``docs`` that holds a passage of ``benchmark``: (``key``,
    ``item_ids`` ascending, ``n_words`` covered at most by one passage, ``overlaps`` as (item,
    first word, end) with words counted without mere punctuation)."""
    passages = staged(benchmark.select(F.col(item).cast("long").alias("key"), F.col(item_text).alias("text")).mapInArrow(_find_seeds(None), _FOUND).dropDuplicates(["key", "words"]), "passages")
    seeds = passages.select(F.col("key").alias("item"), F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("item", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place"))
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    hits = staged(texts.mapInArrow(_find_seeds(_filter_bits(seeds)), _FOUND), "seed-hits")
    places = hits.select("key", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("key", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    meets = places.join(seeds, "seed").groupBy("key", "item").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    laid = meets.join(hits.select("key", "words"), "key").join(passages.select(F.col("key").alias("item"), F.col("words").alias("passage")), "item")
    overlaps = laid.select("key", "item", "shifts", "words", "passage").mapInArrow(_verify, "key long, item long, start int, end int").distinct()
    return overlaps.groupBy(F.col("key").alias(key)).agg(
        F.sort_array(F.collect_set("item")).alias("item_ids"),
        F.max(F.col("end") - F.col("start")).alias("n_words"),
        F.sort_array(F.collect_list(F.struct("item", "start", "end"))).alias("overlaps"),
    )
