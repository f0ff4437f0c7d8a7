"""Token-id files: ids of all texts in key order, in canonical length-limited Huffman codes.

A file set is a folder with two Parquet tables. ``code`` has the code length of each id, from which
the codes follow: shorter ones first, equal lengths by id. ``blocks`` has a row for each run of
texts: the position of its first id among all ids, the texts' keys and numbers of ids, the bits, and
the bit offset of every 256th id. Each block is decoded without the others, and within it all
stretches between two offsets advance together, one table lookup for each id.

Each text's ids are followed by ``end_id``, so null and empty texts have that one. Texts are in
ascending key order, null keys first; equal keys keep no particular order. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from regflow.llm.common import batches_of, staged

BLOCK_IDS = 1_000_000
STEP = 256
REMEMBERED_IDS = 500_000  # words whose ids a task remembers before it starts afresh
LONGEST = 16  # bits of a code; allows 65,536 ids


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    Its tokens must not reach across white space, as texts are encoded word by word."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# One line for each word: its letters and the punctuation after them, or neither for any other word.
_LETTERS_AND_REST = re.compile(rf"^(?:([^\W\d_]+)([{re.escape(string.punctuation)}]*)|.*)$", re.MULTILINE)


class _WordIds(dict):
    """Ids of words, as bytes. Few words differ but for their case and the punctuation after them, so
    letters and punctuation are looked up apart. Words of letters go to the tokenizer in long lines:
    the last token of each is one that ends a word."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer, self.plain, self.ends_word = _tokenizers(tokenizer_json)

    def words(self, text: str) -> list[str]:
        """The words of a text, in lower case where the tokenizer would make them so just the same."""
        if self.plain and _is_latin(text):
            text = text.lower()
        return text.replace("\n", " ").split(" ")

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > REMEMBERED_IDS:
            self.clear()
            new = list(words)
        plain = set(_PLAIN_WORD.findall("\n".join(new))) if self.plain else set()
        new = [w for w in new if w not in plain]
        cut, letters_only, others = [], set(), set()
        for word, (letters, rest) in zip(new, _LETTERS_AND_REST.findall("\n".join(new))):
            # The lower-case form of a letter may end in a mark that belongs with what follows.
            if not letters or rest and not letters.lower().isalpha():
                others.add(word)
                continue
            if rest:
                cut.append((word, letters, rest))
                others.add(rest)
            letters_only.add(letters)
        if self.plain:
            plain.update(_PLAIN_WORD.findall("\n".join(letters_only)))
        for tokenizer, found in ((self.plain, plain), (self.tokenizer, letters_only - plain)):
            missing = [w for w in found if w not in self]
            for at in range(0, len(missing), 200):
                self._learn_line(tokenizer, missing[at : at + 200])
        self._learn_each([w for w in others if w not in self])
        for word, letters, rest in cut:
            self[word] = self[letters] + self[rest]

    def _learn_line(self, tokenizer: Tokenizer, words: list[str]) -> None:
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # a letter that the tokenizer takes apart
            return self._learn_each(words)
        data, ends = ids.tobytes(), (4 * ends).tolist()
        self.update((w, data[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def _learn_each(self, words: list[str]) -> None:
        self.update(zip(words, (np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False))))


_LATIN = "".join(map(chr, range(256)))
_PLAIN_LETTERS = "".join(c for c in _LATIN if c.isalpha() and c == c.lower())
_PLAIN_WORD = re.compile(f"^[{_PLAIN_LETTERS}]+$", re.MULTILINE)


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _for_plain_words(tokenizer: Tokenizer) -> Tokenizer | None:
    """The same tokenizer for lines of lower-case Latin words, without the patterns that cut other texts into
    words; None if it doesn't take such words whole and in lower case."""
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    if not tokenizer.pre_tokenizer or any(normal(f"x{c}x") != normal(f"x{c.lower()}x") for c in _LATIN):
        return None
    plain = Tokenizer.from_str(tokenizer.to_str())
    plain.encode_special_tokens = True
    plain.normalizer, plain.pre_tokenizer = None, Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
    pieces = [[piece for piece, _ in t.pre_tokenizer.pre_tokenize_str(normal(_PLAIN_LETTERS))] for t in (tokenizer, plain)]
    return plain if normal(_PLAIN_LETTERS) == _PLAIN_LETTERS and len(pieces[0]) == 1 and pieces[0] == pieces[1] else None


@lru_cache(1)
def _tokenizers(tokenizer_json: str) -> tuple[Tokenizer, Tokenizer | None, np.ndarray]:
    """The tokenizer, its form for plain words, and which ids end a word. Reading them takes as long as
    thousands of texts, so a worker does it once for all its tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix:
        ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return tokenizer, _for_plain_words(tokenizer), ends_word


def _tokenize(tokenizer_json: str, end_id: int):
    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(pa.int64())), ("lengths", pa.binary()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordIds(tokenizer_json)
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()

        def rows():
            before, size, keys, done = 0, 0, [], []

            def block():
                lengths = np.fromiter(map(len, done), np.uint32, len(done)) // 4
                return part, before, keys, lengths.tobytes(), pa.compress(_planes(np.frombuffer(b"".join(done), "<u4")), codec="zstd", asbytes=True)

            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    piece = batch.slice(at, 200)
                    texts = [known.words(t or "") for t in piece.column("text").to_pylist()]
                    known.learn(set().union(*texts))
                    for key, words in zip(piece.column("key").to_pylist(), texts):
                        keys.append(key)
                        done.append(b"".join(map(known.__getitem__, words)) + end)
                        size += len(done[-1]) // 4
                        if size >= BLOCK_IDS:
                            yield block()
                            before, size, keys, done = before + size, 0, [], []
            if keys:
                yield block()

        yield from batches_of(rows(), schema, 8)

    return run


def _planes(ids: np.ndarray) -> bytes:
    """Low bytes, then high ones: they compress better apart."""
    return np.ascontiguousarray(ids.astype("<u2").view(np.uint8).reshape(-1, 2).T).tobytes()


def _ids(row: dict) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.frombuffer(row["lengths"], np.uint32)
    n = int(lengths.sum())
    planes = np.frombuffer(pa.decompress(row["ids"], 2 * n, codec="zstd", asbytes=True), np.uint8).reshape(2, n)
    return lengths, planes[0] | (planes[1].astype(np.uint16) << 8)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            total += np.bincount(_ids(row)[1], minlength=1 << 16)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code: the shortest total under the limit (package-merge)."""
    n = len(counts)
    if n == 1:
        return np.ones(1, np.int64)
    by_count = np.argsort(counts, kind="stable")
    single, pairs, levels = counts[by_count], np.empty(0, np.int64), []
    for _ in range(longest):
        merged = np.concatenate([single, pairs])
        order = np.argsort(merged, kind="stable")
        levels.append(order < n)
        merged = merged[order]
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(levels):
        singles = int(np.count_nonzero(is_single[:take]))
        lengths[by_count[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols in code order, first code of each padded to LONGEST bits)."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    spans = 1 << (LONGEST - lengths[order])
    return order, spans.cumsum() - spans


def pack_bits(codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes in a row, highest bit first, and each one's bit offset."""
    ends = lengths.cumsum()
    at = ends - lengths
    word, room = at >> 6, 64 - (at & 63) - lengths
    out = np.zeros((int(ends[-1]) >> 6) + 2, np.uint64)
    over = np.flatnonzero(room < 0)
    high = codes.astype(np.uint64) << np.maximum(room, 0).astype(np.uint64)
    high[over] = codes[over].astype(np.uint64) >> (-room[over]).astype(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    out[word[starts]] = np.bitwise_or.reduceat(high, starts)
    out[word[over] + 1] |= codes[over].astype(np.uint64) << (64 + room[over]).astype(np.uint64)
    return out.astype(">u8").tobytes(), at


def unpack_bits(data: bytes, offsets: np.ndarray, n: int, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``n`` ids from their bits, given the offset of every STEP-th one. ``symbols`` and ``lengths``
    are indexed by the next LONGEST bits."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    three = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    at, out = offsets.astype(np.int64), np.empty((len(offsets), STEP), np.uint32)
    for k in range(STEP):
        if k == n - (len(at) - 1) * STEP:
            at = at[:-1]  # the last stretch is shorter
            if not len(at):
                break
        seen = (three[at >> 3] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF
        out[: len(at), k] = symbols[seen]
        at = at + lengths[seen]
    return out.reshape(-1)[:n]


def _lookup(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order, _ = canonical_codes(lengths)
    spans = 1 << (LONGEST - lengths[order])
    symbols, bits = np.zeros((2, 1 << LONGEST), np.int64)
    symbols[: spans.sum()], bits[: spans.sum()] = np.repeat(ids[order], spans), np.repeat(lengths[order], spans)
    return symbols.astype(np.uint32), bits


_BLOCKS = "part int, start long, keys array<long>, lengths binary, bits binary, offsets binary"


def _encode_blocks(ids: np.ndarray, lengths: np.ndarray, part_starts: dict[int, int]):
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("keys", pa.list_(pa.int64())), ("lengths", pa.binary()), ("bits", pa.binary()), ("offsets", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, codes = canonical_codes(lengths)
        code, bits = np.zeros((2, 1 << 16), np.int64)
        code[ids[order]], bits[ids[order]] = codes >> (LONGEST - lengths[order]), lengths[order]

        def rows():
            for batch in batches:
                for row in batch.to_pylist():
                    of_texts, found = _ids(row)
                    data, at = pack_bits(code[found], bits[found])
                    yield row["part"], part_starts[row["part"]] + row["before"], row["keys"], of_texts.tobytes(), data, at[::STEP].astype(np.uint64).tobytes()

        yield from batches_of(rows(), schema, 8)

    return run


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 1, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts to the new folder ``path``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    blocks = staged(texts.mapInArrow(_tokenize(tokenizer_json, end_id), "part int, before long, keys array<long>, lengths binary, ids binary"), "token-ids")
    # One row for each id of the vocabulary, and one for each part: neither grows with the texts.
    counts = blocks.select("lengths", "ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    ids = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64)) if len(ids) else np.empty(0, np.int64)
    last = blocks.groupBy("part").agg(F.max_by(F.struct("before", "lengths"), "before").alias("l")).orderBy("part").collect()
    starts, total = {}, 0
    for r in last:
        starts[r["part"]] = total
        total += r["l"]["before"] + int(np.frombuffer(r["l"]["lengths"], np.uint32).sum())
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, bits long").coalesce(1).write.parquet(os.path.join(path, "code"))
    coded = blocks.mapInArrow(_encode_blocks(ids, lengths, starts), _BLOCKS)
    coded.sortWithinPartitions("part", "start").write.partitionBy("part").parquet(os.path.join(path, "blocks"))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(``key``, ``start``, ``ids``) of each text: the number of ids before it in all files, and its
    own as little-endian unsigned 32-bit integers."""
    code = spark.read.parquet(os.path.join(path, "code")).orderBy("id").toPandas()
    ids, lengths = code["id"].to_numpy(np.int64), code["bits"].to_numpy(np.int64)
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, bits = _lookup(ids, lengths)

        def rows():
            for batch in batches:
                for r in batch.to_pylist():
                    ends = np.frombuffer(r["lengths"], np.uint32).cumsum(dtype=np.int64).tolist()
                    found = unpack_bits(r["bits"], np.frombuffer(r["offsets"], np.uint64), ends[-1], symbols, bits).astype("<u4").tobytes()
                    for k, a, b in zip(r["keys"], [0, *ends], ends):
                        yield k, r["start"] + a, found[4 * a : 4 * b]

        yield from batches_of(rows(), schema, 500)

    blocks = spark.read.schema(_BLOCKS).parquet(os.path.join(path, "blocks"))
    return blocks.select("start", "keys", "lengths", "bits", "offsets").mapInArrow(run, "key long, start long, ids binary").withColumnRenamed("key", key)
