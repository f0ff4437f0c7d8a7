"""Toxicity scores from class-conditional Kneser-Ney language models.

A text is read twice by two models each, one of toxic and one of ordinary documents:

* Character models read every word. Both back off to the same distribution, counted over the words
  of all documents.
* Word models read the running text, each word given the one before it, so they also know
  expressions made of ordinary words. Both back off to the distribution that the labelled documents
  of both classes share.

So an expression too rare to be learnt moves neither model of a pair. The difference of the toxic and
the ordinary log-likelihood, divided by the length, says how toxic a text is as a whole. As a few
words can make a long text toxic, a logistic curve weighs that figure together with the same figures
of its worst word, of its three worst words, and of its worst two neighbours.

* The class counts, and the curve, are fitted on at most ``max_labelled`` labelled rows. Four
  fifths of them feed the models, the rest the curve, so the curve never sees words the models
  learnt from the same text. The bound also limits the size of the model that tasks receive.
* The shared backoff counts cover every document.
* Null and empty texts score like a text without toxic words. With no labelled rows of a class,
  every score is the share of toxic rows among the labelled ones (0 without any).
* Rows with a null key are scored as well; repeated rows give repeated results. Other columns of
  the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import REMEMBERED_WORDS, Remembered, batches_of, labelled_sample, mix, staged, word_code

GRAM = 5  # characters a model predicts from: the last of each five, given the four before it
DISCOUNT = 0.75
TOP = 3
WORDS_AT_ONCE = 20_000  # words whose character windows are held at the same time
MIN_DOCUMENTS = 2  # labelled documents with two neighbouring words, below which nothing is learnt from them
LEAST_RATIO = 0.1  # log-likelihood ratio of neighbouring words, below which both models count as equal
MAX_LABELLED = 20_000

_GRAMS = pa.schema([("gram", pa.int64()), ("context", pa.int64()), ("low", pa.int64()), ("low_context", pa.int64()), ("toxic", pa.int64()), ("ordinary", pa.int64())])
_SPARK_GRAMS = "gram long, context long, low long, low_context long, toxic long, ordinary long"
_PAIRS = pa.schema([("pair", pa.int64()), ("context", pa.int64()), ("toxic", pa.int64()), ("ordinary", pa.int64())])
_FEATURES = ["whole", "worst", "worst_three", "worst_pair"]
_SPARK_FEATURES = ", ".join(["key long", *(f"{name} double" for name in _FEATURES)])


def _hashes(codes: np.ndarray, first: int, last: int) -> np.ndarray:
    """Hash of characters ``first`` to ``last`` of each GRAM-long window of ``codes``."""
    n = len(codes) - GRAM + 1
    h = np.full(n, last - first, np.uint64)
    for k in range(first, last):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n])
    return h


def _windows(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all words in a row, which windows lie inside one word, and whose they are.
    Words are framed so that their beginnings and ends count as characters."""
    framed = ["\x02\x02\x02\x02" + w + "\x03" for w in words]
    codes = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, framed), np.int64, len(framed))
    owner = np.repeat(np.arange(len(framed)), lengths)
    inside = owner[: len(codes) - GRAM + 1] == owner[GRAM - 1 :]
    return codes, inside, owner[: len(codes) - GRAM + 1][inside]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct character windows of a task's documents, with their numbers of toxic and
    ordinary labelled documents' words."""
    plain: set[str] = set()
    classes: tuple[dict[str, int], dict[str, int]] = ({}, {})
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            piece = batch.slice(at, 500)
            for text, label in zip(piece.column("text").to_pylist(), piece.column("label").to_pylist()):
                words = set((text or "").lower().split())
                if label is None:
                    plain |= words
                else:
                    counts = classes[0 if label else 1]
                    for w in words:
                        counts[w] = counts.get(w, 0) + 1
            if len(plain) + len(classes[0]) + len(classes[1]) > 300_000:
                yield from _grams_of(plain, classes)
                plain, classes = set(), ({}, {})
    yield from _grams_of(plain, classes)


def _grams_of(plain: set[str], classes: tuple[dict[str, int], dict[str, int]]) -> Iterator[pa.RecordBatch]:
    words = list(plain | classes[0].keys() | classes[1].keys())
    if not words:
        return
    # All windows of so many words take hundreds of megabytes; the distinct ones are few.
    parts = [_window_counts(words[at : at + WORDS_AT_ONCE], classes) for at in range(0, len(words), WORDS_AT_ONCE)]
    gram, *hashes, toxic, ordinary = (np.concatenate(column) for column in zip(*parts))
    gram, first, where = np.unique(gram, return_index=True, return_inverse=True)
    columns = [gram, *(h[first] for h in hashes), *(np.bincount(where, c, len(gram)).astype(np.int64) for c in (toxic, ordinary))]
    for at in range(0, len(gram), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 50_000].view(np.int64)) for c in columns], schema=_GRAMS)


def _window_counts(words: list[str], classes: tuple[dict[str, int], dict[str, int]]) -> list[np.ndarray]:
    """The distinct windows of ``words``, in the columns of _GRAMS."""
    codes, inside, owner = _windows(words)
    gram, first, where = np.unique(_hashes(codes, 0, GRAM)[inside], return_index=True, return_inverse=True)
    columns = [gram] + [_hashes(codes, a, b)[inside][first] for a, b in ((0, GRAM - 1), (1, GRAM), (1, GRAM - 1))]
    for counts in classes:
        per_word = np.fromiter((counts.get(w, 0) for w in words), np.int64, len(words))
        columns.append(np.bincount(where, per_word[owner], len(gram)).astype(np.int64))
    return columns


def _pairs(codes: np.ndarray) -> np.ndarray:
    """Hashes of each word and its successor."""
    return mix(codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]).view(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring words of labelled documents, with the numbers of documents of each class."""
    known = Remembered(lambda w: word_code(w.encode("utf-8", "surrogatepass")))
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            piece = batch.slice(at, 200)
            found, contexts, labels = [], [], []
            for text, label in zip(piece.column("text").to_pylist(), piece.column("label").to_pylist()):
                words = (text or "").lower().split()
                codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                pairs, first = np.unique(_pairs(codes), return_index=True)
                found.append(pairs)
                contexts.append(codes[first].view(np.int64))
                labels.append(np.full(len(pairs), label))
            pairs, first, where = np.unique(np.concatenate(found), return_index=True, return_inverse=True)
            toxic = np.bincount(where, np.concatenate(labels), len(pairs)).astype(np.int64)
            ordinary = np.bincount(where, minlength=len(pairs)) - toxic
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (pairs, np.concatenate(contexts)[first], toxic, ordinary)], schema=_PAIRS)


class _Table:
    """Values by hash. Hashes are spread evenly, so their first bits tell about where each one stands."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """``keys`` are sorted and distinct."""
        self.keys, self.values = keys, values

    @cached_property
    def _starts(self) -> tuple[int, np.ndarray]:
        """How many bits to leave out, and for all others where the keys that begin with them start."""
        bits = len(self.keys).bit_length() + 1
        sizes = np.bincount((self.keys >> (64 - bits)) + (1 << (bits - 1)), minlength=1 << bits)
        return 64 - bits, (np.cumsum(sizes) - sizes).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted keys are there, and their values; those of absent keys mean nothing."""
        shift, starts = self._starts
        last = len(self.keys) - 1
        at = np.minimum(starts[(wanted >> shift) + (len(starts) >> 1)], last)
        less = np.flatnonzero(self.keys[at] < wanted)
        while len(less):
            at[less] += 1
            less = less[at[less] <= last]
            less = less[self.keys[at[less]] < wanted[less]]
        at = np.minimum(at, last)
        return self.keys[at] == wanted, self.values[at]


class _Model:
    """Scores of words and of neighbouring words."""

    def __init__(self, grams: _Table, contexts: _Table, pairs: _Table):
        self.grams, self.contexts, self.pairs = grams, contexts, pairs

    def scores(self, words: list[str]) -> np.ndarray:
        codes, inside, owner = _windows(words)
        known, ratio = self.grams.find(_hashes(codes, 0, GRAM)[inside].view(np.int64))
        new = np.flatnonzero(~known)
        seen, backoff = self.contexts.find(_hashes(codes, 0, GRAM - 1)[inside][new].view(np.int64))
        ratio[new] = np.where(seen, backoff, 0.0)
        return np.bincount(owner, ratio, len(words)) / np.bincount(owner, minlength=len(words))

    def pair_scores(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.pairs.keys) or len(codes) < 2:
            return np.zeros(max(len(codes) - 1, 0))
        known, value = self.pairs.find(_pairs(codes))
        return np.where(known, value, 0.0)


def _fit_pairs(texts: DataFrame) -> _Table:
    """Log-likelihood ratios of words given the ones before them, by the hash of both."""
    counted = texts.mapInArrow(_count_pairs, "pair long, context long, toxic long, ordinary long")
    pairs = staged(counted.groupBy("pair", "context").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "word-pairs")
    classes = ("toxic", "ordinary")
    contexts = pairs.groupBy("context").agg(
        *(F.sum(c).alias(f"sum_{c}") for c in classes), *(F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in classes)
    )
    shared = (F.col("toxic") + F.col("ordinary")) / (F.col("sum_toxic") + F.col("sum_ordinary"))
    ratio = F.log(_likelihood("toxic", shared) / _likelihood("ordinary", shared))
    learnt = pairs.filter(F.col("toxic") + F.col("ordinary") >= MIN_DOCUMENTS).join(contexts, "context")
    return _sorted_table(learnt.groupBy("pair").agg(F.max(ratio).alias("v")).filter(F.abs("v") >= LEAST_RATIO))


def _sorted_table(values: DataFrame) -> _Table:
    """A table of bounded size, its first column the keys."""
    keys, numbers = (c.to_numpy() for c in values.toArrow().columns)
    order = keys.argsort()
    return _Table(keys[order], numbers[order])


def _likelihood(c: str, lower: Column) -> Column:
    """Interpolated Kneser-Ney; a context the class never had leaves the shared distribution."""
    own = (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"kinds_{c}") * lower) / F.col(f"sum_{c}")
    return F.when(F.col(f"sum_{c}") > 0, own).otherwise(lower)


def _fit_models(docs: DataFrame, labelled: DataFrame) -> _Model | None:
    counted = docs.join(F.broadcast(labelled), "key", "left").select("text", "label").mapInArrow(_count_grams, _SPARK_GRAMS)
    keys = ["gram", "context", "low", "low_context"]
    grams = staged(counted.groupBy(*keys).agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "character-windows")
    shared = grams.groupBy("low", "low_context").agg(F.count(F.lit(1)).alias("ways"))
    totals = shared.groupBy("low_context").agg(F.sum("ways").alias("all_ways"))
    learnt = grams.filter("toxic + ordinary > 0")
    contexts = learnt.groupBy("context").agg(
        *(f(c).alias(f"{n}_{c}") for c in ("toxic", "ordinary") for n, f in (("sum", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0))))
    )
    table = learnt.join(contexts, "context").join(shared, ["low", "low_context"]).join(totals, "low_context")

    lower = F.col("ways") / F.col("all_ways")

    def rest(c: str):
        return F.when(F.col(f"sum_{c}") > 0, DISCOUNT * F.col(f"kinds_{c}") / F.col(f"sum_{c}")).otherwise(F.lit(1.0))

    # Both tables hold windows of the bounded labelled rows only, so their size is bounded too.
    values = _sorted_table(table.select("gram", F.log(_likelihood("toxic", lower) / _likelihood("ordinary", lower)).alias("v")))
    unseen = _sorted_table(contexts.select("context", F.log(rest("toxic") / rest("ordinary")).alias("v")))
    if not len(values.keys):
        return None
    return _Model(values, unseen, _fit_pairs(docs.join(F.broadcast(labelled), "key").select("text", "label")))


def _add_features(model: _Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", pa.int64()), *((name, pa.float64()) for name in _FEATURES)])
        places: dict[str, int] = {}
        # Of each word met: its score, its length with the frame of the character models, its code.
        scores, lengths, codes = np.zeros(0), np.zeros(0), np.zeros(0, np.uint64)

        def features(words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[float, ...]]:
            """Of each text; ``words`` holds the places of all their words, ``counts`` how many each has."""
            ends = np.cumsum(counts)
            score, length, pairs = scores[words], lengths[words], model.pair_scores(codes[words])
            # Distinct words by their order of scores, so that a text's worst ones are its greatest numbers.
            distinct, number = np.unique(words, return_inverse=True)
            order = np.argsort(scores[distinct])
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            left, filled = rank[number], counts > 0
            worst = np.zeros((TOP, len(counts)))
            for top in worst:
                if len(words):
                    most = np.maximum.reduceat(left, (ends - counts)[filled])
                    top[filled] = np.where(most >= 0, scores[distinct[order[most]]], 0.0)
                    left[left == np.repeat(most, counts[filled])] = -1
            for start, end, first, three in zip((ends - counts).tolist(), ends.tolist(), worst[0].tolist(), (worst.sum(axis=0) / TOP).tolist()):
                if start == end:
                    yield 0.0, 0.0, 0.0, 0.0
                else:
                    own = pairs[start : end - 1]
                    yield (score[start:end] @ length[start:end] + own.sum()) / length[start:end].sum(), first, three, max(own.max(initial=0.0), 0.0)

        def rows():
            nonlocal scores, lengths, codes
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    piece = batch.slice(at, 500)
                    split = [(t or "").lower().split() for t in piece.column("text").to_pylist()]
                    counts = np.fromiter(map(len, split), np.int64, len(split))
                    found = pa.array(chain.from_iterable(split), pa.large_string()).dictionary_encode()
                    distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
                    new = [w for w in distinct if w not in places]
                    if len(places) + len(new) > REMEMBERED_WORDS:
                        places.clear()
                        scores, lengths, codes = scores[:0], lengths[:0], codes[:0]
                        new = distinct
                    if new:
                        places.update(zip(new, range(len(places), len(places) + len(new))))
                        scores = np.concatenate([scores, *(model.scores(new[i : i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE))])
                        lengths = np.concatenate([lengths, np.fromiter(map(len, new), float, len(new)) + 1])
                        codes = np.concatenate([codes, np.fromiter((word_code(w.encode("utf-8", "surrogatepass")) for w in new), np.uint64, len(new))])
                    words = np.fromiter(map(places.__getitem__, distinct), np.int64, len(distinct))[found.indices.to_numpy()]
                    for key, values in zip(piece.column("key").to_pylist(), features(words, counts)):
                        yield key, *values

        yield from batches_of(rows(), schema)

    return run


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge. No weight but the constant is
    negative, as a more toxic part never makes a text less toxic: figures that get such a weight are
    left out, the most negative one first."""
    x = np.column_stack([np.ones(len(x)), x])
    used = np.arange(x.shape[1])
    while True:
        z, w = x[:, used], np.zeros(len(used))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(len(w)), z.T @ (y - p) - 0.1 * w)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        if w[1:].min(initial=0.0) >= 0:
            weights = np.zeros(x.shape[1])
            weights[used] = w
            return weights
        used = np.delete(used, 1 + w[1:].argmin())


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(``key``, ``score`` from 0 to 1) for each row of ``docs``; see the module's description.
    ``labels`` holds (``key``, ``label``) of the rows that may be learnt from."""
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sample = staged(labelled_sample(labels, key, label, max_labelled).withColumn("for_curve", F.pmod(F.xxhash64(F.lit("curve"), "key"), F.lit(5)) == 0), "labelled")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    model = _fit_models(texts, sample.filter("NOT for_curve").select("key", "label"))
    curve = None
    if model and 0 < share < 1:
        other = texts.join(F.broadcast(sample.filter("for_curve").select("key", "label")), "key")
        features = other.select("key", "text").mapInArrow(_add_features(model), _SPARK_FEATURES)
        seen = features.join(sample.select("key", "label"), "key").toPandas()
        if seen["label"].nunique() == 2:
            curve = _fit_curve(seen[_FEATURES].to_numpy(), seen["label"].to_numpy(float))
    if curve is None:
        return texts.select(F.col("key").alias(key), F.lit(float(share)).alias("score"))
    scored = texts.mapInArrow(_add_features(model), _SPARK_FEATURES)
    z = sum((float(weight) * F.col(name) for weight, name in zip(curve[1:], _FEATURES)), F.lit(float(curve[0])))
    return scored.select(F.col("key").alias(key), (1 / (1 + F.exp(-z))).alias("score"))
