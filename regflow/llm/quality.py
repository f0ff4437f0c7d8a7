"""Text quality by positive-unlabelled learning.

Trusted texts are the only examples; there are none of bad text. Everything else is unlabelled web
text, a mixture of good and bad. A classifier of the texts' shape (symbols, capitals, repetition,
word lengths) is fitted by the non-negative unbiased risk: with the share of good text in the
mixture, the risk on bad text is what the unlabelled texts show less what the trusted ones explain,
and it is kept from falling below zero.

The share is estimated first. A plain classifier tells trusted from unlabelled texts; where it is
surest, unlabelled texts are good ones only, so the share is the least ratio of unlabelled to trusted
texts above any of its thresholds.

At most ``max_rows`` trusted and as many unlabelled texts are fitted on; every text is scored. Null
and empty texts are scored like others, by the shape of an empty text. Without trusted or unlabelled
texts, every score is 0.5. Rows without a key are scored too; other columns are ignored.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import batches_of, labelled_sample, staged, utf8_values

MAX_ROWS = 10_000

# Kinds of bytes whose shares describe a text; the last kind is all others.
_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n\r\t", b".,", b"|<>{}[]\\/_=~^`", b"!?", b"#$%&*@+", b";:'\"()-")


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, len(_KINDS), np.uint8)
    for kind, characters in enumerate(_KINDS):
        kinds[list(characters)] = kind
    return kinds


def text_shape(text: bytes, kinds: np.ndarray) -> list[float]:
    """Numbers that describe the text, each between about 0 and 5."""
    n = max(1, len(text))
    shares = np.bincount(kinds[np.frombuffer(text, np.uint8)], minlength=len(_KINDS) + 1) / n
    words = text.split()
    w = max(1, len(words))
    return [
        *np.sqrt(shares).tolist(),
        float(np.log1p(len(words))) / 3,
        np.log1p((n - w) / w),
        len(set(words)) / w * min(1.0, w / 50),
        sum(map(operator.eq, words, words[1:])) / w,
        len(zlib.compress(text, 1)) / (n + 20),
    ]


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = _byte_kinds()
    schema = pa.schema([("key", pa.int64()), ("shape", pa.list_(pa.float64()))])
    yield from batches_of(((key, text_shape(text, kinds)) for b in batches for key, text in zip(b.column("key").to_pylist(), utf8_values(b.column("text")))), schema)


class _Network:
    """One hidden layer over standardised shapes, fitted by Adam on whole batches."""

    def __init__(self, x: np.ndarray, hidden: int = 24):
        rng = np.random.default_rng(7)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.w = [rng.normal(0, 0.3, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        h = np.tanh(z @ self.w[0] + self.w[1])
        return z, h, 1 / (1 + np.exp(-np.clip(h @ self.w[2] + self.w[3], -30, 30)))

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self._forward(x)[2]

    def fit(self, x: np.ndarray, slopes, steps: int = 600, rate: float = 0.02) -> "_Network":
        """``slopes`` gives the risk's slope in each row's logit, from the rows' probabilities."""
        first, second = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w]
        for t in range(1, steps + 1):
            z, h, p = self._forward(x)
            g = slopes(p)
            back = np.outer(g, self.w[2]) * (1 - h * h)
            for i, d in enumerate((z.T @ back, back.sum(axis=0), h.T @ g, g.sum(keepdims=True))):
                d = d + 1e-4 * self.w[i]
                first[i] = 0.9 * first[i] + 0.1 * d
                second[i] = 0.999 * second[i] + 0.001 * d * d
                self.w[i] -= rate * first[i] / (1 - 0.9**t) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
        return self


def good_share(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones, from both groups' scores."""
    cuts = np.quantile(trusted, np.linspace(0.05, 0.8, 76))
    above = [(scores[:, None] >= cuts).mean(axis=0) for scores in (trusted, unlabelled)]
    return float(np.clip((above[1] / above[0]).min(), 0.05, 0.98))


def fit_positive_unlabelled(trusted: np.ndarray, unlabelled: np.ndarray) -> _Network:
    x = np.concatenate([trusted, unlabelled])
    n, m = len(trusted), len(unlabelled)
    plain = _Network(x).fit(x, lambda p: np.concatenate([(p[:n] - 1) / n, p[n:] / m]), steps=200)
    share = good_share(plain.predict(trusted), plain.predict(unlabelled))

    def slopes(p: np.ndarray) -> np.ndarray:
        # Logistic loss has slope p - 1 for a good text's logit and p for a bad one's.
        bad = -np.log1p(-np.minimum(p, 1 - 1e-12))
        bad_risk = bad[n:].mean() - share * bad[:n].mean()
        as_bad = np.concatenate([-share * p[:n] / n, p[n:] / m])
        if bad_risk < 0:
            return -as_bad
        return as_bad + np.concatenate([share * (p[:n] - 1) / n, np.zeros(m)])

    return _Network(x).fit(x, slopes)


def score_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = MAX_ROWS) -> DataFrame:
    """(``key``, ``score``) for each row of ``docs``: the probability that its text is good.
    ``trusted`` holds the keys of texts known to be good."""
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    good = labelled_sample(trusted.withColumn("_good", F.lit(1)), key, "_good", max_rows)
    web = labelled_sample(docs.select(key).join(trusted.select(key), key, "left_anti").withColumn("_good", F.lit(0)), key, "_good", max_rows)
    sample = staged(good.union(web), "fitted-rows")
    seen = texts.join(F.broadcast(sample), "key").select("key", "text").mapInArrow(_shapes, "key long, shape array<double>").join(sample, "key").toPandas()
    is_good = seen["label"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return texts.select(F.col("key").alias(key), F.lit(0.5).alias("score"))
    shapes = np.array(seen["shape"].tolist())
    network = fit_positive_unlabelled(shapes[is_good], shapes[~is_good])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _shapes(batches):
            scores = network.predict(np.array(batch.column("shape").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(scores)], names=["key", "score"])

    return texts.mapInArrow(run, "key long, score double").withColumnRenamed("key", key)
