"""Secrets in texts, scanned incrementally through a ledger of contents.

A file's history holds the same content many times: at other paths, in later versions. Each text is
addressed by its SHA-256. The ledger holds, for each content and rule version, what was found. Only
contents that it lacks are read by the scanner, each once; the findings are then joined back to
every row with that content. Raising ``RULES_VERSION`` makes everything unseen again.

Null texts count as empty, which hold no secrets. Rows with a null key are scanned and reported like
others; repeated rows are scanned once and reported each. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import batches_of, staged

RULES_VERSION = 1

# Kind, pattern, the group whose length counts, and its least length. Matches of a kind are the
# leftmost that don't overlap; those that are too short are dropped.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 1),
)
KINDS = [kind for kind, *_ in RULES]

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def find_secrets(text: str) -> list[dict]:
    """Spans in code points by start, then by the order of the rules."""
    found = [
        {"start": m.start(), "kind": kind, "end": m.end()}
        for kind, (_, pattern, group, least) in enumerate(RULES)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return sorted(found, key=lambda s: (s["start"], s["kind"]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("blob", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])))])
    rows = ((blob, find_secrets(text)) for batch in batches for blob, text in zip(batch.column("blob").to_pylist(), batch.column("text").to_pylist()))
    yield from batches_of(rows, schema)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(findings, new ledger rows). Findings have a row for each row of ``versions``: ``key``,
    ``blob`` and ``spans``. The new rows (``blob``, ``rules_version``, ``spans``) are those to append
    to ``ledger`` for the next run."""
    read = versions.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    paths = staged(read.select("key", F.sha2(F.col("text").cast("binary"), 256).alias("blob")), "blobs")
    unseen = paths.groupBy("blob").agg(F.min("key").alias("key"))
    if ledger is not None:
        known = ledger.filter(F.col("rules_version") == RULES_VERSION).select("blob", "spans")
        unseen = unseen.join(known, "blob", "left_anti")
    # The content is read where its first key stands. Rows that repeat a key hold other contents
    # too, so the content's own address decides.
    texts = read.join(unseen.withColumnRenamed("blob", "wanted"), read["key"].eqNullSafe(unseen["key"])).filter(F.sha2(F.col("text").cast("binary"), 256) == F.col("wanted"))
    new = staged(texts.select(F.col("wanted").alias("blob"), "text").mapInArrow(_scan, f"blob string, spans {_SPANS}").dropDuplicates(["blob"]), "scanned")
    all_known = new if ledger is None else new.union(known)
    # Most contents hold nothing; only the others need to meet their paths.
    found = paths.join(all_known.filter(F.size("spans") > 0), "blob", "left")
    findings = found.select(F.col("key").alias(key), "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))
    return findings, new.select("blob", F.lit(RULES_VERSION).alias("rules_version"), "spans")


def spans_text(spans, kinds: tuple[str, ...]):
    """Spans of ``kinds`` as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    wanted = F.filter(spans, lambda s: F.element_at(names, s["kind"] + 1).isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """``docs`` with each secret replaced by ``[secret]`` and ``length`` (if any) set anew there."""
    _, contents = scan_unseen(docs, None, key, text)
    marked = contents.filter(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    joined = docs.join(marked, F.sha2(F.col(text).cast("binary"), 256) == F.col("_blob"), "left")
    masked = joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(_masked_text(F.col(text), F.col("_spans"))))
    if length:
        masked = masked.withColumn(length, F.when(F.col("_spans").isNull(), F.col(length)).otherwise(F.length(text).cast("long")))
    return masked.select(*docs.columns)


def _masked_text(text, spans):
    """The text between the spans, each span as a mark; a span inside or over another adds its rest
    to that one's mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("end"))

    def step(acc, s):
        between = F.when(s["start"] >= acc["end"], F.concat(F.substring(text, acc["end"] + 1, s["start"] - acc["end"]), F.lit("[secret]"))).otherwise(F.lit(""))
        return F.struct(F.concat(acc["done"], between).alias("done"), F.greatest(acc["end"], s["end"]).alias("end"))

    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["end"] + 1, F.length(text))))
