"""From raw documents to token ids: the text operators in production order.

Each stage takes what the one before it kept. The first four return documents with all their
columns; the last one returns the token digests of each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.common import staged
from regflow.llm.decontamination import contaminated_documents
from regflow.llm.near_duplicates import near_duplicates
from regflow.llm.queries import TOXIC_FROM, token_digests
from regflow.llm.secret_scan import mask_secrets
from regflow.llm.toxicity import score_toxicity
from regflow.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a hash of id and text. Decisions return by it, so they also reach rows
    without an id, and only the right ones of several texts with the same id."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents that aren't among ``rejected``."""
    return keyed.join(rejected.select("_row").distinct(), "_row", "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    keyed = _keyed(docs)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").join(keyed.select("doc_id", "_row").distinct(), "doc_id")
    return _without(keyed, score_toxicity(keyed, labels, key="_row").filter(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, once however often it
    is stored."""
    keyed = _keyed(docs)
    rows = keyed.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    groups = near_duplicates(keyed, key="_row").select("_row", "component_id").distinct().join(rows, "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row", "copies")).alias("first"))
    kept = staged(first.select("first._row", "first.copies"), "kept-rows")
    # Only rows that are stored repeatedly need to meet their copies.
    once = keyed.join(kept.filter("copies = 1"), "_row", "left_semi")
    repeated = keyed.join(kept.filter("copies > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return once.union(repeated).drop("_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    keyed = _keyed(docs)
    return _without(keyed, contaminated_documents(keyed, read_table(spark, sf_dir, "benchmark"), key="_row"))


def mask_secret_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return mask_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token digests of each document."""
    return token_digests(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secret_spans),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
