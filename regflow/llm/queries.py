"""The text operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.byte_bpe import decode, encode, read_ranks
from regflow.llm.common import fold
from regflow.llm.decontamination import contaminated_documents
from regflow.llm.main_text import extract_main_text
from regflow.llm.near_duplicates import near_duplicates
from regflow.llm.neighbours import nearest_neighbours
from regflow.llm.quality import score_quality
from regflow.llm.repeated_text import repeated_strings
from regflow.llm.repeated_windows import remove_repeated_windows
from regflow.llm.secret_scan import KINDS, scan_unseen, spans_text
from regflow.llm.token_files import read_token_files, read_tokenizer, write_token_files
from regflow.llm.toxicity import score_toxicity
from regflow.session import scratch_path
from regflow.sources.tables import read_table

TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for each document. Every third fold of the labels is held out, so that the
    scores there can be measured."""
    labels = read_table(spark, base_dir, "labels").filter(fold(F.col("doc_id"), 3) != 1)
    scored = score_toxicity(read_table(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near copies, linked from a similarity of 0.85; one of each group is
    kept."""
    groups = near_duplicates(read_table(spark, base_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, and which."""
    return contaminated_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and places of secrets in each document. ``base_sha256`` covers the three kinds that
    are counted."""
    findings, _ = scan_unseen(read_table(spark, base_dir, "documents"))
    counted = ("assign", "access", "hex")
    kinds = F.col("spans.kind")
    numbers = [(F.size("spans") - F.size(F.array_remove(kinds, KINDS.index(k)))).cast("long").alias(f"n_{k}") for k in counted]
    return findings.select("doc_id", *numbers, F.sha2(spans_text(F.col("spans"), counted), 256).alias("base_sha256"), spans_text(F.col("spans"), tuple(KINDS)).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids, and of the bytes that they decode to."""
    return token_digests(read_table(spark, base_dir, "documents"))


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """For each document the number and SHA-256 of its token ids, and the SHA-256 of its text as
    decoded from them."""
    ranks = read_ranks(ranks_path)
    decoded = decode(encode(docs, ranks), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for each document. Every fifth fold of the labels is held out."""
    trusted = read_table(spark, base_dir, "labels").filter((F.col("quality") == 1) & (fold(F.col("doc_id"), 5) != 0))
    scored = score_quality(read_table(spark, base_dir, "documents"), trusted)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to files, and read each document's place, number and checksum
    of ids from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), read_tokenizer(), path)
    return read_token_files(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page, and its length in characters."""
    return extract_main_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when every string of 400 bytes that occurs elsewhere is removed, and
    a digest of what is left."""
    return repeated_strings(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.coalesce(F.col("n_bytes") - F.length("kept"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.size("spans")).cast("long").alias("n_spans"),
        F.coalesce(F.sha2("kept", 256), "text_sha256").alias("kept_sha256"),
    )


def earlier_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document loses when every passage of 20 words that was written before is
    removed, and a digest of what is left."""
    return remove_repeated_windows(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
