"""Message files in a folder: one JSON or XML envelope per file.

Each file is read whole (``wholetext``), with its path from the file metadata, so a folder of
request files becomes one row per file that the envelope and request jobs read like landed
documents. The readers are lazy and distributed: files are split over tasks, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COLUMNS = ("doc_id", "channel", "source_name", "landed_at", "body")


def _as_documents(raw: DataFrame, channel: str) -> DataFrame:
    path = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(path).alias("doc_id"),
        F.lit(channel).alias("channel"),
        F.regexp_extract(path, r"([^/]+)$", 1).alias("source_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_json_messages(spark: SparkSession, path: str, channel: str = "folder", glob: str = "*.json") -> DataFrame:
    """One row per JSON message file under ``path``: (doc_id, channel, source_name, landed_at,
    body). ``doc_id`` is a hash of the file path, so the same file always gets the same id."""
    raw = spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
    return _as_documents(raw, channel)


def read_xml_messages(spark: SparkSession, path: str, channel: str = "hub_send", glob: str = "*.xml") -> DataFrame:
    """One row per XML message file under ``path``, in the same shape as :func:`read_json_messages`."""
    raw = spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
    return _as_documents(raw, channel)


def read_message_stream(spark: SparkSession, path: str, channel: str = "folder", glob: str = "*.json", files_per_batch: int = 100) -> DataFrame:
    """Message files landing in ``path`` as a stream, one row per file, oldest first."""
    raw = (
        spark.readStream.option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .text(path, wholetext=True)
    )
    return _as_documents(raw, channel)
