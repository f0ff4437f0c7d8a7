"""Block-wise numbering within hot groups equals a plain window over the whole group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from regflow.operators.timeline import event_timeline, number_within


def test_numbering_with_a_hot_run_matches_a_window(spark):
    # Made-up events: run 1 holds 80% of them, timestamps repeat so the tiebreak matters, and
    # some events have no run.
    ev = spark.range(0, 5000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 < 8, F.lit(1)).when(F.col("id") % 10 == 8, F.lit(None)).otherwise(F.col("id") % 7).alias("run_id"),
        F.timestamp_seconds(F.col("id") * 7 % 900).cast("timestamp_ntz").alias("landed_at"),
    )
    w = Window.partitionBy("run_id").orderBy("landed_at", "doc_id")
    ref = ev.select(
        "doc_id",
        F.row_number().over(w).alias("seq"),
        F.coalesce(F.timestamp_diff("MICROSECOND", F.lag("landed_at").over(w), F.col("landed_at")), F.lit(0)).alias("delta_us"),
        F.timestamp_diff("MICROSECOND", F.min("landed_at").over(Window.partitionBy("run_id")), F.col("landed_at")).alias("elapsed_us"),
    )
    got = event_timeline(ev).select("doc_id", "seq", "delta_us", "elapsed_us")
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_hot_group_is_split_over_blocks(spark):
    ev = spark.range(0, 4000).select(F.col("id").alias("doc_id"), F.lit(1).alias("run_id"), F.col("id").cast("timestamp").cast("timestamp_ntz").alias("ts"))
    out = number_within(ev, ["run_id"], "ts", "doc_id", partitions=8)
    assert sorted(r[0] for r in out.select("_seq").collect()) == list(range(1, 4001))


def test_numbering_of_a_large_log_with_other_columns(spark):
    """Columns that the numbering doesn't need must not change it."""
    log = spark.range(200_000).select(
        F.col("id").alias("doc_id"),
        (F.col("id") % 3).alias("run_id"),
        F.timestamp_seconds(F.xxhash64("id") % 100_000).cast("timestamp_ntz").alias("landed_at"),
        F.repeat(F.lit("x"), 20).alias("body"),
    )
    plain = log.select("doc_id", F.row_number().over(Window.partitionBy("run_id").orderBy("landed_at", "doc_id")).alias("expected"))
    wrong = event_timeline(log).join(plain, "doc_id").filter("seq <> expected")
    assert wrong.count() == 0
