"""Hub test runs: numbering, timing, side-by-side alignment and duplicate detection.

Events of one run are ordered by ``landed_at`` then ``doc_id``. Numbering is done block-wise
over a range partitioning (:func:`number_within`), so one run holding a large share of all
events is spread over many tasks. Duplicate detection uses a combinable aggregate instead of a
window, so a text repeated very often is reduced map-side before its key is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.text import trim_control
from regflow.session import cut_lineage


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (zoneless timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def number_within(df: DataFrame, keys: list[str], ts: str, tiebreak: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``keys`` in (``ts``, ``tiebreak``) order, and
    add ``_prev_ts`` (the previous row's ``ts`` in the group) and ``_start_ts`` (the group's first).

    A group may hold a large share of all rows, so no single task gets a whole group: rows are
    range-partitioned on (keys, ts, tiebreak), which splits a hot group into contiguous blocks. The
    blocks are written once, as both steps below must see the same ones. Each is numbered locally, and a small table of per-block counts and last timestamps
    (about one row per group and partition) gives every block its offset and predecessor.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *keys, ts, tiebreak).withColumn("_block", F.spark_partition_id()), df.sparkSession, "numbered-blocks")
    local = Window.partitionBy("_block", *keys).orderBy(ts, tiebreak)
    numbered = ranged.select("*", F.row_number().over(local).alias("_local"), F.lag(ts).over(local).alias("_lag"))
    blocks = numbered.groupBy("_block", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first"), F.max(F.struct(ts, tiebreak)).alias("_last")
    )
    by_key = Window.partitionBy(*keys).orderBy("_block")
    blocks = blocks.select(
        "_block",
        *keys,
        (F.sum("_n").over(by_key) - F.col("_n")).alias("_offset"),
        F.lag(F.col("_last")[ts]).over(by_key).alias("_block_prev"),
        F.min("_first").over(Window.partitionBy(*keys)).alias("_start_ts"),
    )
    joined = numbered.join(blocks.withColumnsRenamed({k: f"_b_{k}" for k in keys + ["_block"]}), _renamed_cond(keys), "inner")
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local")).cast("int").alias("_seq"),
        F.coalesce(F.col("_lag"), F.col("_block_prev")).alias("_prev_ts"),
        "_start_ts",
    )


def _renamed_cond(keys: list[str]) -> Column:
    cond = F.col("_block") == F.col("_b__block")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_b_{k}"))
    return cond


def event_timeline(events: DataFrame, run: str = "run_id", ts: str = "landed_at", tiebreak: str = "doc_id") -> DataFrame:
    """Per event: ``seq`` from 1 within its run, ``delta_us`` since the previous event of the run
    (0 for the first) and ``elapsed_us`` since the run's first event."""
    out = number_within(events, [run], ts, tiebreak)
    return out.select(
        *events.columns,
        F.col("_seq").alias("seq"),
        F.coalesce(micros_between(F.col("_prev_ts"), F.col(ts)), F.lit(0)).alias("delta_us"),
        micros_between(F.col("_start_ts"), F.col(ts)).alias("elapsed_us"),
    )


def align_lanes(events: DataFrame, run: str = "run_id", is_left: Column | None = None, ts: str = "landed_at", tiebreak: str = "doc_id") -> DataFrame:
    """Number each side of a run separately (1, 2, ...) and put the n-th left event beside the
    n-th right event; the shorter side is null. Returns (run, n, left struct, right struct)."""
    left = is_left if is_left is not None else F.col("thread_no") > 0
    lane = events.withColumn("_left", left).filter(F.col("_left").isNotNull())
    numbered = number_within(lane, [run, "_left"], ts, tiebreak).withColumnRenamed("_seq", "n")
    cols = [c for c in events.columns]
    lhs = numbered.filter(F.col("_left")).select(F.col(run).alias("_lrun"), F.col("n").alias("_ln"), F.struct(*cols).alias("left"))
    rhs = numbered.filter(~F.col("_left")).select(F.col(run).alias("_rrun"), F.col("n").alias("_rn"), F.struct(*cols).alias("right"))
    joined = lhs.join(rhs, lhs["_lrun"].eqNullSafe(rhs["_rrun"]) & (lhs["_ln"] == rhs["_rn"]), "full_outer")
    return joined.select(
        F.when(F.col("left").isNotNull(), F.col("_lrun")).otherwise(F.col("_rrun")).alias(run),
        F.coalesce("_ln", "_rn").alias("n"),
        "left",
        "right",
    )


def repeated_lines(lines: DataFrame, run: str = "run_id", body: str = "body", ts: str = "landed_at", tiebreak: str = "doc_id") -> DataFrame:
    """Lines whose trimmed text equals an earlier line of the same run, with the earliest such
    line's ``doc_id`` as ``first_doc_id``. The earliest line per (run, text) is a ``min`` over a
    struct, which Spark combines map-side, so a text repeated millions of times is cheap."""
    keyed = lines.select("doc_id", run, ts, trim_control(F.col(body)).alias("_text"), F.col(tiebreak).alias("_tb"))
    first = keyed.groupBy(F.col(run).alias("_frun"), F.col("_text").alias("_ftext")).agg(F.min(F.struct(ts, "_tb")).alias("_first"))
    joined = keyed.join(first, keyed[run].eqNullSafe(first["_frun"]) & (keyed["_text"] == first["_ftext"]), "inner")
    return joined.filter(F.col("_first._tb") != F.col("_tb")).select("doc_id", run, F.col("_first._tb").alias("first_doc_id"))
