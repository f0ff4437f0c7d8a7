"""Timesheet pages loaded as they land: each fetch replaces its month of the hours table.

The pages of one fetch may land apart, and a page of an old fetch may land after a newer one. So the
entries of every page are kept, by batch and month, and a month of the hours table always follows from
all of its pages: the entries of its newest fetch. That makes the result independent of the order in
which pages land and of the cut into batches, and a repeated batch replaces what it wrote before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.plans.timesheets import HOURS_COLUMNS, HOURS_SCHEMA, flatten_pages, last_landed, latest_fetch_entries, unreadable_pages
from regflow.session import cut_lineage
from regflow.sources.sinks import replace_months
from regflow.streaming.landing_stream import overwrite_batch, run_stream

ENTRY_SCHEMA = (
    "doc_id bigint, landed_at timestamp_ntz, period_from date, period_to date, fetched_at timestamp_ntz, "
    "ext_id bigint, pdate date, project_id bigint, employee_id bigint, activity_id bigint, hours double, is_entry boolean, batch bigint, month date"
)


def read_entries(spark: SparkSession, entries_dir: str) -> DataFrame:
    """The entries of all pages landed so far."""
    return spark.read.schema(ENTRY_SCHEMA).parquet(entries_dir)


def load_page_batch(batch: DataFrame, batch_id: int, entries_dir: str, hours: str, quarantine: str) -> None:
    """Keep the entries of newly landed pages, and write the months anew that they change."""
    spark = batch.sparkSession
    flat = flatten_pages(batch).withColumn("month", F.trunc("period_from", "month")).filter(F.col("month").isNotNull())
    overwrite_batch(flat, entries_dir, batch_id, partition_by=("month",))
    entries = read_entries(spark, entries_dir)
    landed = entries.filter(F.col("batch") == batch_id)
    rejected = latest_fetch_entries(landed).filter(F.col("reason").isNotNull()).select("doc_id", F.col("ext_id").cast("string").alias("entry"), "reason")
    overwrite_batch(unreadable_pages(batch).unionByName(rejected), quarantine, batch_id)

    # Months are few. An entry may have moved from one month to another, where it then counts once,
    # so a month changes with every month that it shares entries with.
    landed_months = [r[0] for r in landed.select("month").distinct().collect()]
    if not landed_months:
        return
    newest = latest_fetch_entries(entries).filter(F.col("reason").isNull())
    moved = entries.filter(F.col("month").isin(landed_months)).select("ext_id").distinct()
    changed = {*landed_months, *(r[0] for r in newest.join(moved, "ext_id", "left_semi").select("month").distinct().collect())}
    rivals = newest.filter(F.col("month").isin(list(changed))).select("ext_id").distinct()
    loadable = last_landed(newest.join(rivals, "ext_id", "left_semi")).filter(F.col("month").isin(list(changed)))
    replace_months(cut_lineage(loadable.select("month", *HOURS_COLUMNS), spark, "hours-staged"), hours, [m.isoformat() for m in changed])


def load_timesheets_stream(spark: SparkSession, pages: DataFrame, entries_dir: str, hours: str, quarantine: str, checkpoint: str, available_now: bool = True):
    """Load every timesheet page of the stream ``pages`` into the month-partitioned table ``hours``.
    Rejected entries and unreadable pages go to ``quarantine`` with a reason."""
    # The table is there before the first page is.
    spark.createDataFrame([], HOURS_SCHEMA).write.mode("append").partitionBy("month").parquet(hours)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_page_batch(batch, batch_id, entries_dir, hours, quarantine)

    return run_stream(pages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), available_now)
