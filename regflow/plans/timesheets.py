"""Monthly timesheet reload: flatten fetched pages, then replace each fetched month of the hours
table, leaving the other months alone.

A page is ``{fullResultSize, from, count, fetchedAt, values: [{id, date, hours, project,
employee, activity}]}`` and its source name carries the period (``dateFrom`` / ``dateTo``). A
*fetch* is all pages of one month with one ``fetchedAt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.operators.filters import filter_month
from regflow.session import cut_lineage, scratch_path
from regflow.sources.sinks import replace_months, write_table
from regflow.sources.tables import Register, landing_channel

# Every member is read as text and converted leniently, so one odd entry never nulls its page.
PAGE_SCHEMA = "fetchedAt string, values array<struct<id:string, date:string, hours:string, project:string, employee:string, activity:string>>"

HOURS_COLUMNS = ("ext_id", "pdate", "project_id", "employee_id", "activity_id", "hours")
HOURS_SCHEMA = "ext_id bigint, pdate date, project_id bigint, employee_id bigint, activity_id bigint, hours double, month date"


def nested_id(obj: Column) -> Column:
    """The ``id`` of a nested object held as JSON text; 0 when the member is missing, null, not
    an object or has no id."""
    return F.coalesce(F.get_json_object(obj, "$.id").try_cast("bigint"), F.lit(0).cast("bigint"))


def period_date(source_name: Column, name: str) -> Column:
    """The date that the source name gives for ``name``; null without a readable one."""
    return F.try_to_date(F.regexp_extract(source_name, name + r"=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per entry of every page: period, fetch time, id, date, three nested ids, hours. A page
    without entries gives one row with ``is_entry`` false, so that its month and fetch still count."""
    parsed = pages.select(
        "doc_id",
        "landed_at",
        period_date(F.col("source_name"), "dateFrom").alias("period_from"),
        period_date(F.col("source_name"), "dateTo").alias("period_to"),
        F.from_json(F.col("body"), PAGE_SCHEMA).alias("_p"),
    )
    readable = parsed.filter(F.col("_p.values").isNotNull())
    entries = readable.select("*", F.col("_p.fetchedAt").try_cast("timestamp_ntz").alias("fetched_at"), F.explode_outer("_p.values").alias("_e"))
    return entries.select(
        "doc_id",
        "landed_at",
        "period_from",
        "period_to",
        "fetched_at",
        F.col("_e.id").try_cast("bigint").alias("ext_id"),
        F.try_to_date(F.col("_e.date"), "yyyy-MM-dd").alias("pdate"),
        nested_id(F.col("_e.project")).alias("project_id"),
        nested_id(F.col("_e.employee")).alias("employee_id"),
        nested_id(F.col("_e.activity")).alias("activity_id"),
        F.col("_e.hours").try_cast("double").alias("hours"),
        F.col("_e").isNotNull().alias("is_entry"),
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """(doc_id, entry, reason) of pages that hold no list of entries or name no month; ``entry`` is null,
    as it is the page that is set aside."""
    no_entries = F.from_json(F.col("body"), PAGE_SCHEMA)["values"].isNull()
    reason = F.when(no_entries, F.lit("page unreadable")).when(period_date(F.col("source_name"), "dateFrom").isNull(), F.lit("page names no month"))
    return pages.select("doc_id", F.lit(None).cast("string").alias("entry"), reason.alias("reason")).filter(F.col("reason").isNotNull())


def timesheet_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_channel(Register(spark, base_dir).landing, "timesheet_api")


def flatten_timesheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetched timesheet page as one row per entry."""
    flat = flatten_pages(timesheet_pages(spark, base_dir))
    return flat.filter("is_entry").select("doc_id", "period_from", "period_to", "fetched_at", *HOURS_COLUMNS)


def month_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and true last day of every month pages were fetched for."""
    months = timesheet_pages(spark, base_dir).select(F.trunc(period_date(F.col("source_name"), "dateFrom"), "month").alias("month_start"))
    return months.filter(F.col("month_start").isNotNull()).distinct().select("month_start", F.last_day("month_start").alias("month_end"))


def latest_fetch_entries(flat: DataFrame) -> DataFrame:
    """Entries of each month's latest fetch (greatest ``fetched_at``), with ``month`` and a
    rejection ``reason`` (null hours, unreadable date, date outside the month)."""
    flat = flat.withColumn("month", F.trunc("period_from", "month"))
    latest = flat.groupBy("month").agg(F.max("fetched_at").alias("_latest"))
    current = flat.filter("is_entry").join(latest, "month", "inner").filter(F.col("fetched_at") == F.col("_latest")).drop("_latest")
    reason = (
        F.when(F.col("ext_id").isNull(), F.lit("entry without a numeric id"))
        .when(F.col("hours").isNull(), F.lit("hours missing"))
        .when(F.col("pdate").isNull(), F.lit("date unreadable"))
        .when((F.col("pdate") < F.col("month")) | (F.col("pdate") > F.last_day("month")), F.lit("date outside the month"))
    )
    return current.withColumn("reason", reason)


def last_landed(entries: DataFrame) -> DataFrame:
    """One row for each entry id: that of the page landed last."""
    last = Window.partitionBy("ext_id").orderBy(F.col("landed_at").desc(), F.col("doc_id").desc())
    return entries.withColumn("_rank", F.row_number().over(last)).filter(F.col("_rank") == 1).drop("_rank")


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """The hours table; a table without any month yet has no rows."""
    return spark.read.schema(HOURS_SCHEMA).parquet(path).select("month", *HOURS_COLUMNS)


def net_hours(flat: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(loadable rows, quarantined rows, fetched months) of a reload.

    Loadable rows keep one row per entry id: the entry of the page landed last.
    """
    entries = latest_fetch_entries(flat)
    loadable = last_landed(entries.filter(F.col("reason").isNull())).select("month", *HOURS_COLUMNS)
    rejected = entries.filter(F.col("reason").isNotNull()).select("doc_id", "month", *HOURS_COLUMNS, "reason")
    months = flat.select(F.trunc("period_from", "month").alias("month")).filter(F.col("month").isNotNull()).distinct()
    return loadable, rejected, months


def reload_months(spark: SparkSession, pages: DataFrame, target: str, quarantine: str) -> None:
    """Validate and stage the fetched months, quarantine rejected entries, then replace exactly
    the fetched months of the month-partitioned table at ``target``."""
    loadable, rejected, months = net_hours(flatten_pages(pages))
    staged = cut_lineage(loadable, spark, "hours-staged")
    write_table(rejected, quarantine)
    fetched = [r[0].isoformat() for r in months.collect()]
    replace_months(staged, target, fetched)


def reload_timesheet_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload every fetched month into a fresh hours table and return the table."""
    target = scratch_path(spark, "hours")
    reload_months(spark, timesheet_pages(spark, base_dir), target, scratch_path(spark, "hours-quarantine"))
    return read_hours(spark, target)


def timesheet_month_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """February 2024 of the reloaded hours table (29 February included)."""
    hours = reload_timesheet_month(spark, base_dir)
    return filter_month(hours, "pdate", 2024, 2).select(*HOURS_COLUMNS)


def project_hours(hours: DataFrame) -> DataFrame:
    """Hours, entries and people of each month and project; project 0 gathers entries without one."""
    known = F.when(F.col("employee_id") != 0, F.col("employee_id"))
    return hours.groupBy("month", "project_id").agg(
        F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("entries"), F.count_distinct(known).alias("employees")
    )


def project_month_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly project report from the reloaded hours table."""
    return project_hours(reload_timesheet_month(spark, base_dir))


def refetch_changes(flat: DataFrame) -> DataFrame:
    """For months fetched two or more times: entries added, removed or changed between the
    previous and the latest fetch. Fetches are ranked on the small (month, fetched_at) table;
    entries without a numeric id cannot be followed between fetches and are left out."""
    flat = flat.withColumn("month", F.trunc("period_from", "month"))
    fetches = flat.select("month", "fetched_at").distinct()
    flat = flat.filter(F.col("ext_id").isNotNull())
    rank = Window.partitionBy("month").orderBy(F.col("fetched_at").desc())
    ranked = fetches.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") <= 2)
    entries = flat.join(ranked, ["month", "fetched_at"], "inner")
    last_page = Window.partitionBy("month", "_r", "ext_id").orderBy(F.col("landed_at").desc(), F.col("doc_id").desc())
    entries = entries.withColumn("_p", F.row_number().over(last_page)).filter(F.col("_p") == 1)
    value = F.struct("pdate", "project_id", "employee_id", "activity_id", "hours")
    new = entries.filter(F.col("_r") == 1).select("month", "ext_id", value.alias("_new"))
    old = entries.filter(F.col("_r") == 2).select("month", "ext_id", value.alias("_old"))
    twice = ranked.filter(F.col("_r") == 2).select("month")
    both = new.join(twice, "month", "left_semi").join(old, ["month", "ext_id"], "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(~F.col("_new").eqNullSafe(F.col("_old")), F.lit("changed"))
    )
    return both.select("month", "ext_id", change.alias("change")).filter(F.col("change").isNotNull())


def timesheet_refetch_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries added, removed or changed between a month's previous and latest fetch."""
    return refetch_changes(flatten_pages(timesheet_pages(spark, base_dir)))
