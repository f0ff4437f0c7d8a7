"""Hub test-run jobs over the sender and listener logs of the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators import messages as msg
from regflow.operators import timeline
from regflow.plans.messages import hub_posts
from regflow.sources.tables import Register, landing_channel

_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"


def _hub_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing_channel(Register(spark, base_dir).landing, "hub_send", "hub_listen")


def hub_event_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged event of every hub run numbered and timed within its run."""
    ev = _hub_events(spark, base_dir).select("doc_id", "run_id", "thread_no", "landed_at")
    return timeline.event_timeline(ev).select("doc_id", "run_id", "thread_no", "seq", "delta_us", "elapsed_us")


def align_sender_listener(spark: SparkSession, base_dir: str) -> DataFrame:
    """The n-th sender event of each run beside its n-th listener event."""
    ev = _hub_events(spark, base_dir).select("doc_id", "run_id", "thread_no", "landed_at")
    aligned = timeline.align_lanes(ev)
    return aligned.select(
        "run_id",
        F.col("n").cast("int").alias("n"),
        F.col("left.doc_id").alias("sender_doc_id"),
        F.col("left.thread_no").alias("sender_thread"),
        F.col("right.doc_id").alias("listener_doc_id"),
    )


def hub_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run side by side: sent and received texts with their sequence and timing."""
    ev = _hub_events(spark, base_dir).select("doc_id", "run_id", "thread_no", "landed_at", "body")
    timed = timeline.event_timeline(ev).select("doc_id", "body", "seq", "delta_us", "elapsed_us")
    aligned = align_sender_listener(spark, base_dir)
    s = timed.select(*[F.col(c).alias(f"s_{c}") for c in timed.columns])
    li = timed.select(*[F.col(c).alias(f"l_{c}") for c in timed.columns])
    out = aligned.join(s, aligned["sender_doc_id"] == s["s_doc_id"], "left").join(li, aligned["listener_doc_id"] == li["l_doc_id"], "left")
    return out.select(
        "run_id",
        "n",
        F.col("s_body").alias("sender_text"),
        F.col("s_seq").cast("int").alias("sender_seq"),
        F.col("s_delta_us").alias("sender_delta_us"),
        F.col("s_elapsed_us").alias("sender_elapsed_us"),
        F.col("l_body").alias("listener_text"),
        F.col("l_seq").cast("int").alias("listener_seq"),
        F.col("l_delta_us").alias("listener_delta_us"),
        F.col("l_elapsed_us").alias("listener_elapsed_us"),
    )


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listener lines repeating an earlier line of the same run."""
    lines = landing_channel(Register(spark, base_dir).landing, "hub_listen")
    lines = lines.filter(F.length(msg.trimmed_body()) > 2)
    return timeline.repeated_lines(lines)


def hub_messages(landing: DataFrame) -> DataFrame:
    """One row per message of each run, with its numbers of posts and received lines and the earliest of
    each. Documents are the same message when they have the same form body."""
    read = hub_posts(landing).filter(F.col("_reject").isNull())
    is_post = F.col("channel") == "hub_send"
    at = F.struct("landed_at", "doc_id")
    return read.groupBy("run_id", F.sha2("form_body", 256).alias("_message")).agg(
        F.count_if(is_post).alias("posted"),
        F.count_if(~is_post).alias("received"),
        F.min(F.when(is_post, at)).alias("_post"),
        F.min(F.when(~is_post, at)).alias("_line"),
    )


def reconcile(landing: DataFrame) -> DataFrame:
    """Each message with whether it arrived as often as it was posted."""
    outcome = (
        F.when(F.col("posted") == 0, F.lit("unposted"))
        .when(F.col("received") < F.col("posted"), F.lit("lost"))
        .when(F.col("received") > F.col("posted"), F.lit("repeated"))
        .otherwise(F.lit("delivered"))
    )
    return hub_messages(landing).select(F.coalesce("_post.doc_id", "_line.doc_id").alias("doc_id"), "run_id", "posted", "received", outcome.alias("outcome"))


def reconcile_hub_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which posted messages of each hub run arrived, were lost or came repeatedly, and which arrived
    without a post."""
    return reconcile(_hub_events(spark, base_dir))


def delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Microseconds from each received envelope's stated send time to its landing."""
    env = msg.unwrap_envelopes(landing_channel(Register(spark, base_dir).landing, "hub_listen"))
    readable = env.filter(F.col("ts").rlike(_TS_PATTERN))
    sent = F.col("ts").try_cast("timestamp_ntz")
    return readable.select(
        "doc_id", "refid", sent.alias("sent_at"), "landed_at", timeline.micros_between(sent, F.col("landed_at")).alias("lag_us")
    ).filter(F.col("sent_at").isNotNull())


def latency_report(messages: DataFrame) -> DataFrame:
    """Numbers of messages and exact percentiles of their latency by ``category`` and ``threads``.

    ``messages`` has a row for each posted message: doc_id, category, threads and latency_us, null for one
    that never arrived. Latencies are numbered in order, so no task sorts a whole category."""
    keys = ["category", "threads"]
    counts = messages.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"), F.count("latency_us").alias("arrived"), F.max("latency_us").alias("max_us"))
    ranked = timeline.number_within(messages.filter(F.col("latency_us").isNotNull()), keys, "latency_us", "doc_id")
    sizes = counts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("arrived").alias("_n"))
    same = F.col("category").eqNullSafe(F.col("_category")) & F.col("threads").eqNullSafe(F.col("_threads"))
    # The least latency that p percent of n don't exceed is number ceil(n * p / 100).
    at = {name: F.ceil(F.col("_n") * percent / 100) for name, percent in (("median_us", 50), ("p95_us", 95))}
    found = ranked.join(sizes, same).groupBy("_category", "_threads").agg(*[F.max(F.when(F.col("_seq") == number, F.col("latency_us"))).alias(name) for name, number in at.items()])
    return counts.join(found, same, "left").select(*keys, "messages", "arrived", "median_us", "p95_us", "max_us")


def hub_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many posted messages arrive and how fast, by hub category and number of parallel senders."""
    events = _hub_events(spark, base_dir)
    posts = events.filter(F.col("channel") == "hub_send")
    threads = posts.groupBy(F.col("run_id").alias("_run")).agg(F.count_distinct(F.when(F.col("thread_no") > 0, F.col("thread_no"))).alias("threads"))
    posted = hub_messages(events).filter("posted > 0").select(
        "run_id", F.col("_post.doc_id").alias("doc_id"), timeline.micros_between(F.col("_post.landed_at"), F.col("_line.landed_at")).alias("latency_us")
    )
    with_category = posted.join(posts.select("doc_id", "category"), "doc_id")
    return latency_report(with_category.join(threads, with_category["run_id"].eqNullSafe(threads["_run"])).select("doc_id", "category", "threads", "latency_us"))
