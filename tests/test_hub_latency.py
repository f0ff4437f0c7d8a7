"""Latency percentiles are latencies that occurred, as in a plain sort."""

from __future__ import annotations

import math
import random

from regflow.plans.hub import hub_latency_report, latency_report, reconcile_hub_messages


def test_percentiles_equal_a_plain_sort(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 2]), rng.choice([1, 4]), rng.choice([None, rng.randrange(-50, 50)])) for i in range(400)] + [(1000, 9, 1, None)]
    got = latency_report(spark.createDataFrame(rows, "doc_id long, category int, threads long, latency_us long")).collect()
    expected = set()
    for key in {r[1:3] for r in rows}:
        mine = [r[3] for r in rows if r[1:3] == key]
        sorted_ = sorted(x for x in mine if x is not None)
        figures = [sorted_[math.ceil(len(sorted_) * p / 100) - 1] for p in (50, 95, 100)] if sorted_ else [None] * 3
        expected.add((*key, len(mine), len(sorted_), *figures))
    assert set(map(tuple, got)) == expected


def test_every_posted_message_counts(spark, odd_dir):
    report = hub_latency_report(spark, odd_dir)
    posted = reconcile_hub_messages(spark, odd_dir).filter("outcome <> 'unposted'").count()
    assert posted and report.groupBy().sum("messages").first()[0] == posted
