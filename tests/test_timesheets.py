"""Month reload on made-up timesheet pages: other months survive, an empty month is cleared,
rejected entries are quarantined, and running twice changes nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from regflow.plans import timesheets as ts
from regflow.plans.timesheets import reload_months

SCHEMA = "doc_id bigint, channel string, source_name string, landed_at timestamp_ntz, body string"


def _page(doc_id, month_from, month_to, fetched, entries, landed):
    # Made-up page of the accounting API.
    body = json.dumps({"fullResultSize": len(entries), "from": 0, "count": len(entries), "fetchedAt": fetched, "values": entries})
    name = f"timesheet/entry?dateFrom={month_from}&dateTo={month_to}&from=0&count=1000"
    return (doc_id, "timesheet_api", name, landed, body)


def _entry(i, date, hours, project=5):
    return {"id": i, "date": date, "hours": hours, "project": {"id": project} if project else None, "employee": {"id": 7}, "activity": {"id": 9}}


def test_reload_replaces_only_fetched_months(spark):
    folder = tempfile.mkdtemp(prefix="hours-", dir="/tmp")
    target, quarantine = os.path.join(folder, "hours"), os.path.join(folder, "quarantine")
    first = [
        _page(1, "2024-01-01", "2024-01-31", "2024-02-01T03:00:00", [_entry(10, "2024-01-05", 7.5), _entry(11, "2024-01-31", 0.5, None)], dt.datetime(2024, 2, 1, 3)),
        _page(2, "2024-02-01", "2024-02-29", "2024-03-01T03:00:00", [_entry(20, "2024-02-29", 5.5), _entry(21, "2024-03-01", 1.0), _entry(22, "2024-02-10", None)], dt.datetime(2024, 3, 1, 3)),
    ]
    reload_months(spark, spark.createDataFrame(first, SCHEMA), target, quarantine)
    got = {(r.ext_id, str(r.month), r.hours, r.project_id) for r in spark.read.parquet(target).collect()}
    assert got == {(10, "2024-01-01", 7.5, 5), (11, "2024-01-01", 0.5, 0), (20, "2024-02-01", 5.5, 5)}
    assert {(r.ext_id, r.reason) for r in spark.read.parquet(quarantine).collect()} == {(21, "date outside the month"), (22, "hours missing")}

    # February is fetched again with nothing loadable: it is cleared, January stays.
    again = [_page(3, "2024-02-01", "2024-02-29", "2024-03-10T05:00:00", [_entry(23, "2024-02-11", None)], dt.datetime(2024, 3, 10, 5))]
    for _ in range(2):
        reload_months(spark, spark.createDataFrame(again, SCHEMA), target, quarantine + "-2")
        got = {(r.ext_id, str(r.month)) for r in spark.read.parquet(target).collect()}
        assert got == {(10, "2024-01-01"), (11, "2024-01-01")}


def _month_page(spark, month_end, fetched_at, values, doc_id):
    """A page of the accounting API, made up for the test."""
    source = f"dateFrom={month_end[:7]}-01&dateTo={month_end}" if month_end else "no period"
    body = f'{{"fetchedAt": "{fetched_at}", "values": {values}}}'
    return spark.createDataFrame([(doc_id, source, body)], "doc_id long, source_name string, body string").withColumn("landed_at", F.lit(fetched_at).cast("timestamp_ntz"))


def test_an_empty_latest_fetch_empties_its_month(spark, tmp_path):
    entry = '[{"id": 1, "date": "2024-02-03", "hours": 2}]'
    first = _month_page(spark, "2024-02-29", "2024-03-01 00:00:00", entry, 1)
    empty = _month_page(spark, "2024-02-29", "2024-03-02 00:00:00", "[]", 2)
    nameless = _month_page(spark, None, "2024-03-02 00:00:00", entry, 3)
    together, later = str(tmp_path / "together"), str(tmp_path / "later")
    ts.reload_months(spark, first.union(empty).union(nameless), together, str(tmp_path / "q1"))
    ts.reload_months(spark, first, later, str(tmp_path / "q2"))
    assert spark.read.parquet(later).count() == 1
    ts.reload_months(spark, empty, later, str(tmp_path / "q3"))
    for target in (together, later):
        assert spark.read.schema("ext_id long, month date").parquet(target).count() == 0
    changes = ts.refetch_changes(ts.flatten_pages(first.union(empty))).collect()
    assert [(r["ext_id"], r["change"]) for r in changes] == [(1, "removed")]
