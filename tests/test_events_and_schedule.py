"""The event table and the hourly schedule against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from logtide.plans import jobs
from logtide.plans.schedule import due_hours
from logtide.streaming.events import merge_batch, read_events, run_event_store

# Made-up audit files: repeats within and across files, ids that are no text, and damaged documents.
FILES = [("b", [{"eventID": "1", "eventName": "late"}, {"eventID": "1"}, {"eventID": 5}, {"eventID": ""}, {}, 3]),
         ("a", [{"eventID": "1", "eventName": "first", "eventTime": "2024-05-06T07:08:09Z", "userIdentity": {"arn": "x"}}]),
         ("c", [{"eventID": "2", "eventTime": "soon"}, {"eventID": "5", "errorCode": None}]), ("d", [])]


def rows(table):
    return sorted((r.eventid, r.eventname, r.principal, str(r.eventtime), r.deliveries, r.files) for r in table.collect())


EXPECTED = [("1", "first", "x", "2024-05-06 07:08:09", 3, 2), ("2", None, None, "None", 1, 1), ("5", None, None, "None", 1, 1)]


@pytest.fixture()
def utc(monkeypatch):
    import time
    monkeypatch.setenv("TZ", "UTC")
    time.tzset()


def test_events_count_once_in_any_order_and_after_restarts(spark, work_dir, utc):
    files = [(k, json.dumps({"Records": r})) for k, r in FILES] + [("e", json.dumps({"Records": FILES[0][1]}) + "x")]
    for turn, order in enumerate((files, files[::-1])):
        landed, store = f"{work_dir}/landed{turn}", f"{work_dir}/events{turn}"
        for i, file in enumerate(order):
            spark.createDataFrame([file], "file_key string, body string").coalesce(1).write.mode("append").parquet(landed)
            if i in (1, 4):  # two starts, each with several batches
                found = run_event_store(spark, landed, store, f"{work_dir}/progress{turn}", files_per_batch=1, buckets=3)
        assert rows(found) == EXPECTED
    # A batch that is repeated after a stop replaces what it had added.
    last = spark.createDataFrame([("f", json.dumps({"Records": [{"eventID": "2"}]}))], "file_key string, body string")
    for _ in range(2):
        merge_batch(last, 99, store, 3)
    assert [r[4:] for r in rows(read_events(spark, store))] == [(3, 2), (2, 2), (1, 1)]


def test_event_store_equals_plain_python(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    found = defaultdict(list)
    for r in spark.read.parquet(f"{source}/audit_log_files.parquet").collect():
        try:
            records = json.loads(r.body)["Records"]
        except ValueError:
            continue
        for record in records or []:
            if isinstance(record.get("eventID"), str) and record["eventID"]:
                found[record["eventID"]].append((r.file_key.encode(), record.get("eventName")))
    expected = {i: (min(x, key=lambda y: y[0])[1], len(x), len({k for k, _ in x})) for i, x in found.items()}
    assert {r.eventid: (r.eventname, r.deliveries, r.files) for r in jobs.audit_event_store(spark, source).collect()} == expected


def test_schedule_counts_files_by_their_arrival(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    key = ("family", "year", "month", "day", "hour")
    replay = {tuple(r[c] for c in key): r for r in jobs.scheduled_hours_replay(spark, source).collect()}
    arrived = {}
    for r in jobs._routed(spark, source).selectExpr("*", "unix_seconds(received_at) as at", "unix_seconds(hour_end) as end").collect():
        if r.family in ("cloudfront", "s3access", "cloudtrail"):
            name = (*[r[c] for c in key], r.key)
            arrived[name] = (min(r.at, arrived.get(name, (r.at,))[0]), r.end)
    for name, r in replay.items():
        own = [at <= end + 1200 for n, (at, end) in arrived.items() if n[:-1] == name]
        assert (r.files, r.late_files) == (sum(own), len(own) - sum(own))
    assert len({n[:-1] for n in arrived} - set(replay)) == 0 and len(replay) % 3 == 0
    hour = next(n for n, r in replay.items() if r.search_rows)
    at = dt.datetime(*map(int, hour[1:]), tzinfo=dt.timezone.utc) + dt.timedelta(minutes=80)
    one = {tuple(r[c] for c in key): r for r in jobs.scheduled_hours_replay(spark, source, at=at).collect()}
    assert len(one) == 3 and all(r == replay[n] for n, r in one.items())


def test_due_hours():
    at = dt.datetime(2024, 3, 1, 0, 20, tzinfo=dt.timezone.utc)
    assert due_hours(at) == (("2024", "02", "29", "23"), ("2024", "03", "01", "00"))
    assert due_hours(at.replace(minute=55))[1] == ("2024", "03", "01", "01")
