"""Streaming jobs: restarts from a checkpoint lose and repeat nothing; late rows still count.

Inputs are made up for the test, or copies of the smallest delivered tables split into files.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from logtide.operators.landing import move_plan
from logtide.schemas import LOG_LINES_SCHEMA, NOTIFICATIONS_SCHEMA
from logtide.streaming.alerts import run_cdn_error_alerts
from logtide.streaming.ingest import run_ingest


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, returning their paths in arrival order."""
    df = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        df.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(paths, landing, upto):
    """Move the first ``upto`` staged files into the landing folder (one Parquet file each)."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def test_ingest_restarts_without_loss_or_repeats(spark, data_dir, work_dir):
    messages = spark.read.schema(NOTIFICATIONS_SCHEMA).parquet(os.path.join(data_dir, "sf0.001",
                                                                            "landing_notifications.parquet"))
    staged = split_into_files(messages, os.path.join(work_dir, "staged"), 3)
    landing, plan, ckpt = (os.path.join(work_dir, n) for n in ("landing", "plan", "ckpt"))
    arrive(staged, landing, 1)
    run_ingest(spark, landing, plan, ckpt, files_per_batch=1)
    arrive(staged, landing, 3)
    run_ingest(spark, landing, plan, ckpt, files_per_batch=1)
    got = sorted(map(tuple, spark.read.parquet(plan).collect()), key=str)
    want = sorted(map(tuple, move_plan(messages).collect()), key=str)
    assert got == want
    run_ingest(spark, landing, plan, ckpt, files_per_batch=1)
    assert spark.read.parquet(plan).count() == len(want)


def cdn_line(minute, second, status, host="a.example"):
    return "\t".join(["2024-01-15", f"09:{minute:02d}:{second:02d}", "FRA2", "10", "192.0.2.1", "GET", host, "/x",
                      str(status)] + ["-"] * 17)


def test_error_alerts_count_late_rows_once(spark, work_dir):
    key = "cloudfronts/E1.2024-01-15-09.abc.gz"
    early = [(key, i, cdn_line(1, i, 503 if i % 4 == 0 else 200)) for i in range(12)]
    late = [(key, 100 + i, cdn_line(3, i, 200)) for i in range(12)]
    other = [(key, 200 + i, cdn_line(7, i, 200, "b.example")) for i in range(30)]
    staged = os.path.join(work_dir, "staged")
    landing = os.path.join(work_dir, "landing")
    parts = [early, other, late]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, LOG_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(staged, f"p{i}"))
    paths = [os.path.join(staged, f"p{i}") for i in range(3)]
    state, ckpt, out = (os.path.join(work_dir, n) for n in ("state", "ckpt", "alerts"))
    arrive(paths, landing, 2)
    first = run_cdn_error_alerts(spark, landing, state, ckpt, out, files_per_batch=1).collect()
    assert first == []
    arrive(paths, landing, 3)
    rows = run_cdn_error_alerts(spark, landing, state, ckpt, out, files_per_batch=1).collect()
    assert [(r.host, r.requests, r.errors) for r in rows] == [("a.example", 24, 3)]
    again = run_cdn_error_alerts(spark, landing, state, ckpt, out, files_per_batch=1).collect()
    assert [(r.host, r.requests, r.errors) for r in again] == [("a.example", 24, 3)]


def audit_doc(n, minute, principal="arn:aws:iam::111122223333:user/demo", fail_every=0):
    # Made-up audit records for the test.
    recs = [{"eventTime": f"2024-01-15T09:{minute + (i % 5):02d}:{i % 60:02d}Z", "eventSource": "s3.example",
             "eventName": "GetObject", "eventID": f"e-{minute}-{i}",
             "errorCode": "AccessDenied" if fail_every and i % fail_every == 0 else None,
             "userIdentity": {"type": "IAMUser", "arn": principal}} for i in range(n)]
    return json.dumps({"Records": recs})


def test_audit_bursts_count_every_delivery_once(spark, work_dir):
    from logtide.schemas import AUDIT_FILES_SCHEMA
    from logtide.streaming.alerts import run_audit_bursts
    key = ("cloudtrail/AWSLogs/111122223333/CloudTrail/eu-central-1/2024/01/15/"
           "111122223333_CloudTrail_eu-central-1_20240115T0910Z_{}.json.gz")
    parts = [[(key.format("a"), audit_doc(30, 1, fail_every=10))], [(key.format("b"), audit_doc(25, 3))],
             [(key.format("c"), audit_doc(10, 30))]]
    staged = os.path.join(work_dir, "staged")
    paths = []
    for i, rows in enumerate(parts):
        path = os.path.join(staged, f"p{i}")
        spark.createDataFrame(rows, AUDIT_FILES_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    landing = os.path.join(work_dir, "landing")
    state, ckpt, out = (os.path.join(work_dir, n) for n in ("state", "ckpt", "bursts"))
    arrive(paths, landing, 1)
    assert run_audit_bursts(spark, landing, state, ckpt, out, files_per_batch=1).collect() == []
    arrive(paths, landing, 3)
    rows = run_audit_bursts(spark, landing, state, ckpt, out, files_per_batch=1).collect()
    assert [(r.calls, r.failures) for r in rows] == [(55, 3)]
