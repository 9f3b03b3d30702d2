"""Routing and landing reports against a plain-Python reading of the same notifications."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import os
import re
from collections import defaultdict
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest

from logtide.operators.landing import duplicate_keys, files_per_hour, late_file_hours, move_plan, object_records, route

RULES = [
    ("cloudfront", re.compile(r"^cloudfronts/([^.]*)\.(\d{4})-(\d{2})-(\d{2})-(\d{2})\.(.*)$", re.S), (2, 3, 4, 5)),
    ("s3access", re.compile(r"^s3buckets/(\d{4})-(\d{2})-(\d{2})-(\d{2})-(.*)$", re.S), (1, 2, 3, 4)),
    ("cloudtrail", re.compile(r"^cloudtrail/AWSLogs/[^/]*/CloudTrail/[^/]*/(\d{4})/(\d{2})/(\d{2})/.*\d{8}T(\d{2}).*$", re.S),
     (1, 2, 3, 4)),
    ("digest", re.compile(r"^cloudtrail/AWSLogs/[^/]*/CloudTrail-Digest/[^/]*/(\d{4})/(\d{2})/(\d{2})/.*\d{8}T(\d{2}).*$",
                          re.S), (1, 2, 3, 4)),
]


def decode(key):
    try:
        return unquote_plus(key, errors="strict")
    except UnicodeDecodeError:
        return key


def real(y, m, d, h):
    y, m, d, h = int(y), int(m), int(d), int(h)
    return 1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1] and h <= 23


def expected_plan(messages):
    out = []
    for mid, received, body in messages:
        doc = json.loads(body)
        for rec in doc.get("Records") or []:
            s3 = rec.get("s3") or {}
            bucket = (s3.get("bucket") or {}).get("name")
            raw = (s3.get("object") or {}).get("key")
            key = decode(raw) if raw is not None else None
            family, parts = "unrecognized", (None,) * 4
            for name, rx, groups in RULES:
                m = rx.match(key or "")
                if m and real(*(m.group(g) for g in groups)):
                    family, parts = name, tuple(m.group(g) for g in groups)
                    break
            base = (key or "").rsplit("/", 1)[-1]
            part = "year={}/month={}/day={}/hour={}/".format(*parts)
            target = {
                "cloudfront": lambda: f"cloudfronts/raw/{part}{key[len('cloudfronts/'):]}",
                "s3access": lambda: f"s3buckets/raw/{part}{key[len('s3buckets/'):]}",
                "cloudtrail": lambda: f"cloudtrail/raw/{part}{base}",
                "digest": lambda: f"cloudtrail/digest/{part}{base}",
                "unrecognized": lambda: f"unrecognized/{received.strftime('%Y-%m-%d-%H')}_{base}",
            }[family]()
            size = (s3.get("object") or {}).get("size")
            out.append(dict(message_id=mid, received_at=received, bucket=bucket, key=key, family=family,
                            year=parts[0], month=parts[1], day=parts[2], hour=parts[3],
                            copy_source=None if bucket is None or key is None else f"{bucket}/{key}",
                            target_key=target, size=size))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def delivered(request, data_dir, spark):
    path = os.path.join(data_dir, request.param, "landing_notifications.parquet")
    table = pq.read_table(path).to_pylist()
    messages = [(r["message_id"], r["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None), r["body"])
                for r in table]
    return spark.read.parquet(path), expected_plan(messages)


COLUMNS = ["message_id", "received_at", "bucket", "key", "family", "year", "month", "day", "hour", "copy_source",
           "target_key"]


def test_move_plan_matches_plain_python(delivered):
    df, expected = delivered
    got = sorted((tuple(r[c] for c in COLUMNS) for r in move_plan(df).collect()), key=repr)
    want = sorted((tuple(e[c] for c in COLUMNS) for e in expected), key=repr)
    assert got == want


def test_landing_reports_match_plain_python(delivered):
    df, expected = delivered
    dups = defaultdict(list)
    for e in expected:
        dups[(e["bucket"], e["key"])].append(e)
    want_dups = {k: (len(v), len({x["message_id"] for x in v})) for k, v in dups.items() if len(v) > 1}
    got_dups = {(r.bucket, r.key): (r.notices, r.messages) for r in duplicate_keys(object_records(df)).collect()}
    assert got_dups == want_dups

    routed = route(object_records(df))
    hours = defaultdict(list)
    for e in expected:
        if e["family"] != "unrecognized":
            hours[(e["family"], e["year"], e["month"], e["day"], e["hour"])].append(e)
    want = {}
    for k, v in hours.items():
        sizes = defaultdict(list)
        for x in v:
            sizes[(x["bucket"], x["key"])].append(x["size"])
        maxes = [max((s for s in ss if s is not None), default=None) for ss in sizes.values()]
        total = sum(m for m in maxes if m is not None) if any(m is not None for m in maxes) else None
        want[k] = (len(v), len(sizes), total, len({x["message_id"] for x in v}))
    got = {(r.family, r.year, r.month, r.day, r.hour): (r.records, r.files, r.bytes, r.messages)
           for r in files_per_hour(routed).collect()}
    assert got == want

    late = defaultdict(list)
    for e in expected:
        if e["family"] in ("cloudfront", "s3access", "cloudtrail"):
            end = dt.datetime(int(e["year"]), int(e["month"]), int(e["day"]), int(e["hour"])) + dt.timedelta(hours=1)
            if e["received_at"] > end + dt.timedelta(minutes=20):
                late[(e["family"], e["year"], e["month"], e["day"], e["hour"])].append(e)
    want_late = {k: len({x["key"] for x in v}) for k, v in late.items()}
    got_late = {(r.family, r.year, r.month, r.day, r.hour): r.late_files for r in late_file_hours(routed).collect()}
    assert got_late == want_late
