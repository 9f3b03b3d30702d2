"""Routing of landed object keys into move plans, and notification flattening.

Keys and messages are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from logtide.operators.landing import move_plan, object_records, route

AUDIT = "cloudtrail/AWSLogs/000011112222"
DIGEST = "000011112222_CloudTrail-Digest_eu-west-3_audit_eu-west-3_20240229T230512Z.json.gz"
# Key, family, and the directory or prefix that the object moves to.
ROUTES = [
    ("cloudfronts/EAAA1.2024-02-29-23.0a1b2c3d.gz", "cloudfront", "cloudfronts/raw/year=2024/month=02/day=29/hour=23/"),
    ("cloudfronts/EBBB2.2023-12-31-00.ffffffff.gz", "cloudfront", "cloudfronts/raw/year=2023/month=12/day=31/hour=00/"),
    ("s3buckets/2024-03-01-00-59-59-0123456789ABCDEF", "s3access", "s3buckets/raw/year=2024/month=03/day=01/hour=00/"),
    (f"{AUDIT}/CloudTrail/eu-west-3/2024/02/29/000011112222_CloudTrail_eu-west-3_20240229T2355Z_tag.json.gz",
     "cloudtrail", "cloudtrail/raw/year=2024/month=02/day=29/hour=23/"),
    (f"{AUDIT}/CloudTrail-Digest/eu-west-3/2024/02/29/{DIGEST}", "digest",
     "cloudtrail/digest/year=2024/month=02/day=29/hour=23/"),
    (f"cloudtrail/{DIGEST}", "unrecognized", "unrecognized/2024-01-15-09_"),
    (f"elsewhere/deep/{DIGEST}", "unrecognized", "unrecognized/2024-01-15-09_"),
    ("top-level.json.gz", "unrecognized", "unrecognized/2024-01-15-09_"),
]
RECEIVED = dt.datetime(2024, 1, 15, 9, 30)


@pytest.fixture()
def routed(spark):
    rows = [("source-bucket", key, RECEIVED) for key, _, _ in ROUTES]
    records = spark.createDataFrame(rows, "bucket string, key string, received_at timestamp")
    return {r.key: r for r in route(records).collect()}


def test_each_key_goes_to_its_family_and_hour(routed):
    for key, family, place in ROUTES:
        row = routed[key]
        assert (row.family, row.copy_source) == (family, f"source-bucket/{key}")
        assert row.target_key == place + key.split("/")[-1], key
    assert (routed[ROUTES[0][0]].year, routed[ROUTES[0][0]].hour) == ("2024", "23")
    assert routed[ROUTES[-1][0]].year is None


def test_impossible_dates_and_odd_shapes_are_quarantined(spark):
    keys = ["cloudfronts/E1.2024-02-30-01.aa.gz", "cloudfronts/E1.2024-02-01-24.aa.gz",
            "s3buckets/2024-1-01-01-xx", "cloudfronts/E.1.2024-02-01-01.aa.gz",
            "cloudtrail/AWSLogs/1/CloudTrail/r/2024/02/01/no-stamp.json.gz", "CLOUDFRONTS/E1.2024-02-01-01.aa.gz"]
    rows = [("b", k, RECEIVED) for k in keys]
    out = route(spark.createDataFrame(rows, "bucket string, key string, received_at timestamp")).collect()
    assert {r.family for r in out} == {"unrecognized"}


def test_notifications_flatten_and_decode(spark):
    body = {"Records": [
        {"eventTime": "2024-01-15T09:00:00Z", "s3": {"bucket": {"name": "landing"},
                                                     "object": {"key": "s3buckets/2024-01-15-08-00-00-AB+c%C3%A9", "size": 5}}},
        {"s3": {"bucket": {"name": "landing"}, "object": {"key": "bad%ZZkey"}}},
    ]}
    msgs = [("m1", RECEIVED, json.dumps(body)), ("m1", RECEIVED, json.dumps(body)),
            ("m2", RECEIVED, json.dumps({"Event": "s3:TestEvent"}))]
    df = spark.createDataFrame(msgs, "message_id string, received_at timestamp, body string")
    recs = object_records(df).collect()
    assert len(recs) == 4
    keys = sorted({r.key for r in recs})
    assert keys == ["bad%ZZkey", "s3buckets/2024-01-15-08-00-00-AB cé"]
    plan = {r.key: r for r in move_plan(df).collect()}
    assert plan["s3buckets/2024-01-15-08-00-00-AB cé"].target_key == \
        "s3buckets/raw/year=2024/month=01/day=15/hour=08/2024-01-15-08-00-00-AB cé"
    assert plan["bad%ZZkey"].target_key == "unrecognized/2024-01-15-09_bad%ZZkey"
