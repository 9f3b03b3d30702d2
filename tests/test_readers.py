"""Golden inputs for the three log readers, odd rows included.

All log lines, keys and documents here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from logtide.operators.rollups import access_hourly_rollup, audit_hourly_rollup, cdn_hourly_rollup
from logtide.sources.access import parse_access_lines, unparsed_access_lines
from logtide.sources.audit import audit_events, corrupt_audit_files
from logtide.sources.cdn import parse_cdn_lines

CDN_KEY = "cloudfronts/EAAA1.2024-01-15-09.0a1b2c3d.gz"
CDN_LINES = [
    "#Version: 1.0",
    "#Fields: date time ...",
    "2024-01-15|09:00:01|FRA2|100|192.0.2.1|GET|a.example|/x|200|-|curl/8|-|-|Hit|r1|a.example|https|40|0.25|-|TLSv1.3|AES128|Hit|HTTP/2.0|-|-",
    "2024-01-15|09:00:02|FRA2|200|192.0.2.2|GET|a.example|/x|200|-|curl/8|q=\"1||Miss|r2|a.example|https|40|0.5|-|TLSv1.3|AES128|Miss|HTTP/2.0|-|2|extra",
    "2024-01-15|08:59:59|FRA2|-|192.0.2.3|GET|a.example|/x|200|\\N|curl/8|-|-|Hit|r3|a.example|https|40|0.75|-|TLSv1.3|AES128|Hit|HTTP/2.0|-|-",
    "2024-01-15|09:00:04|FRA2|50|192.0.2.4|GET|a.example|/y|404|-|curl/8|-|-|Error|r4|a.example|https|40|0.125|-|TLSv1.3|AES128|Error|HTTP/2.0|-|-",
    "2024-01-15|09:00:05|FRA2|-|192.0.2.5|GET|a.example|/z|000",
]


def cdn_lines(spark, key=CDN_KEY, lines=CDN_LINES):
    rows = [(key, i + 1, line.replace("|", "\t")) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_key string, line_no int, line string")


def test_cdn_rows_follow_the_field_rules(spark):
    rows = parse_cdn_lines(cdn_lines(spark)).orderBy("requestip").collect()
    assert len(rows) == 5
    first, second, third, _, fifth = rows
    assert first.date == dt.date(2024, 1, 15) and first.bytes == 100 and first.status == 200
    assert abs(first.timetaken - 0.25) < 1e-9 and first.encryptedfields is None
    assert (first.year, first.month, first.day, first.hour) == ("2024", "01", "15", "09")
    assert second.querystring == 'q="1' and second.cookie == "" and second.encryptedfields == 2
    assert third.bytes is None and third.referrer is None and third.time == "08:59:59" and third.hour == "09"
    assert fifth.status == 0 and fifth.bytes is None and fifth.referrer is None and fifth.httpversion is None


def test_cdn_numbers_leading_zeros_fractions_and_empty_lines(spark):
    lines = ["2024-01-15|09:00:01|X|007|ip|GET|h|/|1.5|-|-|-|-|Hit|r|h|https|+3|1.|-|-|-|-|-|-|-12", "",
             "2024-13-45|x|X|9999999999999999999999|ip|GET|h|/|abc"]
    rows = parse_cdn_lines(cdn_lines(spark, lines=lines)).collect()
    assert len(rows) == 3
    odd = [r for r in rows if r.time == "09:00:01"][0]
    assert odd.bytes == 7 and odd.status == 1 and odd.requestbytes == 3 and odd.encryptedfields == -12
    assert abs(odd.timetaken - 1.0) < 1e-9
    empty = [r for r in rows if r.time is None][0]
    assert empty.date is None and empty.location is None
    bad = [r for r in rows if r.time == "x"][0]
    assert bad.date is None and bad.bytes is None and bad.status is None


def test_cdn_files_without_an_hour_are_skipped(spark):
    lines = cdn_lines(spark, key="cloudfronts/E1.2024-02-30-09.aa.gz")
    assert parse_cdn_lines(lines).count() == 0


def test_cdn_rollup_of_the_golden_file(spark):
    out = {(r.uri, r.status): r for r in cdn_hourly_rollup(parse_cdn_lines(cdn_lines(spark))).collect()}
    x = out[("/x", 200)]
    assert (x["count"], x.total_bytes, x.min_time, x.max_time, x.avg_time) == (3, 300, 0.25, 0.75, 0.5)
    assert abs(x.stddev_time - 0.25) < 1e-12
    y = out[("/y", 404)]
    assert (y["count"], y.total_bytes, y.stddev_time) == (1, 50, None)
    z = out[("/z", 0)]
    assert (z["count"], z.total_bytes, z.min_time, z.avg_time) == (1, None, None, None)


ACCESS_KEY = "s3buckets/2024-01-15-09-00-00-ABCDEF0123456789"
ACCESS_LINES = [
    'own1 media [15/Jan/2024:09:00:01 +0000] 192.0.2.1 - R1 REST.GET.OBJECT a.png "GET /a.png HTTP/1.1" 200 - 512 512 9 8 "-" "demo client/1.0" - h1 SigV4 AES128 AuthHeader media.example TLSv1.2',
    'own1 media [15/Jan/2024:09:00:02 +0000] 192.0.2.2 - R2 REST.GET.OBJECT b.png "GET /b.png HTTP/1.1" 404 NoSuchKey - - 4 - "-" "curl/8" -',
    'own1 media [15/Jan/2024:09:00:03 +0000] 192.0.2.3 - R3 REST.GET.OBJECT a.png "GET /a.png HTTP/1.1" 200 - 512 512 7 6 "-" "curl/8" - h3 SigV4 AES128 AuthHeader media.example TLSv1.2 - Yes',
    "not a log line",
]


def access_lines(spark, lines=ACCESS_LINES):
    rows = [(ACCESS_KEY, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_key string, line_no int, line string")


def test_access_rows_follow_the_grammar(spark):
    rows = parse_access_lines(access_lines(spark)).collect()
    by_id = {r.requestid: r for r in rows}
    one = by_id["R1"]
    assert one.useragent == '"demo client/1.0"' and one.referrer == '"-"' and one.bytessent == 512
    assert one.requesturi_operation == "GET" and one.requesturi_key == "/a.png" and one.tlsversion == "TLSv1.2"
    two = by_id["R2"]
    assert two.bytessent is None and two.objectsize is None and two.hostid is None and two.tlsversion is None
    assert two.turnaroundtime == "-" and two.versionid == "-"
    three = by_id["R3"]
    assert three.tlsversion == "TLSv1.2" and three.endpoint == "media.example"
    junk = by_id[None]
    assert all(junk[c] is None for c in ("bucketowner", "bucket", "httpstatus", "bytessent", "tlsversion"))
    assert junk.hour == "09"


def test_access_line_with_nul_and_control_characters(spark):
    # Made-up line carrying NUL and U+0001 inside the user agent.
    line = ('own1 media [15/Jan/2024:09:00:01 +0000] 192.0.2.1 - R9 REST.GET.OBJECT a.png "GET /a.png HTTP/1.1" '
            '200 - 1 1 9 8 "-" "a\u0000b\u0001c\u0001\u0002" - h1 SigV4 AES128 AuthHeader media.example TLSv1.2')
    row = parse_access_lines(access_lines(spark, [line])).collect()[0]
    assert row.useragent == '"a\u0000b\u0001c\u0001\u0002"' and row.tlsversion == "TLSv1.2" and row.bytessent == 1


def test_access_rollup_and_unparsed_lines(spark):
    out = {(r.bucket_name, r.status): r["count"] for r in access_hourly_rollup(
        parse_access_lines(access_lines(spark))).collect()}
    assert out == {("media", "200"): 2, ("media", "404"): 1, (None, None): 1}
    bad = unparsed_access_lines(access_lines(spark)).collect()
    assert [r.line for r in bad] == ["not a log line"]


AUDIT_KEY = ("cloudtrail/AWSLogs/123456789012/CloudTrail/eu-central-1/2024/01/15/"
             "123456789012_CloudTrail_eu-central-1_20240115T0905Z_abc.json.gz")
AUDIT_DOC = """{"Records":[
 {"eventVersion":"1.05","eventTime":"2024-01-15T09:00:01Z","eventSource":"s3.amazonaws.com",
  "eventName":"GetObject","awsRegion":"eu-central-1","eventID":"e1","readOnly":true,
  "userIdentity":{"type":"AssumedRole","sessionContext":{
    "attributes":{"mfaAuthenticated":"false"},"sessionIssuer":{"type":"Role","userName":"reader"}}},
  "requestParameters":{"bucketName":"media"},"responseElements":null,
  "resources":[{"ARN":"arn:aws:s3:::media","type":"AWS::S3::Bucket"}]},
 {"eventSource":"s3.amazonaws.com","awsRegion":"eu-central-1","eventID":"e2","unknownKey":1},
 {"eventSource":"iam.amazonaws.com","awsRegion":"us-east-1","eventID":"e3","resources":[]}
]}"""


def audit_files(spark, docs):
    return spark.createDataFrame([(k, b) for k, b in docs], "file_key string, body string")


def test_audit_events_keep_nesting_and_payload_text(spark):
    events = audit_events(audit_files(spark, [(AUDIT_KEY, AUDIT_DOC)]))
    rows = {r.eventid: r for r in events.collect()}
    assert set(rows) == {"e1", "e2", "e3"}
    e1 = rows["e1"]
    assert e1.readonly == "true" and e1.requestparameters == '{"bucketName":"media"}'
    assert e1.useridentity.sessioncontext.sessionissuer.username == "reader"
    assert e1.resources[0].arn == "arn:aws:s3:::media" and e1.hour == "09" and e1.day == "15"
    counts = {(r.eventsource, r.awsregion): r["count"] for r in audit_hourly_rollup(events).collect()}
    assert counts == {("s3.amazonaws.com", "eu-central-1"): 2, ("iam.amazonaws.com", "us-east-1"): 1}


def test_audit_corrupt_and_empty_documents(spark):
    docs = [(AUDIT_KEY, AUDIT_DOC.replace("\n", "")), (AUDIT_KEY.replace("abc", "empty"), '{"Records":[]}'),
            (AUDIT_KEY.replace("abc", "cut"), AUDIT_DOC[:200]), (AUDIT_KEY.replace("abc", "norec"), '{"x":1}'),
            (AUDIT_KEY.replace("abc", "arr"), "[1,2]")]
    files = audit_files(spark, docs)
    assert audit_events(files).count() == 3
    report = {r.file_key.split("_")[-1]: r.reason for r in corrupt_audit_files(files).collect()}
    assert report == {"cut.json.gz": "invalid_json", "norec.json.gz": "no_records", "arr.json.gz": "invalid_json"}


def test_rows_read_from_raw_tier_files(spark, work_dir):
    import gzip
    import os
    folder = os.path.join(work_dir, "raw", "year=2024", "month=01", "day=15", "hour=09")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, CDN_KEY.split("/")[-1]), "wt") as fh:
        fh.write("\n".join(line.replace("|", "\t") for line in CDN_LINES) + "\n")
    from logtide.sources.cdn import read_cdn_raw
    rows = read_cdn_raw(spark, os.path.join(work_dir, "raw"), [("2024", "01", "15", "09")]).collect()
    assert len(rows) == 5 and {r.hour for r in rows} == {"09"}
