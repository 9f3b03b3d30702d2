"""Delivered files become tables: every file counts, whatever its name. All files are made up for the test."""

from __future__ import annotations

import gzip
import os

from logtide.plans import jobs
from logtide.plans.refresh import read_search
from tests.test_objects import read, write
from tests.test_raw_tier import line

CDN = line("a.example", "200", "0.5").encode()
EVENT = b'{"Records":[{"eventID":"1","eventSource":"s3","awsRegion":"x"},{"eventID":"2"},7]}'
AUDIT = "cloudtrail/AWSLogs/1/CloudTrail/x/2024/05/06/"
FILES = {
    "cloudfronts/_E1.2024-05-06-07.aa.gz": gzip.compress(CDN + b"\n") + gzip.compress(CDN),
    "cloudfronts/E2.2024-05-06-07.aa.bz2": CDN + b"\n\n",
    "cloudfronts/E3.2024-05-06-07.aa/deep": CDN,
    "cloudfronts/E4.2024-05-06-08.aa.gz": gzip.compress(CDN)[:-9],
    "cloudfronts/E5.2024-05-06-09.aa.gz": b"",
    "s3buckets/2024-05-06-07-00-00-AA": b"not a log line\n",
    f"{AUDIT}1_CloudTrail_x_20240506T0700Z_a.json.gz": gzip.compress(EVENT),
    f"{AUDIT}1_CloudTrail_x_20240506T0700Z_b.json.gz": gzip.compress(EVENT + b" more"),
    f"{AUDIT.replace('CloudTrail/', 'CloudTrail-Digest/')}1_CloudTrail-Digest_x_20240506T0700Z.json.gz": b"digest",
    "elsewhere/file.txt": b"?",
}


def test_rollup_reads_files_of_any_name(spark, work_dir):
    rows = [(k, c) for k, c in FILES.items() if k.startswith("cloudfronts/")]
    spark.createDataFrame(rows, "object_key string, content binary").write.parquet(f"{work_dir}/landing_files.parquet")
    counts = {(r["host"], r["hour"]): r["count"] for r in jobs.cdn_hourly_rollup_from_raw_tier(spark, work_dir).collect()}
    assert counts == {("a.example", "07"): 4, (None, "07"): 1}
