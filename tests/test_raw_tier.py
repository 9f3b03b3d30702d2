"""Rollups from real files in the raw tier. All files and log lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import gzip

from logtide.plans import jobs


def line(host, status, taken):
    fields = ["2024-05-06", "07:08:09", "AMS1", "100", "192.0.2.1", "GET", host, "/a", status] + ["-"] * 17
    fields[18] = taken
    return "\t".join(fields)


def test_rollup_from_delivered_files(spark, work_dir):
    header = "#Version: 1.0\n#Fields: date time\n"
    one = (header + line("a.example", "200", "0.5") + "\n").encode()
    two = line("a.example", "200", "1.5").encode()
    cut = len(one) // 2
    files = [
        ("cloudfronts/EABCDEF.2024-05-06-07.0a1b2c3d.gz", gzip.compress(one[:cut]) + gzip.compress(one[cut:] + two)),
        ("cloudfronts/EABCDEF.2024-05-06-08.0a1b2c3d.gz", gzip.compress(one)[:-12]),
        ("cloudfronts/EABCDEF.2024-05-06-09.0a1b2c3d.gz", b""),
        ("elsewhere/file.txt", one),
    ]
    spark.createDataFrame(files, "object_key string, content binary").write.parquet(f"{work_dir}/landing_files.parquet")
    rows = jobs.cdn_hourly_rollup_from_raw_tier(spark, work_dir).collect()
    assert [(r["host"], r["status"], r["count"], r["total_bytes"], r["min_time"], r["max_time"], r["hour"])
            for r in rows] == [("a.example", 200, 2, 200, 0.5, 1.5, "07")]


def test_retention_takes_its_parameters(spark, work_dir):
    day = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    keys = [f"cloudfronts/raw/year=2024/month=05/day={d}/hour=07/x.gz" for d in ("05", "06", "07")]
    spark.createDataFrame([(k, "partitioned-logs-lake", 1, day, None) for k in keys],
                          "object_key string, bucket string, size_bytes long, last_modified timestamp, storage_class string"
                          ).write.parquet(f"{work_dir}/lake_objects.parquet")

    def planned(**parameters):
        return sorted(r["object_key"] for r in jobs.plan_retention(spark, work_dir, **parameters).collect())

    assert planned() == []
    assert planned(as_of=day + dt.timedelta(days=90)) == keys[1:2]
    assert planned(as_of=day + dt.timedelta(days=10), days=10, mode="through_day") == keys[:2]
