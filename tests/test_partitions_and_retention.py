"""Hour partition helpers and the retention plan."""

from __future__ import annotations

import datetime as dt

from logtide.functions.partitions import hour_of, hours_between, partition_path, shift_hour, with_hour_partition
from logtide.operators.lake import expired_day, plan_retention


def test_hours_roll_over():
    assert partition_path(hour_of(dt.datetime(2024, 7, 4, 5, 6))) == "year=2024/month=07/day=04/hour=05"
    assert partition_path(shift_hour(("2022", "12", "31", "23"), 1)) == "year=2023/month=01/day=01/hour=00"
    assert len(hours_between(("2024", "02", "28", "23"), ("2024", "03", "01", "00"))) == 26


def test_with_hour_partition_offsets(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 10),)], "ts timestamp")
    prev = with_hour_partition(df, "ts", -1).first()
    assert (prev.year, prev.month, prev.day, prev.hour) == ("2019", "12", "31", "23")
    assert with_hour_partition(df, "ts", 1).first().partition_path == "year=2020/month=01/day=01/hour=01"


def test_expired_day_counts_back_over_month_ends():
    # Across a leap day, a month without one, and a year's end.
    cases = [(dt.datetime(2024, 3, 2, 0, 0), dt.date(2024, 2, 28)), (dt.datetime(2023, 3, 2, 23, 59), dt.date(2023, 2, 27)),
             (dt.datetime(2025, 1, 1, 6, 0), dt.date(2024, 12, 29))]
    for as_of, day in cases:
        assert expired_day(as_of, 3) == day


def test_retention_selects_only_expiring_roots(spark):
    # Made-up listing of lake objects.
    objs = [
        ("cloudfronts/raw/year=2024/month=01/day=15/hour=03/a.gz", "partitioned-logs-lake"),
        ("cloudfronts/raw/year=2024/month=01/day=14/hour=03/a.gz", "partitioned-logs-lake"),
        ("s3buckets/search/year=2024/month=01/day=15/hour=00/p.parquet", "optimized-logs-lake"),
        ("s3buckets/search/year=2024/month=01/day=15/hour=00/p.parquet", "partitioned-logs-lake"),
        ("cloudtrail/raw/year=2024/month=01/day=15/hour=03/a.json.gz", "partitioned-logs-lake"),
        ("cloudfronts/aggregated/year=2024/month=01/day=15/hour=03/x.parquet", "optimized-logs-lake"),
        ("unrecognized/2024-01-15-03_x", "partitioned-logs-lake"),
    ]
    df = spark.createDataFrame([(k, b, 10, dt.datetime(2024, 4, 1), None) for k, b in objs],
                               "object_key string, bucket string, size_bytes bigint, last_modified timestamp, "
                               "storage_class string")
    as_of = dt.datetime(2024, 4, 14, 1, 30)
    exact = {r.object_key for r in plan_retention(df, as_of, 90).collect()}
    assert exact == {objs[0][0], objs[2][0]}
    through = {r.object_key for r in plan_retention(df, as_of, 90, "through_day").collect()}
    assert through == {objs[0][0], objs[1][0], objs[2][0]}
