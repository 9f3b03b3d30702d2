"""Physical plans: partition pruning, narrow scans, group limits, and no Python in hot paths."""

from __future__ import annotations

import os

from logtide.operators import cdn as cdn_ops
from logtide.operators.landing import move_plan
from logtide.operators.rollups import cdn_hourly_rollup
from logtide.plans.refresh import convert_hours, read_search
from logtide.sources.access import parse_access_lines
from logtide.sources.audit import audit_events
from logtide.sources.cdn import parse_cdn_lines
from tests.test_readers import cdn_lines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_uris_limits_each_host_before_the_shuffle(spark):
    text = plan_text(cdn_ops.top_uris(parse_cdn_lines(cdn_lines(spark))))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_parsing_routing_and_rollups_stay_in_the_jvm(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    plans = [
        parse_cdn_lines(spark.read.parquet(f"{source}/cdn_log_lines.parquet")),
        parse_access_lines(spark.read.parquet(f"{source}/storage_access_lines.parquet")),
        audit_events(spark.read.parquet(f"{source}/audit_log_files.parquet")),
        move_plan(spark.read.parquet(f"{source}/landing_notifications.parquet")),
        cdn_hourly_rollup(parse_cdn_lines(spark.read.parquet(f"{source}/cdn_log_lines.parquet"))),
    ]
    for df in plans:
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_jobs_run_in_utc_whatever_the_session_zone(spark, data_dir):
    from logtide.plans import jobs
    source = os.path.join(data_dir, "sf0.001")
    utc = sorted(map(tuple, jobs.late_file_hours(spark, source).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(tuple, jobs.late_file_hours(spark, source).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
