"""Runnable jobs over a folder of delivered inputs.

Each function takes a session and the folder holding the delivered tables
(``cdn_log_lines``, ``storage_access_lines``, ``lake_access_lines``,
``audit_log_files``, ``landing_notifications``, ``lake_objects``, each a
Parquet dataset named ``<table>.parquet``) and returns a DataFrame. Jobs
that maintain lake tables write them into a fresh folder under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.keys import target_key, with_key_hour
from logtide.functions.partitions import Hour, hour_start, utc_range
from logtide.schemas import HOUR_COLUMNS
from logtide.operators import audit as audit_ops
from logtide.operators import cdn as cdn_ops
from logtide.operators import lake as lake_ops
from logtide.operators import models
from logtide.operators import landing as landing_ops
from logtide.operators import rollups
from logtide.operators import storage as storage_ops
from logtide.sources.access import read_lake_access_lines, unparsed_access_lines
from logtide.sources.audit import corrupt_audit_files
from logtide.plans import refresh, schedule
from logtide.streaming import alerts, events, ingest
from logtide.streaming import refresh as stream_refresh
from logtide.plans.families import FAMILIES, LakeRoots
from logtide.plans.objects import store_objects
from logtide.session import new_work_folder, require_settings
from logtide.sources.access import parse_access_lines, read_access_lines
from logtide.sources.audit import audit_events, read_audit_files
from logtide.sources.cdn import parse_cdn_lines, read_cdn_lines
from logtide.sources.stored import stored_lines


def job(fn):
    """Mark a runnable job: it runs with UTC session time, which every hour and day relies on."""
    @functools.wraps(fn)
    def run(spark: SparkSession, source_dir: str, **parameters) -> DataFrame:
        require_settings(spark)
        return fn(spark, source_dir, **parameters)
    return run


def fresh_lake(spark: SparkSession) -> LakeRoots:
    """Roots of a new, empty lake under the shared folder."""
    return LakeRoots.under(new_work_folder(spark, "lake"))


def cdn_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """CDN search rows parsed straight from the delivered lines."""
    return parse_cdn_lines(read_cdn_lines(spark, source_dir))


def access_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object-storage search rows parsed straight from the delivered lines."""
    return parse_access_lines(read_access_lines(spark, source_dir))


def audit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit search rows parsed straight from the delivered documents."""
    return audit_events(read_audit_files(spark, source_dir))


def raw_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "cloudfront": read_cdn_lines(spark, source_dir),
        "s3access": read_access_lines(spark, source_dir),
        "cloudtrail": read_audit_files(spark, source_dir),
    }


def lake_catalog(spark: SparkSession, roots: LakeRoots) -> str:
    """Create the lake's tables over ``roots`` in a new database of the session catalog; returns its name."""
    import uuid

    from logtide.plans.tables import create_log_tables as create_tables
    database = f"lake_{uuid.uuid4().hex[:10]}"
    create_tables(spark, database, roots.partitioned, roots.optimized, f"{roots.partitioned}/analytics-access-logs")
    return database


def _convert(spark: SparkSession, source_dir: str, family: str, hours: Iterable[Hour] | None = None) -> DataFrame:
    roots = fresh_lake(spark)
    database = lake_catalog(spark, roots)
    table = f"{database}.{FAMILIES[family].search_table}"
    refresh.convert_hours(spark, family, raw_sources(spark, source_dir)[family], roots, hours, table)
    # Read back by path: one listing of the tier instead of one per registered partition.
    return refresh.read_search(spark, roots, family)


@job
def cdn_convert_hours(spark: SparkSession, source_dir: str, hours: Iterable[Hour] | None = None) -> DataFrame:
    """Convert delivered CDN lines into the search tier, all hours by default; return the table."""
    return _convert(spark, source_dir, "cloudfront", hours)


@job
def storage_convert_hours(spark: SparkSession, source_dir: str, hours: Iterable[Hour] | None = None) -> DataFrame:
    """Convert delivered storage access lines into the search tier, all hours by default; return the table."""
    return _convert(spark, source_dir, "s3access", hours)


@job
def audit_convert_hours(spark: SparkSession, source_dir: str, hours: Iterable[Hour] | None = None) -> DataFrame:
    """Convert delivered audit documents into the search tier, all hours by default; return the table."""
    return _convert(spark, source_dir, "cloudtrail", hours)


def _rollup(spark: SparkSession, source_dir: str, family: str) -> DataFrame:
    roots = fresh_lake(spark)
    database = lake_catalog(spark, roots)
    fam = FAMILIES[family]
    written = refresh.convert_hours(spark, family, raw_sources(spark, source_dir)[family], roots,
                                    table=f"{database}.{fam.search_table}")
    refresh.materialize_rollup(spark, family, roots, written, table=f"{database}.{fam.rollup_table}")
    return refresh.read_rollup(spark, roots, family)


@job
def cdn_hourly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert, then roll CDN traffic up per hour, host, URI and status."""
    return _rollup(spark, source_dir, "cloudfront")


@job
def cdn_hourly_rollup_from_raw_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store delivered CDN log files in the raw tier, convert them from there, and roll traffic up per hour."""
    roots = fresh_lake(spark)
    files = with_key_hour(spark.read.parquet(f"{source_dir}/landing_files.parquet"), "object_key")
    target = target_key(*[F.col(c) for c in ("family", "object_key", *HOUR_COLUMNS)], F.lit(None).cast("string"))
    stored = store_objects(spark, files.where("family = 'cloudfront'").select(
        F.col("object_key").alias("key"), target.alias("target_key"), "content", *HOUR_COLUMNS),
        roots.partitioned, f"{roots.partitioned}/status")
    lines = stored_lines(stored.where("status = 'stored'").select("target_key", *HOUR_COLUMNS), roots.partitioned)
    written = refresh.convert_hours(spark, "cloudfront", lines, roots)
    refresh.materialize_rollup(spark, "cloudfront", roots, written)
    return refresh.read_rollup(spark, roots, "cloudfront")


@job
def storage_hourly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert, then roll storage requests up per hour, bucket and status."""
    return _rollup(spark, source_dir, "s3access")


@job
def audit_hourly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert, then roll audit events up per hour, service and region."""
    return _rollup(spark, source_dir, "cloudtrail")


def latest_input_hour_end(spark: SparkSession, source_dir: str) -> dt.datetime:
    """End of the latest hour present in the delivered inputs: the job's notion of "now"."""
    latest = []
    for family, source in raw_sources(spark, source_dir).items():
        hours = with_key_hour(source.select("file_key"), "file_key", (family,), keep_unrecognized=False)
        latest.append(hours.select(F.max(F.concat_ws("-", *HOUR_COLUMNS)).alias("h")))
    value = latest[0].unionByName(latest[1]).unionByName(latest[2]).agg(F.max("h")).first()[0]
    if value is None:
        return dt.datetime.now(dt.timezone.utc)
    return hour_start(tuple(value.split("-"))) + dt.timedelta(hours=1)


@job
def hourly_refresh(spark: SparkSession, source_dir: str, hours: Iterable[Hour] | None = None,
                   as_of: dt.datetime | None = None, force: bool = False) -> DataFrame:
    """Run the hourly job over ``hours`` of the three families' inputs, by default all.

    Hours past retention as seen from ``as_of`` are skipped unless ``force``; by default ``as_of``
    is the end of the latest delivered hour.
    """
    roots = fresh_lake(spark)
    database = lake_catalog(spark, roots)
    return refresh.hourly_refresh(spark, raw_sources(spark, source_dir), roots, hours,
                                  as_of or latest_input_hour_end(spark, source_dir), force, database)


# ---------------------------------------------------------------------------
# Reports over parsed rows. The delivered inputs are parsed on the fly (the
# same parsing the search tier stores), so every report reads whole tables.
# ---------------------------------------------------------------------------



@job
def cdn_status_class_hourly(spark, source_dir):
    return cdn_ops.status_class_hourly(cdn_rows(spark, source_dir))


@job
def cdn_top_uris(spark, source_dir):
    return cdn_ops.top_uris(cdn_rows(spark, source_dir))


@job
def cdn_cache_hit_ratio(spark, source_dir):
    return cdn_ops.cache_hit_ratio(cdn_rows(spark, source_dir))


@job
def cdn_edge_error_rate(spark, source_dir):
    return cdn_ops.edge_error_rate(cdn_rows(spark, source_dir))


@job
def cdn_daily_rollup(spark, source_dir):
    return rollups.cdn_daily_rollup(cdn_rows(spark, source_dir))


@job
def cdn_latency_percentiles(spark, source_dir):
    return cdn_ops.latency_percentiles(cdn_rows(spark, source_dir))


@job
def cdn_distinct_clients(spark, source_dir):
    return cdn_ops.distinct_clients(cdn_rows(spark, source_dir))


@job
def cdn_exact_distinct_clients(spark, source_dir):
    return cdn_ops.exact_distinct_clients(cdn_rows(spark, source_dir))


@job
def cdn_top_clients(spark, source_dir):
    return cdn_ops.top_clients(cdn_rows(spark, source_dir))


@job
def cdn_client_sessions(spark, source_dir):
    return cdn_ops.client_sessions(cdn_rows(spark, source_dir))


@job
def cdn_sliding_request_rate(spark, source_dir):
    return cdn_ops.sliding_request_rate(cdn_rows(spark, source_dir))


@job
def cdn_traffic_anomalies(spark, source_dir):
    return cdn_ops.traffic_anomalies(cdn_rows(spark, source_dir))


@job
def cdn_hourly_trend_fit(spark, source_dir):
    return cdn_ops.hourly_trend_fit(cdn_rows(spark, source_dir))


@job
def cdn_referrer_domains(spark, source_dir):
    return cdn_ops.referrer_domains(cdn_rows(spark, source_dir))


@job
def cdn_query_parameter_usage(spark, source_dir):
    return cdn_ops.query_parameter_usage(cdn_rows(spark, source_dir))


@job
def cdn_protocol_mix(spark, source_dir):
    return cdn_ops.protocol_mix(cdn_rows(spark, source_dir))


@job
def cdn_late_rows(spark, source_dir):
    return cdn_ops.late_rows(cdn_rows(spark, source_dir))


@job
def cdn_duplicate_request_ids(spark, source_dir):
    return cdn_ops.duplicate_request_ids(cdn_rows(spark, source_dir))


@job
def cdn_status_cube(spark, source_dir):
    return cdn_ops.status_cube(cdn_rows(spark, source_dir))


@job
def cdn_sample_requests(spark, source_dir, fraction=0.01, seed=17):
    """A random sample of the CDN search rows that depends on nothing but the lines, ``fraction`` and ``seed``."""
    return parse_cdn_lines(cdn_ops.sample_lines(read_cdn_lines(spark, source_dir), fraction, seed))


@job
def audit_calls_by_principal(spark, source_dir):
    return audit_ops.calls_by_principal(audit_rows(spark, source_dir))


@job
def audit_failed_calls(spark, source_dir):
    return audit_ops.failed_calls(audit_rows(spark, source_dir))


@job
def audit_root_activity(spark, source_dir):
    return audit_ops.root_activity(audit_rows(spark, source_dir))


@job
def audit_write_events(spark, source_dir):
    return audit_ops.write_events(audit_rows(spark, source_dir))


@job
def audit_resource_access(spark, source_dir):
    return audit_ops.resource_access(audit_rows(spark, source_dir))


@job
def audit_role_sessions(spark, source_dir):
    return audit_ops.role_sessions(audit_rows(spark, source_dir))


@job
def audit_duplicate_events(spark, source_dir):
    return audit_ops.duplicate_events(audit_rows(spark, source_dir))


@job
def audit_request_parameter_keys(spark, source_dir):
    return audit_ops.request_parameter_keys(audit_rows(spark, source_dir))


@job
def audit_principal_source_ips(spark, source_dir):
    return audit_ops.principal_source_ips(audit_rows(spark, source_dir))


@job
def audit_first_seen_calls(spark, source_dir):
    return audit_ops.first_seen_calls(audit_rows(spark, source_dir))


@job
def audit_console_logins(spark, source_dir):
    return audit_ops.console_logins(audit_rows(spark, source_dir))


@job
def audit_writes_without_mfa(spark, source_dir):
    return audit_ops.writes_without_mfa(audit_rows(spark, source_dir))


@job
def audit_role_assumption_reach(spark, source_dir):
    return audit_ops.role_assumption_reach(audit_rows(spark, source_dir), new_work_folder(spark, "role-reach"))


@job
def audit_access_key_usage(spark, source_dir):
    return audit_ops.access_key_usage(audit_rows(spark, source_dir))


@job
def audit_delivery_lag(spark, source_dir):
    return audit_ops.delivery_lag(audit_rows(spark, source_dir))


@job
def audit_region_activity_daily(spark, source_dir):
    return audit_ops.region_activity_daily(audit_rows(spark, source_dir))


@job
def audit_new_principals_daily(spark, source_dir):
    return audit_ops.new_principals_daily(audit_rows(spark, source_dir))


@job
def audit_distinct_actions_approx(spark, source_dir):
    return audit_ops.distinct_actions_approx(audit_rows(spark, source_dir))


@job
def audit_corrupt_files(spark, source_dir):
    """Report undecodable audit files and copy them to a quarantine table; return the report."""
    path = f"{new_work_folder(spark, 'audit-quarantine')}/cloudtrail_corrupt"
    corrupt_audit_files(read_audit_files(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path).select("file_key", "reason", "body_chars")


@job
def storage_requests_by_operation(spark, source_dir):
    return storage_ops.requests_by_operation(access_rows(spark, source_dir))


@job
def storage_error_codes(spark, source_dir):
    return storage_ops.error_codes(access_rows(spark, source_dir))


@job
def storage_requester_traffic(spark, source_dir):
    return storage_ops.requester_traffic(access_rows(spark, source_dir))


@job
def storage_top_keys(spark, source_dir):
    return storage_ops.top_keys(access_rows(spark, source_dir))


@job
def storage_latency_stats(spark, source_dir):
    return storage_ops.latency_stats(access_rows(spark, source_dir))


@job
def storage_anonymous_access(spark, source_dir):
    return storage_ops.anonymous_access(access_rows(spark, source_dir))


@job
def storage_tls_posture(spark, source_dir):
    return storage_ops.tls_posture(access_rows(spark, source_dir))


@job
def storage_requester_daily_activity(spark, source_dir):
    return storage_ops.requester_daily_activity(access_rows(spark, source_dir))


@job
def storage_audit_request_match(spark, source_dir):
    return storage_ops.audit_request_match(access_rows(spark, source_dir), audit_rows(spark, source_dir))


@job
def storage_unparsed_lines(spark, source_dir):
    """Write lines that do not follow the access log grammar to a quarantine table; return it."""
    folder = new_work_folder(spark, "access-quarantine")
    path = f"{folder}/s3buckets_unparsed"
    unparsed_access_lines(read_access_lines(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path).select("file_key", "line_no", "line")


@job
def lake_access_read(spark, source_dir):
    from logtide.sources.access import parse_access_lines
    return parse_access_lines(read_lake_access_lines(spark, source_dir), with_hour=False)


@job
def lake_self_access_summary(spark, source_dir):
    return storage_ops.self_access_summary(lake_access_read(spark, source_dir))


@job
def register_partitions(spark, source_dir):
    """Plan the partitions each table must register, register them in a lake catalog, return the plan.

    The listing describes buckets elsewhere; the tables are created over a
    fresh folder standing for those buckets and the planned partitions are
    added with their locations there.
    """
    plan_path = f"{new_work_folder(spark, 'partitions')}/plan"
    lake_ops.register_partitions_plan(lake_ops.read_lake_objects(spark, source_dir)).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    roots = fresh_lake(spark)
    database = lake_catalog(spark, roots)
    from logtide.plans.tables import apply_partition_plan
    apply_partition_plan(spark, plan, database, {"partitioned": roots.partitioned, "optimized": roots.optimized})
    return plan


@job
def lake_small_files(spark, source_dir):
    return lake_ops.small_files(lake_ops.read_lake_objects(spark, source_dir))


@job
def lake_orphan_objects(spark, source_dir):
    return lake_ops.orphan_objects(lake_ops.read_lake_objects(spark, source_dir))


@job
def lake_partition_gaps(spark, source_dir):
    return lake_ops.partition_gaps(lake_ops.read_lake_objects(spark, source_dir))


@job
def lake_storage_by_tier(spark, source_dir):
    return lake_ops.storage_by_tier(lake_ops.read_lake_objects(spark, source_dir))


def listing_as_of(objects) -> dt.datetime:
    """The newest modification time in a listing: "now" for a daily job over that listing."""
    bounds = utc_range(objects, F.col("last_modified"))
    return bounds[1] if bounds else dt.datetime.now(dt.timezone.utc)


@job
def plan_retention(spark, source_dir, as_of=None, days=90, mode="exact_day"):
    """Objects the daily retention run expires, by default as of the newest object in the listing."""
    objects = lake_ops.read_lake_objects(spark, source_dir)
    return lake_ops.plan_retention(objects, as_of or listing_as_of(objects), days, mode)


@job
def route_landing_objects(spark, source_dir):
    """Route every notification record and write the move plan table; return the table."""
    plan = landing_ops.move_plan(landing_ops.read_notifications(spark, source_dir))
    path = f"{new_work_folder(spark, 'landing')}/move_plan"
    plan.write.parquet(path)
    return spark.read.parquet(path)


@job
def landing_duplicate_keys(spark, source_dir):
    return landing_ops.duplicate_keys(landing_ops.object_records(landing_ops.read_notifications(spark, source_dir)))


def _routed(spark, source_dir):
    return landing_ops.route(landing_ops.object_records(landing_ops.read_notifications(spark, source_dir)))


@job
def landing_files_per_hour(spark, source_dir):
    return landing_ops.files_per_hour(_routed(spark, source_dir))


@job
def landing_arrival_lag(spark, source_dir):
    return landing_ops.arrival_lag(_routed(spark, source_dir))


@job
def late_file_hours(spark, source_dir):
    return landing_ops.late_file_hours(_routed(spark, source_dir))


# ---------------------------------------------------------------------------
# Streaming jobs. Each reads a delivered table as a file stream, processes
# what has arrived (trigger available-now) with its checkpoint and state in
# a fresh folder under the shared folder, and returns its sink table.
# ---------------------------------------------------------------------------


def _table(source_dir: str, name: str) -> str:
    return f"{source_dir}/{name}.parquet"


@job
def ingest_landing_stream(spark, source_dir):
    """Route notifications as they arrive into the move plan table."""
    folder = new_work_folder(spark, "ingest")
    return ingest.run_ingest(spark, _table(source_dir, "landing_notifications"), f"{folder}/move_plan",
                             f"{folder}/checkpoint")


@job
def rollup_refresh_stream(spark, source_dir):
    """Recompute the search and rollup tiers of every hour a landed file touches."""
    folder = new_work_folder(spark, "refresh")
    roots = LakeRoots.under(f"{folder}/lake")
    sources = raw_sources(spark, source_dir)
    readers = {family: (lambda hours, df=df: df) for family, df in sources.items()}
    query = stream_refresh.refresh_stream(spark, _table(source_dir, "landing_notifications"), readers, roots,
                                          f"{folder}/refresh_log", f"{folder}/checkpoint")
    query.awaitTermination()
    return stream_refresh.current_state(spark, f"{folder}/refresh_log")


@job
def audit_event_store(spark, source_dir):
    """One row per audit event, however often it was delivered, kept by merging arriving files."""
    folder = new_work_folder(spark, "audit-events")
    return events.run_event_store(spark, _table(source_dir, "audit_log_files"), f"{folder}/events", f"{folder}/checkpoint")


@job
def scheduled_hours_replay(spark, source_dir, at=None):
    """Run the hourly schedule over all delivered hours, or for the hour that is due ``at`` an instant."""
    roots = fresh_lake(spark)
    return schedule.run_schedule(spark, _routed(spark, source_dir), raw_sources(spark, source_dir), roots,
                                 new_work_folder(spark, "schedule"), lake_catalog(spark, roots), at)


@job
def cdn_error_alert_stream(spark, source_dir):
    """Alert on CDN hosts with many requests and a high server-error share per five minutes."""
    folder = new_work_folder(spark, "cdn-alerts")
    return alerts.run_cdn_error_alerts(spark, _table(source_dir, "cdn_log_lines"), f"{folder}/window_state",
                                       f"{folder}/checkpoint", f"{folder}/alerts")


@job
def audit_burst_stream(spark, source_dir):
    """Flag identities with at least 50 API calls in a ten-minute window."""
    folder = new_work_folder(spark, "audit-bursts")
    return alerts.run_audit_bursts(spark, _table(source_dir, "audit_log_files"), f"{folder}/window_state",
                                   f"{folder}/checkpoint", f"{folder}/bursts")


# ---------------------------------------------------------------------------
# Learned scores and catalog upkeep.
# ---------------------------------------------------------------------------


@job
def cdn_bot_detection(spark, source_dir):
    """Score CDN clients as automated or human."""
    return models.bot_scores(cdn_rows(spark, source_dir))


@job
def audit_anomalous_principals(spark, source_dir):
    """Score identity-days that depart from the identity's own history."""
    return models.anomalous_principals(audit_rows(spark, source_dir))


@job
def cdn_request_forecast(spark, source_dir):
    """Forecast each CDN host's requests for the 24 hours after the input."""
    return models.request_forecast(cdn_rows(spark, source_dir))
