"""Reports without exact SQL, checked against their stated error bounds or a plain-Python reading."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict, deque
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from logtide.operators import audit as audit_ops
from logtide.operators import cdn as cdn_ops
from logtide.plans import jobs
from logtide.sources.cdn import read_cdn_lines


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_clients_within_bounds(spark, source):
    rows = jobs.cdn_rows(spark, source)
    approx = {(r.host, r.year, r.month, r.day): r.clients for r in cdn_ops.distinct_clients(rows).collect()}
    exact = {(r.host, r.year, r.month, r.day): r.clients for r in cdn_ops.exact_distinct_clients(rows).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items() if v]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_latency_percentiles_rank_error(spark, source):
    rows = jobs.cdn_rows(spark, source).where(F.col("timetaken").isNotNull())
    values = defaultdict(list)
    for r in rows.select("host", "year", "month", "day", F.col("timetaken").cast("double").alias("t")).collect():
        values[(r.host, r.year, r.month, r.day)].append(r.t)
    for r in cdn_ops.latency_percentiles(rows).collect():
        vals = values[(r.host, r.year, r.month, r.day)]
        assert r.samples == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in vals
            assert rank_error(vals, v, q) <= max(0.01 * len(vals) + 1, best_rank_error(vals, q))


def rank_error(vals, v, q):
    return abs(sum(x <= v for x in vals) - q * len(vals))


def best_rank_error(vals, q):
    """The smallest rank error any input value reaches (ties can make the stated bound unreachable)."""
    return min(rank_error(vals, x, q) for x in set(vals))


def test_distinct_actions_within_bounds(spark, source):
    rows = jobs.audit_rows(spark, source)
    approx = audit_ops.distinct_actions_approx(rows).collect()
    exact = {(r.principal, r.year, r.month, r.day): r.n for r in rows.where(F.col("useridentity.arn").isNotNull())
             .groupBy(F.col("useridentity.arn").alias("principal"), "year", "month", "day")
             .agg(F.count_distinct(F.struct("eventsource", "eventname")).alias("n")).collect()}
    for r in approx:
        want = exact[(r.principal, r.year, r.month, r.day)]
        assert abs(r.actions - want) <= 0.10 * want


def test_sample_is_a_reproducible_bernoulli_draw(spark, source):
    rows = jobs.cdn_rows(spark, source)
    n = rows.count()
    lines = read_cdn_lines(spark, source)
    first = cdn_ops.sample_lines(lines, 0.1, 7).collect()
    again = cdn_ops.sample_lines(lines.orderBy("line").repartition(5), 0.1, 7).collect()
    assert sorted(first) == sorted(again)
    assert abs(len(first) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1
    sampled = jobs.cdn_sample_requests(spark, source, fraction=0.1, seed=7)
    assert sampled.columns == rows.columns and sampled.count() == len(first)
    assert sampled.exceptAll(rows).count() == 0


def test_role_reach_equals_breadth_first_search(spark, source):
    rows = jobs.audit_rows(spark, source)
    edges = defaultdict(set)
    for r in audit_ops.role_assumption_edges(rows).collect():
        edges[r.src].add(r.dst)
    want = {}
    for src in edges:
        seen = {}
        queue = deque((d, 1) for d in edges[src])
        while queue:
            node, hops = queue.popleft()
            if node in seen:
                continue
            seen[node] = hops
            queue.extend((d, hops + 1) for d in edges.get(node, ()))
        want.update({(src, role): hops for role, hops in seen.items()})
    got = {(r.source, r.role): r.hops for r in audit_ops.role_assumption_reach(rows).collect()}
    assert got == want


def test_request_parameter_keys_match_json_reading(spark, source):
    rows = jobs.audit_rows(spark, source)
    want = defaultdict(lambda: [0, 0])
    for r in rows.select("eventsource", "eventname", "requestparameters").collect():
        try:
            doc = json.loads(r.requestparameters) if r.requestparameters is not None else None
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            for k, v in doc.items():
                want[(r.eventsource, r.eventname, k)][0] += 1
                want[(r.eventsource, r.eventname, k)][1] += v is not None
    got = {(r.eventsource, r.eventname, r.param): [r.calls, r.non_null]
           for r in audit_ops.request_parameter_keys(rows).collect()}
    assert got == dict(want)


def _decode_name(piece):
    name = piece.split("=", 1)[0]
    try:
        return unquote(name, errors="strict")
    except UnicodeDecodeError:
        return name


def test_query_parameter_usage_matches_python(spark, source):
    rows = jobs.cdn_rows(spark, source)
    occ, req = defaultdict(int), defaultdict(int)
    for r in rows.select("host", "querystring").collect():
        if r.host is None or r.querystring is None or r.querystring == "-":
            continue
        names = [n for n in (_decode_name(p) for p in r.querystring.split("&")) if n != ""]
        for n in names:
            occ[(r.host, n)] += 1
        for n in set(names):
            req[(r.host, n)] += 1
    got = {(r.host, r.param): (r.occurrences, r.requests) for r in cdn_ops.query_parameter_usage(rows).collect()}
    assert got == {k: (occ[k], req[k]) for k in occ}


def test_arrival_lag_rank_error(spark, source):
    from logtide.operators.landing import arrival_lag, object_records, read_notifications, route
    routed = route(object_records(read_notifications(spark, source)))
    lags = defaultdict(list)
    for r in routed.where(F.col("family").isin("cloudfront", "s3access", "cloudtrail")).select(
            "family", (F.unix_seconds("received_at") - F.unix_seconds("hour_end")).alias("lag")).collect():
        lags[r.family].append(r.lag)
    for r in arrival_lag(routed).collect():
        vals = lags[r.family]
        assert r.records == len(vals) and r.max_lag == max(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in vals
            assert rank_error(vals, v, q) <= max(0.01 * len(vals) + 1, best_rank_error(vals, q))


JSON_COLUMNS = ("requestparameters", "responseelements", "additionaleventdata", "serviceeventdetails")


def _as_json(text):
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text


def test_duplicate_events_match_python(spark, source):
    rows = jobs.audit_rows(spark, source).where(F.col("eventid").isNotNull())
    data_cols = [c for c in rows.columns if c not in ("year", "month", "day", "hour")]
    copies = defaultdict(list)
    for r in rows.collect():
        d = r.asDict(recursive=True)
        key = tuple(_as_json(d[c]) if c in JSON_COLUMNS else repr(d[c]) for c in data_cols)
        copies[d["eventid"]].append((key, (d["year"], d["month"], d["day"], d["hour"])))
    want = {e: (len(v), len({h for _, h in v}), len({k for k, _ in v}) == 1) for e, v in copies.items() if len(v) > 1}
    got = {r.eventid: (r.copies, r.hours, r.identical) for r in audit_ops.duplicate_events(rows).collect()}
    assert got == want
