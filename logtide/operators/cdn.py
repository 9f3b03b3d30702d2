"""Reports over CDN search rows (the typed rows of the CDN search tier).

Every function takes the search rows DataFrame and returns a DataFrame; all
work is built-in expressions, so Catalyst prunes columns down to what each
report reads and aggregates partially before shuffling. Where a report
needs a dense hourly series or a per-client sequence, it works on
pre-aggregated rows (per host-hour, per client-second) so that a hot host
or client cannot put an unbounded number of raw rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.parsing import date_and_clock, percent_decode
from logtide.functions.partitions import partition_hour_start, utc_range
from logtide.operators.quantiles import quantiles
from logtide.schemas import DAY_COLUMNS, HOUR_COLUMNS

# Time origin of the hourly trend fit.
TREND_ORIGIN = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def event_time() -> Column:
    """The request's own time: ``date`` plus ``time`` read as UTC."""
    return date_and_clock(F.col("date"), F.col("time"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def status_class_hourly(rows: DataFrame) -> DataFrame:
    """Requests per hour and host split by status class; the classes sum to requests."""
    s = F.col("status")
    return rows.groupBy(*HOUR_COLUMNS, "host").agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(s.between(200, 299)).alias("s2xx"),
        _count_if(s.between(300, 399)).alias("s3xx"),
        _count_if(s.between(400, 499)).alias("s4xx"),
        _count_if(s.between(500, 599)).alias("s5xx"),
        _count_if(s.isNull() | ~s.between(200, 599)).alias("other"),
    )


def top_per_group(counts: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    ``row_number() <= k`` is planned with a group limit applied before the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_uris(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URIs of each host; ties by URI in byte order."""
    counts = (rows.where(F.col("host").isNotNull() & F.col("uri").isNotNull())
              .groupBy("host", "uri").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")))
    out = top_per_group(counts, "host", [F.col("requests").desc(), F.col("uri").asc()], k)
    return out.select("host", "uri", "requests", "bytes", F.col("rank").cast("int"))


def cache_hit_ratio(rows: DataFrame) -> DataFrame:
    """Share of cacheable requests served from the edge cache, per host and day."""
    rt = F.col("resulttype")
    out = rows.groupBy("host", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(rt.isin("Hit", "RefreshHit")).alias("hits"),
        _count_if(rt == "Miss").alias("misses"),
    )
    total = F.col("hits") + F.col("misses")
    return out.withColumn("hit_ratio", F.when(total > 0, F.col("hits") / total))


def edge_error_rate(rows: DataFrame) -> DataFrame:
    """Share of requests answered with a server error, per edge location and day."""
    out = rows.groupBy("location", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(F.col("status").between(500, 599)).alias("errors"),
    )
    return out.withColumn("error_rate", F.col("errors") / F.col("requests"))


def latency_percentiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p95 and p99 of ``timetaken`` per host and day.

    Each value is an input value of the group whose rank is within 1% of
    the group size of the requested one, ties included (see ``quantiles``);
    sketches merge across tasks, so a hot host does not need all its rows in
    one place.
    """
    rows = rows.select("host", *DAY_COLUMNS, F.col("timetaken").cast("double").alias("t"))
    return quantiles(rows, ["host", *DAY_COLUMNS], "t", [0.5, 0.95, 0.99], ["p50", "p95", "p99"], accuracy)


def distinct_clients(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses per host and day (HyperLogLog++)."""
    return rows.groupBy("host", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("requestip", rsd).alias("clients"),
    )


def exact_distinct_clients(rows: DataFrame) -> DataFrame:
    """Exact distinct client addresses per host and day.

    Planned as two aggregations: first de-duplicate (host, day, address),
    then count, so no group's address set is held in one place.
    """
    return rows.groupBy("host", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("requestip").alias("clients"),
    )


def top_clients(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` client addresses with the most requests, with bytes, hosts and errors."""
    per_host = (rows.where(F.col("requestip").isNotNull())
                .groupBy("requestip", "host").agg(
                    F.count(F.lit(1)).alias("requests"),
                    F.sum("bytes").alias("bytes"),
                    _count_if(F.col("status").between(400, 599)).alias("errors")))
    per_ip = per_host.groupBy("requestip").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
        F.count("host").alias("hosts"), F.sum("errors").alias("errors"))
    top = per_ip.orderBy(F.col("requests").desc(), F.col("requestip").asc()).limit(k)
    w = Window.orderBy(F.col("requests").desc(), F.col("requestip").asc())
    return top.select("requestip", "requests", "bytes", "hosts", "errors",
                      F.row_number().over(w).cast("int").alias("rank"))


def client_sessions(rows: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each client: runs of requests with gaps of at most ``gap_seconds``.

    Requests are first summed per client and second, which bounds the rows a
    hot client contributes to the ordered pass by the number of distinct
    seconds, not by its request count. Session ids are the session's start
    time, found with a running maximum; distinct URIs are counted by joining
    the (client, second, URI) set back to the session of its second.
    """
    base = rows.select("requestip", event_time().alias("ts"), "uri", "bytes").where(
        F.col("requestip").isNotNull() & F.col("ts").isNotNull())
    per_second = base.groupBy("requestip", "ts").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    w = Window.partitionBy("requestip").orderBy("ts")
    prev = F.lag("ts").over(w)
    starts = per_second.withColumn(
        "__start", F.when(prev.isNull() | (F.unix_seconds("ts") - F.unix_seconds(prev) > gap_seconds), F.col("ts")))
    running = Window.partitionBy("requestip").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    sessioned = starts.withColumn("session_start", F.max("__start").over(running)).drop("__start")
    sessions = sessioned.groupBy("requestip", "session_start").agg(
        F.max("ts").alias("session_end"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    uri_seconds = base.where(F.col("uri").isNotNull()).select("requestip", "ts", "uri").distinct()
    uris = (uri_seconds.join(sessioned.select("requestip", "ts", "session_start"), ["requestip", "ts"])
            .groupBy("requestip", "session_start").agg(F.count_distinct("uri").alias("uris")))
    out = sessions.join(uris, ["requestip", "session_start"], "left")
    return out.select("requestip", "session_start", "session_end", "requests",
                      F.coalesce("uris", F.lit(0)).cast("bigint").alias("uris"), "bytes")


def sliding_request_rate(rows: DataFrame, size_minutes: int = 5, step_minutes: int = 1) -> DataFrame:
    """Requests and server errors per host in windows of ``size`` minutes every ``step`` minutes.

    Rows are counted per host and minute first; each minute then contributes
    to the ``size / step`` windows covering it.
    """
    per_minute = (rows.select("host", F.date_trunc("minute", event_time()).alias("minute"), "status")
                  .where(F.col("host").isNotNull() & F.col("minute").isNotNull())
                  .groupBy("host", "minute").agg(
                      F.count(F.lit(1)).alias("requests"),
                      _count_if(F.col("status").between(500, 599)).alias("errors")))
    windows = per_minute.select(
        "host", "requests", "errors",
        F.window("minute", f"{size_minutes} minutes", f"{step_minutes} minute").alias("w"))
    return (windows.groupBy("host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
            .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors")))


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Requests per non-NULL host and partition hour, with the hour's start instant."""
    return (rows.where(F.col("host").isNotNull())
            .groupBy("host", *HOUR_COLUMNS).agg(F.count(F.lit(1)).alias("requests"))
            .withColumn("hour_start", partition_hour_start()))


def hour_range(counts: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """Earliest and latest partition hour over all hosts (one small aggregate)."""
    return utc_range(counts, F.col("hour_start"))


def traffic_anomalies(rows: DataFrame, history_hours: int = 24, threshold: float = 3.0) -> DataFrame:
    """Host-hours whose requests exceed the previous ``history_hours`` by more than ``threshold`` sigma.

    Hours without rows count as zero. The baseline is computed from sparse
    hourly counts with a range window over the preceding day: the sum and
    sum of squares of the counts present, divided by the fixed window
    length, equal the statistics of the zero-filled series, so no dense
    host-by-hour grid is built. An hour with no rows has z <= 0 and is never
    flagged.
    """
    counts = hourly_counts(rows)
    bounds = hour_range(counts)
    n = history_hours
    if bounds is None:
        return counts.select("host", *HOUR_COLUMNS, "requests").where(F.lit(False)).select(
            "host", *HOUR_COLUMNS, F.col("requests"), F.lit(0.0).alias("baseline_mean"),
            F.lit(0.0).alias("baseline_stddev"), F.lit(0.0).alias("z"))
    first_full = bounds[0] + dt.timedelta(hours=n)
    secs = F.unix_seconds("hour_start")
    w = Window.partitionBy("host").orderBy(secs).rangeBetween(-3600 * n, -3600)
    # Whole numbers throughout: equal counts must give a deviation of exactly 0.
    y = F.col("requests").cast("decimal(18,0)")
    stats = counts.select(
        "host", *HOUR_COLUMNS, "requests", "hour_start",
        F.coalesce(F.sum(y).over(w), F.lit(0)).cast("decimal(18,0)").alias("__s"),
        F.coalesce(F.sum(y * y).over(w), F.lit(0)).cast("decimal(35,0)").alias("__ss"))
    mean = F.col("__s").cast("double") / n
    var = (F.col("__ss") * F.lit(n).cast("decimal(3,0)") - F.col("__s") * F.col("__s")).cast("double") / (n * (n - 1))
    out = stats.where(F.col("hour_start") >= F.lit(first_full)).select(
        "host", *HOUR_COLUMNS, "requests", mean.alias("baseline_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_stddev"))
    out = out.withColumn("z", (F.col("requests") - F.col("baseline_mean")) / F.col("baseline_stddev"))
    return out.where((F.col("baseline_stddev") > 0) & (F.col("z") > threshold))


def hourly_trend_fit(rows: DataFrame, origin: dt.datetime = TREND_ORIGIN) -> DataFrame:
    """Least-squares line through each host's zero-filled hourly request counts.

    x is hours since ``origin``. The sums over x are the same for every host
    and are computed in closed form over the whole hour range; the sums
    involving y come from the sparse counts, since zero hours add nothing.
    """
    counts = hourly_counts(rows)
    bounds = hour_range(counts)
    if bounds is None:
        return counts.select("host", F.lit(0).cast("bigint").alias("hours"), F.lit(0.0).alias("slope"),
                             F.lit(0.0).alias("intercept"), F.lit(0.0).alias("r2")).where(F.lit(False))
    x0 = int((bounds[0] - origin).total_seconds() // 3600)
    x1 = int((bounds[1] - origin).total_seconds() // 3600)
    n = x1 - x0 + 1
    sx = float(sum(range(x0, x1 + 1)))
    sxx = float(sum(x * x for x in range(x0, x1 + 1)))
    x = ((F.unix_seconds("hour_start") - int(origin.timestamp())) / 3600).cast("double")
    y = F.col("requests").cast("double")
    sums = counts.groupBy("host").agg(F.sum(y).alias("sy"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"))
    dxx = sxx - sx * sx / n
    dxy = F.col("sxy") - F.lit(sx) * F.col("sy") / n
    dyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    slope = F.when(F.lit(dxx) > 0, dxy / F.lit(dxx))
    intercept = (F.col("sy") - slope * F.lit(sx)) / n
    r2 = F.when((dyy > 1e-12) & (F.lit(dxx) > 0), dxy * dxy / (F.lit(dxx) * dyy))
    return sums.select("host", F.lit(n).cast("bigint").alias("hours"), slope.alias("slope"),
                       intercept.alias("intercept"), r2.alias("r2"))


_REFERRER = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#@\s]+)(?::[0-9]*)?(?:/.*)?$"


def referrer_domains(rows: DataFrame) -> DataFrame:
    """Requests and distinct CDN hosts per referring domain and day."""
    ref = F.col("referrer")
    domain = F.lower(F.regexp_extract(ref, _REFERRER, 1))
    out = (rows.select(F.when(ref.rlike(_REFERRER), domain).alias("referrer_domain"), "host", *DAY_COLUMNS)
           .where(F.col("referrer_domain").isNotNull() & (F.col("referrer_domain") != "")))
    return out.groupBy("referrer_domain", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts"))


def query_parameter_usage(rows: DataFrame) -> DataFrame:
    """How often each query-string parameter name is sent to each host.

    Names are the text before the first ``=`` of each ``&``-separated piece,
    percent-decoded. Per row, each distinct name is emitted once with its
    number of occurrences, so requests and occurrences come from one pass.
    """
    qs = F.col("querystring")
    names = F.transform(F.split(qs, "&", -1), lambda p: percent_decode(F.substring_index(p, "=", 1)))
    names = F.filter(names, lambda n: n != "")
    base = rows.where(F.col("host").isNotNull() & qs.isNotNull() & (qs != "-")).select("host", names.alias("__n"))
    per_row = base.select("host", F.explode(F.transform(
        F.array_distinct("__n"),
        lambda n: F.struct(n.alias("param"), F.size(F.filter("__n", lambda m: m == n)).alias("k")))).alias("__p"))
    return per_row.groupBy("host", F.col("__p.param").alias("param")).agg(
        F.sum("__p.k").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("requests"))


def protocol_mix(rows: DataFrame) -> DataFrame:
    """Daily requests per viewer protocol, HTTP version and TLS version, with their share of the day."""
    keys = ["requestprotocol", "httpversion", "sslprotocol"]
    counts = rows.groupBy(*DAY_COLUMNS, *keys).agg(F.count(F.lit(1)).alias("requests"))
    day = Window.partitionBy(*DAY_COLUMNS)
    return counts.withColumn("share", F.col("requests") / F.sum("requests").over(day)).select(
        *DAY_COLUMNS, *keys, "requests", "share")


def late_rows(rows: DataFrame) -> DataFrame:
    """Per file hour and host: records stamped before or after the file's hour, and how far."""
    ts = event_time()
    start = partition_hour_start()
    base = rows.select(*HOUR_COLUMNS, "host", ts.alias("ts"), start.alias("__s"))
    base = base.select("*", F.timestamp_add("HOUR", F.lit(1), F.col("__s")).alias("__e"))
    early = F.col("ts") < F.col("__s")
    late = F.col("ts") >= F.col("__e")
    offset = (F.when(early, F.unix_seconds("__s") - F.unix_seconds("ts"))
              .when(late, F.unix_seconds("ts") - F.unix_seconds("__e")))
    flagged = base.select(*HOUR_COLUMNS, "host", early.alias("__early"), late.alias("__late"),
                          offset.alias("__off"))
    # Conditions are aggregated and groups filtered afterwards, instead of a
    # row filter that the optimizer would push down into the parsing step.
    out = flagged.groupBy(*HOUR_COLUMNS, "host").agg(
        _count_if(F.col("__early")).alias("early_rows"), _count_if(F.col("__late")).alias("late_rows"),
        F.max("__off").cast("bigint").alias("max_offset_seconds"))
    return out.where((F.col("early_rows") + F.col("late_rows")) > 0)


def duplicate_request_ids(rows: DataFrame) -> DataFrame:
    """Request ids found on more than one record, with the number of hours they span."""
    rid = F.col("requestid")
    return (rows.where(rid.isNotNull() & (rid != "-"))
            .groupBy("requestid").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_distinct(*HOUR_COLUMNS).alias("hours"))
            .where(F.col("rows") > 1))


def status_cube(rows: DataFrame) -> DataFrame:
    """Requests and bytes by host and result type with per-host, per-type and grand totals.

    The rows are aggregated per (host, result type) first and the cube is
    taken over that small result, so the four grouping sets do not multiply
    the raw rows.
    """
    base = rows.groupBy("host", "resulttype").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    cube = base.cube("host", "resulttype").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
        F.grouping("host").alias("__gh"), F.grouping("resulttype").alias("__gr"))
    return cube.select((F.col("__gh") == 0).alias("by_host"), (F.col("__gr") == 0).alias("by_resulttype"),
                       "host", "resulttype", F.col("requests").cast("bigint"), "bytes")


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Log lines (``file_key, line_no, line``), each kept independently with probability ``fraction``.

    A hash of the seed, the line's place and the number of its copy decides, so the same
    lines give the same sample however they are stored. Copies are counted by their
    places alone, without moving any line.
    """
    records = lines.where(~F.col("line").startswith("#"))
    places = records.groupBy("file_key", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    limit = int(fraction * (1 << 62)) - (1 << 61)
    chosen = F.filter(F.sequence(F.lit(1), F.col("copies")),
                      lambda copy: F.shiftright(F.xxhash64(F.lit(seed), "file_key", "line_no", copy), 2) < limit)
    kept = places.select("file_key", "line_no", F.size(chosen).alias("times")).where(F.col("times") > 0)
    once = records.join(kept, ["file_key", "line_no"]).groupBy("file_key", "line_no").agg(
        F.first("line").alias("line"), F.first("times").alias("times"))
    return once.select("file_key", "line_no", "line", F.explode(F.array_repeat(F.lit(1), F.col("times")))).drop("col")
