"""Learned scores over the lake: automated CDN clients, unusual identities, request forecasts.

All three learn from the data with Spark alone: features are built with
aggregations, models are fitted from sums over all rows, and scoring is a
distributed projection of plain column arithmetic.

- ``bot_scores``: behavioural features per client address; clients whose
  user agent declares automation (crawler, bot, script, probe, command-line
  client) serve as weak positive labels, others as negatives, and a
  logistic regression on the behaviour alone (user agent excluded) scores
  every client, including automated clients that pretend to be browsers.
- ``anomalous_principals``: each identity's daily activity profile is
  compared with its own history (mean and deviation of each feature over
  its earlier days), or with all identities while it has too little of its own;
  the score is the root mean square of the z-scores.
- ``request_forecast``: per host, a level (mean of the last seven days)
  times hour-of-day and day-of-week profiles learned from the whole
  history, for the 24 hours after the input ends.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.parsing import date_and_clock
from logtide.functions.partitions import partition_hour_start, utc_range
from logtide.schemas import DAY_COLUMNS
from logtide.session import new_work_folder

# User agent words that declare an automated client (matched case-insensitively).
AUTOMATION_WORDS = ["bot", "crawler", "spider", "curl", "wget", "python", "probe", "scanner", "http-client",
                    "go-http", "java/", "okhttp", "libwww", "headless"]

BOT_FEATURES = ["log_requests", "uri_diversity", "error_share", "head_share", "asset_share", "night_share",
                "mean_gap_log", "hosts", "query_share"]


def client_features(rows: DataFrame) -> DataFrame:
    """Behavioural features per client address, and whether its user agent declares automation."""
    ts = date_and_clock(F.col("date"), F.col("time"))
    ua = F.lower(F.coalesce(F.col("useragent"), F.lit("")))
    declared = F.lit(False)
    for word in AUTOMATION_WORDS:
        declared = declared | ua.contains(word)
    base = rows.where(F.col("requestip").isNotNull()).select(
        "requestip", "host", "uri", "status", "method", "querystring", ts.alias("ts"), declared.alias("declared"))
    agg = base.groupBy("requestip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("uri").alias("uris"),
        F.count_distinct("host").alias("hosts"),
        F.avg(F.when(F.col("status") >= 400, 1.0).otherwise(0.0)).alias("error_share"),
        F.avg(F.when(F.col("method") == "HEAD", 1.0).otherwise(0.0)).alias("head_share"),
        F.avg(F.when(F.col("uri").rlike(r"\.(png|jpg|gif|css|js|ico|svg|woff2?)$"), 1.0).otherwise(0.0)).alias(
            "asset_share"),
        F.avg(F.when(F.hour("ts").between(0, 5), 1.0).otherwise(0.0)).alias("night_share"),
        F.avg(F.when(F.col("querystring").isNotNull() & (F.col("querystring") != "-"), 1.0).otherwise(0.0)).alias(
            "query_share"),
        ((F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))) / F.greatest(F.count("ts") - 1, F.lit(1))).alias(
            "mean_gap"),
        F.avg(F.col("declared").cast("double")).alias("declared_share"),
    )
    return agg.select(
        "requestip", "requests",
        F.log1p("requests").alias("log_requests"),
        (F.col("uris") / F.col("requests")).alias("uri_diversity"),
        "error_share", "head_share", "asset_share", "night_share", "query_share",
        F.log1p(F.coalesce("mean_gap", F.lit(0.0))).alias("mean_gap_log"),
        F.col("hosts").cast("double").alias("hosts"),
        (F.col("declared_share") >= 0.5).cast("double").alias("label"),
    ).na.fill(0.0, BOT_FEATURES)


def _probability(values: list[Column], weights: np.ndarray) -> Column:
    """Logistic model: ``weights`` are those of the values, then the intercept."""
    total = F.lit(float(weights[-1]))
    for value, weight in zip(values, weights):
        total = total + value * float(weight)
    return 1 / (1 + F.exp(-total))


def fit_logistic(rows: DataFrame, names: list[str], label: str, penalty: float = 0.01, steps: int = 8) -> np.ndarray:
    """Weights of the named columns, then the intercept, for the probability of ``label`` being 1.

    Newton's method: each step sums the gradient and the curvature over all rows
    in one aggregation and solves a system as large as the number of columns.
    """
    values = [F.col(n) for n in names]
    ones = [*values, F.lit(1.0)]
    size = len(ones)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    weights = np.zeros(size)
    for _ in range(steps):
        scored = rows.withColumn("__p", _probability(values, weights))
        error, spread = F.col("__p") - F.col(label), F.col("__p") * (1 - F.col("__p"))
        sums = scored.agg(F.count(F.lit(1)).cast("double"), *[F.sum(error * x) for x in ones],
                          *[F.sum(spread * ones[i] * ones[j]) for i, j in pairs]).first()
        held = np.full(size, penalty)
        held[-1] = 0.0  # the intercept is free
        gradient = np.array(sums[1:size + 1]) / sums[0] + held * weights
        curvature = np.zeros((size, size))
        for (i, j), value in zip(pairs, sums[size + 1:]):
            curvature[i, j] = curvature[j, i] = value / sums[0]
        change = np.linalg.solve(curvature + np.diag(held + 1e-9), gradient)
        weights = weights - change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def bot_scores(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability that each client is automated, from a model fitted on the traffic itself.

    If all clients or none declare automation there is nothing to learn from, and
    ``bot_score`` and ``is_bot`` are null.
    """
    spark, path = rows.sparkSession, new_work_folder(rows.sparkSession, "client-features")
    client_features(rows).write.parquet(path)  # read once per fitting step
    features = spark.read.parquet(path)
    about = features.agg(F.count_distinct("label"), *[f(c) for c in BOT_FEATURES for f in (F.avg, F.stddev_pop)]).first()
    declared = (F.col("label") == 1.0).alias("declared_automation")
    if about[0] < 2:
        return features.select("requestip", "requests", F.lit(None).cast("double").alias("bot_score"),
                               F.lit(None).cast("boolean").alias("is_bot"), declared)
    scaled = features.select("requestip", "requests", "label", *[
        ((F.col(c) - about[1 + 2 * i]) / (about[2 + 2 * i] or 1.0)).alias(c) for i, c in enumerate(BOT_FEATURES)])
    p = _probability([F.col(c) for c in BOT_FEATURES], fit_logistic(scaled, BOT_FEATURES, "label"))
    return scaled.select("requestip", "requests", p.alias("bot_score"), (p >= threshold).alias("is_bot"), declared)


PRINCIPAL_FEATURES = ["calls", "actions", "failures", "source_ips", "regions", "writes"]


def anomalous_principals(rows: DataFrame, min_history_days: int = 3) -> DataFrame:
    """Score each identity-day against the identity's own earlier days.

    Features per identity and day: calls, distinct actions, failures,
    distinct source addresses, distinct regions and state-changing calls (log
    scaled). z is the distance from the mean of the identity's earlier days in
    units of their standard deviation (at least 1, so flat histories do not
    explode); with fewer than ``min_history_days`` earlier days, from the mean of
    all identities' days instead. The score is the root mean square of the six z
    values, with the feature that contributes most.
    """
    principal = F.col("useridentity.arn")
    daily = rows.where(principal.isNotNull()).groupBy(principal.alias("principal"), *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("eventsource", "eventname").alias("actions"),
        F.count("errorcode").alias("failures"),
        F.count_distinct("sourceipaddress").alias("source_ips"),
        F.count_distinct("awsregion").alias("regions"),
        F.count(F.when(F.col("readonly") == "false", 1)).alias("writes"))
    logged = daily.select("principal", *DAY_COLUMNS, *[F.log1p(F.col(c)).alias(c) for c in PRINCIPAL_FEATURES])
    history = Window.partitionBy("principal").orderBy(*DAY_COLUMNS).rowsBetween(Window.unboundedPreceding, -1)
    stats = logged.select(
        "principal", *DAY_COLUMNS, F.count(F.lit(1)).over(history).alias("history_days"),
        *[F.col(c) for c in PRINCIPAL_FEATURES],
        *[F.avg(c).over(history).alias(f"{c}_mean") for c in PRINCIPAL_FEATURES],
        *[F.stddev_samp(c).over(history).alias(f"{c}_sd") for c in PRINCIPAL_FEATURES])
    overall = logged.agg(*[f(c).alias(f"{c}_{n}") for c in PRINCIPAL_FEATURES
                           for n, f in (("mean", F.avg), ("sd", F.stddev_samp))]).first().asDict()
    known = F.col("history_days") >= min_history_days
    usual = {n: F.when(known, F.col(n)).otherwise(F.lit(value).cast("double")) for n, value in overall.items()}
    z = {c: (F.col(c) - usual[f"{c}_mean"]) / F.greatest(F.coalesce(usual[f"{c}_sd"], F.lit(0.0)), F.lit(1.0))
         for c in PRINCIPAL_FEATURES}
    scored = stats.select(
        "principal", *DAY_COLUMNS, "history_days", *[z[c].alias(f"z_{c}") for c in PRINCIPAL_FEATURES])
    score = F.sqrt(sum(F.col(f"z_{c}") * F.col(f"z_{c}") for c in PRINCIPAL_FEATURES) / len(PRINCIPAL_FEATURES))
    largest = F.array_max(F.array(*[F.struct(F.abs(F.col(f"z_{c}")).alias("v"), F.lit(c).alias("f"))
                                    for c in PRINCIPAL_FEATURES]))
    return scored.select("principal", *DAY_COLUMNS, "history_days", score.alias("score"),
                         largest["f"].alias("top_feature"),
                         *[F.col(f"z_{c}") for c in PRINCIPAL_FEATURES])


def request_forecast(rows: DataFrame, horizon_hours: int = 24, level_days: int = 7) -> DataFrame:
    """Forecast each host's requests for the ``horizon_hours`` after the input ends.

    The zero-filled hourly series is never materialised: sums per host and
    hour of day, per host and day of week, and over the last ``level_days``
    days come from the sparse counts, divided by the number of hours of each
    kind in the range, which is the same for every host.
    """
    spark = rows.sparkSession
    counts = (rows.where(F.col("host").isNotNull()).groupBy("host", "year", "month", "day", "hour")
              .agg(F.count(F.lit(1)).alias("requests")).withColumn("ts", partition_hour_start()))
    bounds = utc_range(counts, F.col("ts"))
    if bounds is None:
        return spark.createDataFrame([], "host string, forecast_hour timestamp, requests double")
    lo, hi = bounds
    hours = [lo + dt.timedelta(hours=i) for i in range(int((hi - lo).total_seconds() // 3600) + 1)]
    level_start = hi - dt.timedelta(days=level_days) + dt.timedelta(hours=1)
    n_hod = {h: sum(1 for t in hours if t.hour == h) for h in range(24)}
    n_dow = {d: sum(1 for t in hours if t.isoweekday() % 7 + 1 == d) for d in range(1, 8)}
    n_level = sum(1 for t in hours if t >= level_start)
    n_all = len(hours)
    hod = counts.groupBy("host", F.hour("ts").alias("hod")).agg(F.sum("requests").alias("s"))
    dow = counts.groupBy("host", F.dayofweek("ts").alias("dow")).agg(F.sum("requests").alias("s"))
    totals = counts.groupBy("host").agg(
        F.sum("requests").alias("total"),
        F.sum(F.when(F.col("ts") >= F.lit(level_start), F.col("requests")).otherwise(0)).alias("recent"))
    hod_map = F.create_map(*[x for h in range(24) for x in (F.lit(h), F.lit(float(n_hod[h] or 1)))])
    dow_map = F.create_map(*[x for d in range(1, 8) for x in (F.lit(d), F.lit(float(n_dow[d] or 1)))])
    hosts = totals.select("host", (F.col("total") / n_all).alias("mean"),
                          (F.col("recent") / max(n_level, 1)).alias("level"))
    # Each host expands to its own forecast hours (the output itself), no join needed.
    first, last = hi + dt.timedelta(hours=1), hi + dt.timedelta(hours=horizon_hours)
    grid = hosts.select("*", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 hour"))).alias(
        "forecast_hour"))
    grid = grid.select("*", F.hour("forecast_hour").alias("hod"), F.dayofweek("forecast_hour").alias("dow"))
    with_hod = grid.join(hod, ["host", "hod"], "left").withColumn(
        "hod_mean", F.coalesce(F.col("s"), F.lit(0.0)) / F.element_at(hod_map, F.col("hod"))).drop("s")
    with_dow = with_hod.join(dow, ["host", "dow"], "left").withColumn(
        "dow_mean", F.coalesce(F.col("s"), F.lit(0.0)) / F.element_at(dow_map, F.col("dow"))).drop("s")
    safe_mean = F.when(F.col("mean") > 0, F.col("mean"))
    forecast = F.coalesce(F.col("level") * (F.col("hod_mean") / safe_mean) * (F.col("dow_mean") / safe_mean),
                          F.lit(0.0))
    return with_dow.select("host", "forecast_hour", forecast.alias("requests"),
                           F.col("level").alias("level"), (F.col("hod_mean") / safe_mean).alias("hour_factor"),
                           (F.col("dow_mean") / safe_mean).alias("weekday_factor"))
