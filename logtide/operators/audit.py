"""Reports over audit search rows (one row per API call, file hour as partition).

Identity fields live in the nested ``useridentity`` struct; selecting a
nested field lets the Parquet scan read just that leaf. Payloads such as
request parameters are JSON text and are decoded only where a report
needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.parsing import iso_instant
from logtide.functions.partitions import partition_hour_start
from logtide.schemas import AUDIT_SCHEMA, DAY_COLUMNS, HOUR_COLUMNS



def _principal() -> Column:
    """The calling identity's ARN."""
    return F.col("useridentity.arn")


def event_time() -> Column:
    return iso_instant(F.col("eventtime"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _action() -> Column:
    # (service, action) pair; NULL parts are values of their own.
    return F.struct("eventsource", "eventname")


def calls_by_principal(rows: DataFrame) -> DataFrame:
    """Daily calls and failures per identity, service and action."""
    return rows.groupBy(_principal().alias("principal"), "eventsource", "eventname", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("calls"), F.count("errorcode").alias("failures"))


def failed_calls(rows: DataFrame) -> DataFrame:
    """Failed calls per identity and error code, with distinct actions tried and time span."""
    ts = event_time()
    return (rows.where(F.col("errorcode").isNotNull())
            .groupBy(_principal().alias("principal"), "errorcode").agg(
                F.count(F.lit(1)).alias("failures"), F.count_distinct(_action()).alias("actions"),
                F.min(ts).alias("first_failure"), F.max(ts).alias("last_failure")))


def root_activity(rows: DataFrame) -> DataFrame:
    """Each distinct event made with an account's root identity, from its earliest delivery."""
    cols = ["recipientaccountid", "eventsource", "eventname", "awsregion", "sourceipaddress", "useragent",
            "errorcode", "eventtime"]
    hour_key = F.concat_ws("-", *HOUR_COLUMNS)
    picked = (rows.where((F.col("useridentity.type") == "Root") & F.col("eventid").isNotNull())
              .groupBy("eventid").agg(F.min(F.struct(hour_key.alias("__h"), *cols)).alias("__c")))
    return picked.select("eventid", iso_instant(F.col("__c.eventtime")).alias("eventtime"),
                         *[F.col(f"__c.{c}").alias(c) for c in cols if c != "eventtime"])


def write_events(rows: DataFrame) -> DataFrame:
    """Daily state-changing calls per service and action, with failures and distinct callers."""
    return (rows.where(F.col("readonly") == "false")
            .groupBy("eventsource", "eventname", *DAY_COLUMNS).agg(
                F.count(F.lit(1)).alias("calls"), F.count("errorcode").alias("failed"),
                F.count_distinct(_principal()).alias("principals")))


def resource_access(rows: DataFrame) -> DataFrame:
    """Per named resource: mentions, distinct callers and first and last time."""
    mentions = rows.select(_principal().alias("principal"), event_time().alias("ts"),
                           F.explode("resources").alias("r")).where(F.col("r.arn").isNotNull())
    return mentions.groupBy(F.col("r.arn").alias("resource_arn"), F.col("r.type").alias("resource_type")).agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("principal").alias("principals"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def role_sessions(rows: DataFrame) -> DataFrame:
    """Per assumed role: sessions, calls, source addresses, MFA calls and accounts."""
    ui = F.col("useridentity")
    role = ui["sessioncontext"]["sessionissuer"]["arn"]
    return (rows.where((ui["type"] == "AssumedRole") & role.isNotNull())
            .groupBy(role.alias("role_arn")).agg(
                F.count_distinct(ui["arn"]).alias("sessions"), F.count(F.lit(1)).alias("calls"),
                F.count_distinct("sourceipaddress").alias("source_ips"),
                _count_if(ui["sessioncontext"]["attributes"]["mfaauthenticated"] == "true").alias("mfa_calls"),
                F.count_distinct(ui["accountid"]).alias("accounts")))


def _canonical_json(col: str) -> Column:
    # JSON compared as JSON: parsed values re-serialised (object keys sorted), raw text if unparseable.
    return F.coalesce(F.to_json(F.try_parse_json(F.col(col))), F.col(col))


_JSON_COLUMNS = {"requestparameters", "responseelements", "additionaleventdata", "serviceeventdetails"}


def row_fingerprint() -> Column:
    """A 128-bit fingerprint of every non-partition column, JSON payloads compared as JSON."""
    cols = [_canonical_json(f.name) if f.name in _JSON_COLUMNS else F.col(f.name) for f in AUDIT_SCHEMA.fields]
    text = F.to_json(F.struct(*[c.alias(f.name) for c, f in zip(cols, AUDIT_SCHEMA.fields)]))
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"), F.length(text).alias("c"))


def duplicate_events(rows: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, hours spanned and whether all copies are equal."""
    fp = row_fingerprint()
    out = (rows.where(F.col("eventid").isNotNull())
           .groupBy("eventid").agg(F.count(F.lit(1)).alias("copies"),
                                   F.count_distinct(*HOUR_COLUMNS).alias("hours"),
                                   F.min(fp).alias("__lo"), F.max(fp).alias("__hi")))
    return out.where(F.col("copies") > 1).select(
        "eventid", "copies", "hours", (F.col("__lo") == F.col("__hi")).alias("identical"))


def request_parameter_keys(rows: DataFrame) -> DataFrame:
    """Top-level request parameter names per service and action, with non-null uses."""
    params = F.try_variant_get(F.try_parse_json(F.col("requestparameters")), "$", "map<string,variant>")
    base = rows.select("eventsource", "eventname", F.explode(params).alias("param", "value"))
    return base.groupBy("eventsource", "eventname", "param").agg(
        F.count(F.lit(1)).alias("calls"), _count_if(~F.is_variant_null("value")).alias("non_null"))


def principal_source_ips(rows: DataFrame) -> DataFrame:
    """Per identity: calls, distinct source addresses and regions, and activity span."""
    ts = event_time()
    return (rows.where(_principal().isNotNull()).groupBy(_principal().alias("principal")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("sourceipaddress").alias("source_ips"),
        F.count_distinct("awsregion").alias("regions"), F.min(ts).alias("first_call"), F.max(ts).alias("last_call")))


def first_seen_calls(rows: DataFrame) -> DataFrame:
    """When each identity first called each action: time, event id and region of that call."""
    ts = event_time()
    base = rows.select(_principal().alias("principal"), "eventsource", "eventname", "eventid", "awsregion",
                       ts.alias("ts")).where(
        F.col("principal").isNotNull() & F.col("eventsource").isNotNull() & F.col("eventname").isNotNull()
        & F.col("eventid").isNotNull() & F.col("ts").isNotNull())
    out = base.groupBy("principal", "eventsource", "eventname").agg(
        F.min(F.struct("ts", "eventid", "awsregion")).alias("__f"), F.count(F.lit(1)).alias("calls"))
    return out.select("principal", "eventsource", "eventname", F.col("__f.ts").alias("first_time"),
                      F.col("__f.eventid").alias("first_eventid"), F.col("__f.awsregion").alias("first_region"),
                      "calls")


def console_logins(rows: DataFrame) -> DataFrame:
    """Daily console sign-ins per identity: attempts, successes, failures and those without MFA."""
    outcome = F.get_json_object("responseelements", "$.ConsoleLogin")
    mfa = F.get_json_object("additionaleventdata", "$.MFAUsed")
    return (rows.where(F.col("eventname") == "ConsoleLogin")
            .groupBy(_principal().alias("principal"), *DAY_COLUMNS).agg(
                F.count(F.lit(1)).alias("attempts"), _count_if(outcome == "Success").alias("successes"),
                _count_if(outcome == "Failure").alias("failures"), _count_if(mfa == "No").alias("without_mfa")))


def writes_without_mfa(rows: DataFrame) -> DataFrame:
    """State-changing calls by users and assumed roles whose session lacked MFA, per identity."""
    ui = F.col("useridentity")
    mfa = ui["sessioncontext"]["attributes"]["mfaauthenticated"]
    cond = ((F.col("readonly") == "false") & ui["type"].isin("IAMUser", "AssumedRole")
            & (mfa.isNull() | (mfa != "true")) & ui["arn"].isNotNull())
    return rows.where(cond).groupBy(ui["arn"].alias("principal"), ui["type"].alias("identity_type")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct(_action()).alias("actions"),
        F.count("errorcode").alias("failed"))


def access_key_usage(rows: DataFrame) -> DataFrame:
    """Per access key: identities using it, calls, source addresses, regions and time span."""
    key = F.col("useridentity.accesskeyid")
    ts = event_time()
    return (rows.where(key.isNotNull() & (key != "")).groupBy(key.alias("accesskeyid")).agg(
        F.count_distinct(_principal()).alias("principals"), F.count(F.lit(1)).alias("calls"),
        F.count_distinct("sourceipaddress").alias("source_ips"), F.count_distinct("awsregion").alias("regions"),
        F.min(ts).alias("first_used"), F.max(ts).alias("last_used")))


def delivery_lag(rows: DataFrame) -> DataFrame:
    """Seconds from event to the end of its file's hour, per service and day."""
    ts = event_time()
    start = partition_hour_start()
    base = rows.select("eventsource", *DAY_COLUMNS, ts.alias("ts"), start.alias("__s")).where(
        F.col("ts").isNotNull())
    lag = F.unix_seconds(F.timestamp_add("HOUR", F.lit(1), F.col("__s"))) - F.unix_seconds("ts")
    return base.groupBy("eventsource", *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("events"), _count_if(F.col("ts") < F.col("__s")).alias("earlier_hour"),
        F.max(lag).cast("bigint").alias("max_lag_seconds"), F.avg(lag).alias("avg_lag_seconds"))


def region_activity_daily(rows: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily events per account and region over the whole day range, zeros filled, with a 7-day mean.

    Each (account, region) pair gets its series of days from the earliest to
    the latest day of the input (the output is that dense series); the
    sparse daily counts are joined onto it and averaged over the current and
    six previous days with a row window.
    """
    day = F.to_date(F.concat_ws("-", *DAY_COLUMNS))
    counts = rows.groupBy(F.col("recipientaccountid").alias("account"), "awsregion", day.alias("d")).agg(
        F.count(F.lit(1)).alias("events"))
    bounds = counts.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return _empty_region_activity(rows.sparkSession)
    lo, hi = bounds["lo"], bounds["hi"]
    pairs = counts.select(F.col("account").alias("__a"), F.col("awsregion").alias("__r")).distinct()
    dense = pairs.select("__a", "__r",
                         F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day"))).alias("__d"))
    # NULL account or region are values of their own, so the join is null-safe.
    cond = (F.col("__a").eqNullSafe(F.col("account")) & F.col("__r").eqNullSafe(F.col("awsregion"))
            & (F.col("__d") == F.col("d")))
    filled = dense.join(counts, cond, "left").select(
        F.col("__a").alias("account"), F.col("__r").alias("awsregion"), F.col("__d").alias("d"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))
    w = Window.partitionBy("account", "awsregion").orderBy("d").rowsBetween(-(window_days - 1), 0)
    out = filled.withColumn("avg_7d", F.avg("events").over(w))
    return out.select("account", "awsregion", F.date_format("d", "yyyy").alias("year"),
                      F.date_format("d", "MM").alias("month"), F.date_format("d", "dd").alias("day"),
                      "events", "avg_7d")


def _empty_region_activity(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "account string, awsregion string, year string, month string, day string, "
                                     "events bigint, avg_7d double")


def new_principals_daily(rows: DataFrame) -> DataFrame:
    """Identities on the first day they appear: identity type, calls and accounts that day."""
    daily = (rows.where(_principal().isNotNull())
             .groupBy(_principal().alias("principal"), *DAY_COLUMNS).agg(
                 F.min("useridentity.type").alias("identity_type"), F.count(F.lit(1)).alias("calls"),
                 F.count_distinct("recipientaccountid").alias("accounts")))
    first = daily.groupBy("principal").agg(
        F.min(F.struct(*DAY_COLUMNS, "identity_type", "calls", "accounts")).alias("__f"))
    return first.select("principal", *[F.col(f"__f.{c}").alias(c) for c in
                                       (*DAY_COLUMNS, "identity_type", "calls", "accounts")])


def distinct_actions_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (service, action) pairs per identity and day, with exact calls."""
    return (rows.where(_principal().isNotNull())
            .groupBy(_principal().alias("principal"), *DAY_COLUMNS).agg(
                F.count(F.lit(1)).alias("calls"), F.approx_count_distinct(_action(), rsd).alias("actions")))


def role_assumption_edges(rows: DataFrame) -> DataFrame:
    """Distinct (caller, role) edges of successful role assumptions."""
    ui = F.col("useridentity")
    issuer = ui["sessioncontext"]["sessionissuer"]["arn"]
    caller = F.when((ui["type"] == "AssumedRole") & issuer.isNotNull(), issuer).otherwise(ui["arn"])
    value = F.try_variant_get(F.try_parse_json(F.col("requestparameters")), "$.roleArn", "variant")
    edges = rows.where((F.col("eventname") == "AssumeRole") & F.col("errorcode").isNull()).select(
        caller.alias("src"), F.try_variant_get(value, "$", "string").alias("dst"),
        F.schema_of_variant(value).alias("__type"))
    # roleArn must be a JSON string, not a number or object that happens to cast to text.
    return (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("dst") != "")
                        & (F.col("__type") == "STRING"))
            .select("src", "dst").distinct())


def role_assumption_reach(rows: DataFrame, work_folder: str | None = None,
                          max_hops: int | None = None) -> DataFrame:
    """Every (source, role) reachable through assumption edges, with the fewest hops.

    Breadth-first expansion with joins: the pairs first reached at ``k``
    hops are joined with the edges to get candidates at ``k + 1``, minus
    pairs already reached. Each round is written as a table under
    ``work_folder`` (by default a fresh folder in the session's shared
    checkpoint folder) and read back, so lineage stays one round long and a
    lost executor only recomputes the current round. Stops when a round adds
    no pair.
    """
    spark = rows.sparkSession
    if work_folder is None:
        from logtide.session import new_work_folder
        work_folder = new_work_folder(spark, "role-reach")
    edge_path = f"{work_folder}/edges"
    role_assumption_edges(rows).write.parquet(edge_path)
    edges = spark.read.schema("src string, dst string").parquet(edge_path)
    reached_path = f"{work_folder}/reached"
    schema = "source string, role string, hops int"
    first = edges.select(F.col("src").alias("source"), F.col("dst").alias("role"))
    first.write.parquet(f"{reached_path}/hops=1")
    hops = 1
    while max_hops is None or hops < max_hops:
        frontier = spark.read.schema("source string, role string").parquet(f"{reached_path}/hops={hops}")
        reached = spark.read.schema(schema).parquet(reached_path).select("source", "role")
        step = (frontier.join(edges, frontier["role"] == edges["src"])
                .select(frontier["source"], edges["dst"].alias("role")).distinct())
        new = step.join(reached, ["source", "role"], "left_anti")
        new.write.parquet(f"{reached_path}/hops={hops + 1}")
        if spark.read.schema("source string, role string").parquet(f"{reached_path}/hops={hops + 1}").isEmpty():
            break
        hops += 1
    return spark.read.schema(schema).parquet(reached_path)
