"""Declared schemas of the lake tables.

Schemas are fixed: nothing is inferred from data, and every column is
nullable. All tables except the self-audit one carry the hour partition
columns ``year``, ``month``, ``day``, ``hour`` as zero-padded strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOUR_COLUMNS = ("year", "month", "day", "hour")
DAY_COLUMNS = ("year", "month", "day")

PARTITION_FIELDS = [T.StructField(c, T.StringType()) for c in HOUR_COLUMNS]

# CDN access log columns, in the order of the tab-separated fields of a line.
CDN_COLUMNS = [
    ("date", T.DateType()),
    ("time", T.StringType()),
    ("location", T.StringType()),
    ("bytes", T.LongType()),
    ("requestip", T.StringType()),
    ("method", T.StringType()),
    ("host", T.StringType()),
    ("uri", T.StringType()),
    ("status", T.IntegerType()),
    ("referrer", T.StringType()),
    ("useragent", T.StringType()),
    ("querystring", T.StringType()),
    ("cookie", T.StringType()),
    ("resulttype", T.StringType()),
    ("requestid", T.StringType()),
    ("hostheader", T.StringType()),
    ("requestprotocol", T.StringType()),
    ("requestbytes", T.LongType()),
    ("timetaken", T.FloatType()),
    ("xforwardedfor", T.StringType()),
    ("sslprotocol", T.StringType()),
    ("sslcipher", T.StringType()),
    ("responseresulttype", T.StringType()),
    ("httpversion", T.StringType()),
    ("filestatus", T.StringType()),
    ("encryptedfields", T.IntegerType()),
]
CDN_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CDN_COLUMNS])
CDN_SEARCH_SCHEMA = T.StructType(CDN_SCHEMA.fields + PARTITION_FIELDS)

# Object-storage server access log columns, in the order of the line grammar's groups.
ACCESS_COLUMNS = [
    ("bucketowner", T.StringType()),
    ("bucket", T.StringType()),
    ("requestdatetime", T.StringType()),
    ("remoteip", T.StringType()),
    ("requester", T.StringType()),
    ("requestid", T.StringType()),
    ("operation", T.StringType()),
    ("key", T.StringType()),
    ("requesturi_operation", T.StringType()),
    ("requesturi_key", T.StringType()),
    ("requesturi_httpprotoversion", T.StringType()),
    ("httpstatus", T.StringType()),
    ("errorcode", T.StringType()),
    ("bytessent", T.LongType()),
    ("objectsize", T.LongType()),
    ("totaltime", T.StringType()),
    ("turnaroundtime", T.StringType()),
    ("referrer", T.StringType()),
    ("useragent", T.StringType()),
    ("versionid", T.StringType()),
    ("hostid", T.StringType()),
    ("sigv", T.StringType()),
    ("ciphersuite", T.StringType()),
    ("authtype", T.StringType()),
    ("endpoint", T.StringType()),
    ("tlsversion", T.StringType()),
]
ACCESS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ACCESS_COLUMNS])
ACCESS_SEARCH_SCHEMA = T.StructType(ACCESS_SCHEMA.fields + PARTITION_FIELDS)

# Audit event schema with lower-case column names, as stored in the lake.
_SESSION_ISSUER = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("principalid", T.StringType()),
    T.StructField("arn", T.StringType()),
    T.StructField("accountid", T.StringType()),
    T.StructField("username", T.StringType()),
])
_SESSION_CONTEXT = T.StructType([
    T.StructField("attributes", T.StructType([
        T.StructField("mfaauthenticated", T.StringType()),
        T.StructField("creationdate", T.StringType()),
    ])),
    T.StructField("sessionissuer", _SESSION_ISSUER),
])
USER_IDENTITY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("principalid", T.StringType()),
    T.StructField("arn", T.StringType()),
    T.StructField("accountid", T.StringType()),
    T.StructField("invokedby", T.StringType()),
    T.StructField("accesskeyid", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("sessioncontext", _SESSION_CONTEXT),
])
RESOURCE = T.StructType([
    T.StructField("arn", T.StringType()),
    T.StructField("accountid", T.StringType()),
    T.StructField("type", T.StringType()),
])
AUDIT_COLUMNS = [
    ("eventversion", T.StringType()),
    ("useridentity", USER_IDENTITY),
    ("eventtime", T.StringType()),
    ("eventsource", T.StringType()),
    ("eventname", T.StringType()),
    ("awsregion", T.StringType()),
    ("sourceipaddress", T.StringType()),
    ("useragent", T.StringType()),
    ("errorcode", T.StringType()),
    ("errormessage", T.StringType()),
    ("requestparameters", T.StringType()),
    ("responseelements", T.StringType()),
    ("additionaleventdata", T.StringType()),
    ("requestid", T.StringType()),
    ("eventid", T.StringType()),
    ("resources", T.ArrayType(RESOURCE)),
    ("eventtype", T.StringType()),
    ("apiversion", T.StringType()),
    ("readonly", T.StringType()),
    ("recipientaccountid", T.StringType()),
    ("serviceeventdetails", T.StringType()),
    ("sharedeventid", T.StringType()),
    ("vpcendpointid", T.StringType()),
]
AUDIT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in AUDIT_COLUMNS])
AUDIT_SEARCH_SCHEMA = T.StructType(AUDIT_SCHEMA.fields + PARTITION_FIELDS)

# The same event with the key spellings used on the wire (JSON keys are case-sensitive).
_WIRE_SESSION_ISSUER = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("principalId", T.StringType()),
    T.StructField("arn", T.StringType()),
    T.StructField("accountId", T.StringType()),
    T.StructField("userName", T.StringType()),
])
_WIRE_SESSION_CONTEXT = T.StructType([
    T.StructField("attributes", T.StructType([
        T.StructField("mfaAuthenticated", T.StringType()),
        T.StructField("creationDate", T.StringType()),
    ])),
    T.StructField("sessionIssuer", _WIRE_SESSION_ISSUER),
])
_WIRE_USER_IDENTITY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("principalId", T.StringType()),
    T.StructField("arn", T.StringType()),
    T.StructField("accountId", T.StringType()),
    T.StructField("invokedBy", T.StringType()),
    T.StructField("accessKeyId", T.StringType()),
    T.StructField("userName", T.StringType()),
    T.StructField("sessionContext", _WIRE_SESSION_CONTEXT),
])
_WIRE_RESOURCE = T.StructType([
    T.StructField("ARN", T.StringType()),
    T.StructField("accountId", T.StringType()),
    T.StructField("type", T.StringType()),
])
WIRE_AUDIT_EVENT = T.StructType([
    T.StructField("eventVersion", T.StringType()),
    T.StructField("userIdentity", _WIRE_USER_IDENTITY),
    T.StructField("eventTime", T.StringType()),
    T.StructField("eventSource", T.StringType()),
    T.StructField("eventName", T.StringType()),
    T.StructField("awsRegion", T.StringType()),
    T.StructField("sourceIPAddress", T.StringType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("errorCode", T.StringType()),
    T.StructField("errorMessage", T.StringType()),
    T.StructField("requestParameters", T.StringType()),
    T.StructField("responseElements", T.StringType()),
    T.StructField("additionalEventData", T.StringType()),
    T.StructField("requestID", T.StringType()),
    T.StructField("eventID", T.StringType()),
    T.StructField("resources", T.ArrayType(_WIRE_RESOURCE)),
    T.StructField("eventType", T.StringType()),
    T.StructField("apiVersion", T.StringType()),
    T.StructField("readOnly", T.StringType()),
    T.StructField("recipientAccountId", T.StringType()),
    T.StructField("serviceEventDetails", T.StringType()),
    T.StructField("sharedEventID", T.StringType()),
    T.StructField("vpcEndpointId", T.StringType()),
])
# Rollup tables (the aggregated tier), partition columns last.
CDN_ROLLUP_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("count", T.LongType()),
    T.StructField("total_bytes", T.LongType()),
    T.StructField("min_time", T.DoubleType()),
    T.StructField("max_time", T.DoubleType()),
    T.StructField("avg_time", T.DoubleType()),
    T.StructField("stddev_time", T.DoubleType()),
] + PARTITION_FIELDS)
ACCESS_ROLLUP_SCHEMA = T.StructType([
    T.StructField("bucket_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("count", T.LongType()),
] + PARTITION_FIELDS)
AUDIT_ROLLUP_SCHEMA = T.StructType([
    T.StructField("eventsource", T.StringType()),
    T.StructField("awsregion", T.StringType()),
    T.StructField("count", T.LongType()),
] + PARTITION_FIELDS)

# Input tables as delivered: lines of log files, audit documents, notifications, listings.
LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
AUDIT_FILES_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("body", T.StringType()),
])
NOTIFICATIONS_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
LAKE_OBJECTS_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("storage_class", T.StringType()),
])

# Notification message body: only the fields the router needs are declared.
NOTIFICATION_BODY = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventTime", T.StringType()),
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("object", T.StructType([
                T.StructField("key", T.StringType()),
                T.StructField("size", T.LongType()),
                T.StructField("sequencer", T.StringType()),
            ])),
        ])),
    ]))),
])

MOVE_PLAN_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("copy_source", T.StringType()),
    T.StructField("target_key", T.StringType()),
])


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
