"""Schemas of the tables the operators read and write."""

from pyspark.sql import types as T

_S = T.StringType()

RAW_LINES = T.StructType(
    [
        T.StructField("host", _S),
        T.StructField("source_file", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", _S),
    ]
)

PARSED_WEB = T.StructType(
    [T.StructField(n, _S) for n in ("ip", "timestamp", "method", "url", "status", "bytes")]
)

WEB_EVENTS = T.StructType(
    [
        T.StructField("ip", _S),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("method", _S),
        T.StructField("url", _S),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
    ]
)

AUTH_EVENTS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("source_ip", _S),
        T.StructField("action", _S),
        T.StructField("target_user", _S),
        T.StructField("message", _S),
    ]
)

WEB_COLUMNS = [f.name for f in WEB_EVENTS.fields]
AUTH_COLUMNS = [f.name for f in AUTH_EVENTS.fields]

# Stored tables carry a row id and the partition column.
STORED_WEB_COLUMNS = ["id", *WEB_COLUMNS, "event_date"]
STORED_AUTH_COLUMNS = ["id", *AUTH_COLUMNS, "event_date"]

DIRECTORY_FIELDS = ["username", "approved_ip", "employee_name", "department"]

DIRECTORY = T.StructType([T.StructField("entry_no", T.LongType())] + [T.StructField(n, _S) for n in DIRECTORY_FIELDS])

LOGIN_ATTEMPTS = T.StructType(
    [
        T.StructField("ip", _S),
        T.StructField("user", _S),
        T.StructField("success", T.BooleanType()),
        T.StructField("line", _S),
    ]
)

# Actions the auth parser assigns.
FAILED_LOGIN = "Failed Login"
SUCCESSFUL_LOGIN = "Successful Login"
SESSION_OPENED = "Session Opened"
SESSION_CLOSED = "Session Closed"

# Address stored for events that name none (session events).
LOCAL_ADDRESS = "127.0.0.1"
UNKNOWN_USER = "Unknown"
