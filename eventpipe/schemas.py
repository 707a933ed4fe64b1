"""Table schemas of the event flow, one StructType per table."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Landed HTTP calls, one row per call.
REQUESTS = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("method", StringType(), False),
        StructField("content_type", StringType(), True),
        StructField("body", StringType(), True),
    ]
)

# Deliveries read from the topic (at least once; copies share message_id).
TOPIC_MESSAGES = StructType(
    [
        StructField("message_id", LongType(), False),
        StructField("publish_time", TimestampType(), False),
        StructField("value", BinaryType(), False),
    ]
)

# What a topic folder must hold at least: the payload bytes.
TOPIC = StructType([StructField("value", BinaryType(), True)])

# Archive of accepted request bodies; both columns are required.
RAW = StructType(
    [
        StructField("timestamp", TimestampType(), False),
        StructField("raw", StringType(), False),
    ]
)

MESSAGES = StructType(
    [
        StructField("message", StringType(), True),
        StructField("number_int", LongType(), True),
        StructField("number_float", DoubleType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

ERRORS = StructType(
    [
        StructField("err_message", StringType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

ENRICHED = StructType(MESSAGES.fields + [StructField("sum", DoubleType(), True)])

# Per-run or per-micro-batch counts of the parse job.
PARSE_METRICS = StructType(
    [
        StructField("records", LongType(), True),
        StructField("good", LongType(), True),
        StructField("errors", LongType(), True),
    ]
)

# Totals of each stored run per event day.
DAILY_TOTALS = StructType(
    [
        StructField("day", DateType(), True),
        StructField("messages", LongType(), True),
        StructField("int_total", DecimalType(38, 0), True),
        StructField("last_event", TimestampType(), True),
    ]
)

# Publish attempts as the sending clients logged them.
PUBLISHES = StructType(
    [
        StructField("publish_id", LongType(), False),
        StructField("message_id", LongType(), True),
        StructField("client", StringType(), True),
        StructField("sent_at", TimestampType(), False),
        StructField("confirmed", BooleanType(), True),
    ]
)

REQUEST_STATUS = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("status", IntegerType(), True),
        StructField("error", StringType(), True),
    ]
)

# Tables the flow writes, by name.
TABLES = {
    "raw": RAW,
    "messages": MESSAGES,
    "errors": ERRORS,
    "enriched": ENRICHED,
    "parse_metrics": PARSE_METRICS,
    "daily_totals": DAILY_TOTALS,
}

# Landed input tables, by name.
LANDED = {
    "requests": REQUESTS,
    "topic_messages": TOPIC_MESSAGES,
    "raw_archive": StructType([StructField("timestamp", TimestampType(), True), StructField("raw", StringType(), True)]),
    "messages": MESSAGES,
    "errors": ERRORS,
    "publishes": PUBLISHES,
}

__all__ = [
    "REQUESTS",
    "TOPIC_MESSAGES",
    "TOPIC",
    "RAW",
    "MESSAGES",
    "ERRORS",
    "ENRICHED",
    "PARSE_METRICS",
    "DAILY_TOTALS",
    "PUBLISHES",
    "REQUEST_STATUS",
    "TABLES",
    "LANDED",
]
