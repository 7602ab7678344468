"""Schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# A topic record as a consumer receives it.
RAW = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# A decoded record: key as text, payload fields as columns.
RECORDS = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
])

# One audit entry per record.
AUDIT = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("key", T.StringType(), True),
])

# Current count per key.
COUNTS = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("count", T.LongType(), False),
])

# Change feed of counts: a key's running total as of the end of a micro-batch.
UPDATES = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("count", T.LongType(), False),
    T.StructField("batch_id", T.LongType(), False),
])

# Change feed of counts per route and key.
ROUTE_UPDATES = T.StructType([T.StructField("route", T.StringType(), False), *UPDATES.fields])

# Records as routed: bytes unchanged, with the topic that receives them.
ROUTED = T.StructType([
    T.StructField("target_topic", T.StringType(), False),
    T.StructField("source_partition", T.IntegerType(), False),
    T.StructField("source_offset", T.LongType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Typed rows waiting to be published.
PUBLISH_ROWS = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("id", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
])

# Ordered routing rules; a null match_name matches every record.
ROUTE_RULES = T.StructType([
    T.StructField("rule_no", T.IntegerType(), False),
    T.StructField("match_name", T.StringType(), True),
    T.StructField("target_topic", T.StringType(), False),
])

# Positions a consuming application has committed: the first offset not yet processed.
COMMITTED_OFFSETS = T.StructType([
    T.StructField("app_id", T.StringType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("next_offset", T.LongType(), False),
])

LOOKUP_KEYS = T.StructType([
    T.StructField("probe_no", T.LongType(), False),
    T.StructField("key", T.StringType(), True),
])

# Positions that a publisher has given its rows, and when.
SENT = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("sent_at", T.TimestampType(), False),
])

# The same with the time of the record that arrived in the topic; null for a lost row.
ACKNOWLEDGED = T.StructType([*SENT.fields, T.StructField("seen_at", T.TimestampType(), True)])
