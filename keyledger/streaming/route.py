"""Routing a topic stream into one folder per target topic with a single write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyledger.functions.keys import key_text
from keyledger.operators.records import with_status
from keyledger.operators.routing import route
from keyledger.streaming.counts import append_and_fold
from keyledger.streaming.feed import ChangeFeed

ROUTED_COLUMNS = ["target_topic", "source_partition", "source_offset", "key", "value"]


def routed_records(raw: DataFrame, rules: DataFrame, class_name: str, uid: int | None) -> DataFrame:
    """Decodable records with their target topic; key and value bytes unchanged. Unrouted rows drop out."""
    decoded = with_status(raw, class_name, uid).where(F.col("status") == "ok")
    return (route(decoded, rules).where(F.col("route").isNotNull())
            .select(F.col("route").alias("target_topic"), F.col("partition").alias("source_partition"),
                    F.col("offset").alias("source_offset"), "key", "value"))


def start_routed_sink(raw: DataFrame, rules: DataFrame, class_name: str, uid: int | None, table: str,
                      query_name: str, trigger: dict | None = None) -> StreamingQuery:
    """One streaming write for all routes into ``table``, partitioned by ``target_topic``.

    The file sink commits each batch once (``_spark_metadata``) and the checkpoint
    (``<table>/_checkpoint``) records progress, so a restart does not write a record twice.
    """
    writer = (routed_records(raw, rules, class_name, uid).writeStream.queryName(query_name)
              .format("parquet").outputMode("append").partitionBy("target_topic")
              .option("path", table).option("checkpointLocation", table + "/_checkpoint"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_routed_counts(raw: DataFrame, rules: DataFrame, class_name: str, uid: int | None, feed: ChangeFeed,
                        query_name: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep running counts per route and key in ``feed``; null keys are not counted.

    The totals live in the stream's state. Run it beside ``start_routed_sink``, which writes the records themselves:
    each has its own checkpoint, so neither waits for the other and a restart repeats nothing in either.
    """
    routed = routed_records(raw, rules, class_name, uid).where(F.col("key").isNotNull())
    counts = (routed.groupBy(F.col("target_topic").alias("route"), key_text("key").alias("key"))
              .agg(F.count(F.lit(1)).alias("count")))
    writer = (counts.writeStream.queryName(query_name).outputMode("update").option("checkpointLocation", feed.checkpoint)
              .foreachBatch(lambda batch, batch_id: append_and_fold(feed, batch, batch_id)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_routed_kafka(raw: DataFrame, rules: DataFrame, class_name: str, uid: int | None,
                       options: dict[str, str], checkpoint: str, query_name: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """One streaming write to Kafka for all routes: each row's ``topic`` column is its target topic.

    Key and value bytes are unchanged. Kafka writes are at least once: a replayed micro-batch can repeat
    records, which consumers must tolerate (or deduplicate by source partition and offset).
    """
    routed = routed_records(raw, rules, class_name, uid).select(
        F.col("target_topic").alias("topic"), "key", "value")
    writer = (routed.writeStream.queryName(query_name).format("kafka").options(**options)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
