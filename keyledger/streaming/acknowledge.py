"""Acknowledgements: which published rows have arrived in their topic, and which never did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_acknowledgements(sent: DataFrame, topic: DataFrame, within: str, table: str, query_name: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Match the stream ``sent`` (``row_no, partition, offset, sent_at``) with the records that a topic's stream delivers.

    ``table`` gets one row per sent row, with the record's time as ``seen_at``. A row whose record does not turn up
    ``within`` an interval such as ``10 minutes`` is written with a null there: it is lost. That is known once both
    streams have moved on by twice that time, so the last rows before a pause wait for later ones. State holds only rows
    and records of that time span.
    """
    sent = sent.withWatermark("sent_at", within)
    seen = (topic.select(F.col("partition").alias("seen_partition"), F.col("offset").alias("seen_offset"),
                         F.col("timestamp").alias("seen_at")).withWatermark("seen_at", within))
    same = (F.expr("partition = seen_partition and offset = seen_offset")
            & F.col("seen_at").between(F.col("sent_at") - F.expr("interval " + within),
                                       F.col("sent_at") + F.expr("interval " + within)))
    writer = (sent.join(seen, same, "left_outer").select("row_no", "partition", "offset", "sent_at", "seen_at")
              .writeStream.queryName(query_name).format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", table + "/_checkpoint"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
