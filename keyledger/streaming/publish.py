"""Publishing rows continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from keyledger.sources.publish import end_offsets, published_rows
from keyledger.sources.topics import RAW_COLUMNS
from keyledger.streaming.feed import stored

_ENDS = StructType([StructField("partition", IntegerType()), StructField("end", LongType())])
# Stored with the end offsets: an empty topic has none, which must differ from not having looked.
_LOOKED = (-1, -1)


def fixed_end_offsets(spark: SparkSession, existing: DataFrame, topic: str, path: str) -> dict[int, int]:
    """End offsets of ``topic`` as of the stream's first start, kept at ``path`` for every restart.

    Positions of published rows derive from these and ``row_no`` alone, so a replayed micro-batch writes
    the very same records.
    """
    known = [tuple(r) for r in stored(spark, path, _ENDS).collect()]
    if not known:
        known = [*end_offsets(existing, topic).items(), _LOOKED]
        spark.createDataFrame(known, _ENDS).coalesce(1).write.mode("overwrite").parquet(path)
    return {int(partition): int(end) for partition, end in known if (partition, end) != _LOOKED}


def start_publisher(rows: DataFrame, ends: dict[int, int], topic_table: str, topic: str, partitions: int,
                    class_name: str, uid: int, checkpoint: str, query_name: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append each arriving row of a ``row_no, id, name`` stream to ``topic`` in the Parquet topic table.

    The file sink and its checkpoint make each row appear exactly once across stops and restarts.
    """
    records = published_rows(rows, topic, partitions, ends, class_name, uid).select(*RAW_COLUMNS)
    writer = (records.writeStream.queryName(query_name).format("parquet").outputMode("append")
              .partitionBy("topic").option("path", topic_table).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
