"""Keys that carry an outsized share of a topic, in memory that does not grow with the number of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyledger.streaming.feed import BatchTable

# Keys that a sketch can tell apart. Counts are then off by at most 0.03% of all records.
TRACKED = 10_000
# A sketch of frequent items as Spark stores it, with the number of records it has seen.
SKETCHES = (T.StructType().add("records", T.LongType()).add(
    "frequent", T.StructType().add("sketch", T.BinaryType()).add("maxItemsTracked", T.IntegerType())
    .add("itemDataType", T.StringType()).add("itemDataTypeDDL", T.StringType())))


def sketch_keys(raw: DataFrame) -> DataFrame:
    """One row (none without a key): the number of records with a key, and a sketch of the most frequent keys. Each
    task sends its own sketch to the last step, never its keys."""
    return raw.where(F.col("key").isNotNull()).groupBy(F.lit("every")).agg(
        F.count(F.lit(1)).alias("records"), F.expr("approx_top_k_accumulate(hex(key), %d)" % TRACKED).alias("frequent"))


def start_key_sketches(raw: DataFrame, table: BatchTable, query_name: str, trigger: dict | None = None) -> StreamingQuery:
    """Store one sketch per micro-batch in ``table``. A replayed batch replaces its own sketch, so a restart counts
    nothing twice."""
    writer = (raw.writeStream.queryName(query_name).option("checkpointLocation", table.checkpoint)
              .foreachBatch(lambda batch, batch_id: table.write(sketch_keys(batch), batch_id)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def hot_keys(sketches: DataFrame, share: float) -> DataFrame:
    """Keys that hold at least ``share`` of the records behind ``sketches``, with their number of records."""
    # grouped by a constant, so that a task without sketches sends nothing
    merged = sketches.groupBy(F.lit("every")).agg(F.sum("records").alias("all"), F.expr("approx_top_k_combine(frequent, %d)" % TRACKED).alias("frequent"))
    most = int(1 / share) + 1  # there cannot be more
    found = merged.select("all", F.inline(F.expr("approx_top_k_estimate(frequent, %d)" % most)))
    return found.where(F.col("count") >= F.col("all") * share).select(
        F.unhex("item").alias("key"), F.col("count").cast("bigint").alias("records"))
