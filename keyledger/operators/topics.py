"""Jobs that write a topic anew: with other payloads, with more partitions, or without some users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.functions.murmur import producer_partition
from keyledger.functions.protobuf import encode_message, has_half_character
from keyledger.operators.ordered import numbered
from keyledger.operators.records import with_status
from keyledger.operators.sizing import broadcast_if_small, parts
from keyledger.sources.topics import RAW_COLUMNS


def distinct_records(raw: DataFrame) -> DataFrame:
    """Every record once, however often it was delivered. Larger topics are sorted in more parts, not in larger ones."""
    place = ["topic", "partition", "offset"]
    return raw.repartition(parts(raw), *place).dropDuplicates(place)


def repartition_topic(raw: DataFrame, partitions: int) -> DataFrame:
    """The records of one topic as they stand in a copy with ``partitions`` partitions.

    Keys go where producers will send them; records without a key are spread. Offsets run from 0 without gaps, in order
    of the source's partition and offset, so records of one source partition keep their order. Numbering needs no
    window over a whole partition, so a hot key does not end up in one task.
    """
    spread = F.pmod(F.xxhash64("source_partition", "source_offset"), F.lit(partitions)).cast("int")
    placed = (distinct_records(raw)
              .select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp",
                      "key", "value", producer_partition("key", partitions).alias("partition"))
              .withColumn("partition", F.coalesce("partition", spread)))
    return numbered(placed, ["partition"], ["source_offset"], "offset", first_by="source_partition").select(
        "source_partition", "source_offset", "partition", F.col("offset").cast("bigint").alias("offset"), "timestamp", "key",
        "value")


def as_messages(raw: DataFrame, class_name: str, uid: int | None = None) -> DataFrame:
    """Every record once, with its payload as a Protobuf message in ``message``; ``problem`` names why a record has none.

    A deletion (a null or empty payload) is a null message without a problem. Problems are the payload's status, or
    ``half_character`` for text that UTF-8 cannot express.
    """
    df = with_status(distinct_records(raw), class_name, uid)
    unreadable = F.col("status").isin("malformed", "wrong_class")
    half = (F.col("status") == "ok") & has_half_character(F.col("value"), F.col("id"), F.col("name"))
    return (df.withColumn("problem", F.when(unreadable, F.col("status")).when(half, F.lit("half_character")))
            .withColumn("message", F.when(F.col("problem").isNull() & (F.col("status") == "ok"), encode_message("id", "name")))
            .select(*RAW_COLUMNS, "message", "problem"))


def without_users(raw: DataFrame, keys: DataFrame, class_name: str, uid: int | None = None) -> DataFrame:
    """``raw`` without the records of the users in ``keys`` (``key``): those whose key has a requested key's bytes, and
    those whose readable payload has it as its id. All other rows stay as they are, repeated deliveries too."""
    wanted = broadcast_if_small(keys.select(F.col("key").alias("erased")).where("erased is not null").distinct())
    kept = raw.join(wanted, F.col("key") == F.col("erased").cast("binary"), "left_anti")
    return with_status(kept, class_name, uid).join(wanted, F.col("id") == F.col("erased"), "left_anti").select(*RAW_COLUMNS)


def records_of_users(raw: DataFrame, keys: DataFrame, class_name: str, uid: int | None = None) -> DataFrame:
    """How many rows of ``raw`` belong to each user in ``keys``, by key or by payload id; 0 for users without any."""
    wanted = keys.select("key").where("key is not null").distinct()
    named = with_status(raw, class_name, uid).select(F.explode(F.array_distinct(F.array(
        F.col("key"), F.col("id").cast("binary")))).alias("bytes")).where("bytes is not null")
    found = named.groupBy("bytes").agg(F.count(F.lit(1)).alias("records"))
    return (wanted.join(found, F.col("key").cast("binary") == F.col("bytes"), "left")
            .select("key", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))
