"""Publishing typed rows to a topic: encode, assign positions, append, read back and compare.

Positions follow the topic's rules without a per-partition sort. The partition is a hash of the key
(rows of one key share a partition; rows without a key spread by ``row_no``), and the offset is the
partition's end offset before publishing plus ``1 + row_no``. Offsets are therefore unique within a
partition, above every existing offset, and rise with ``row_no``, but they are not dense; Kafka offsets
are not dense either once compaction or transactions are involved. Every task computes its rows'
positions independently, so a hot key or a hot partition never funnels into one task, and the numbering
is deterministic: a replayed micro-batch gets the same positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.payload import decode_payload
from keyledger.operators.ordered import numbered
from keyledger.operators.records import encode_records, with_status
from keyledger.operators.sizing import broadcast_if_small
from keyledger.schemas import RAW
from keyledger.sources.topics import RAW_COLUMNS, write_kafka, write_topic_table


class PublishMismatchError(RuntimeError):
    """Records read back from the topic differ from the rows that were published."""


def end_offsets(existing: DataFrame, topic: str) -> dict[int, int]:
    """Highest offset per partition of ``topic``: one small row for each partition that the topic has."""
    rows = (existing.where(F.col("topic") == topic).groupBy("partition")
            .agg(F.max("offset").alias("end")).collect())
    return {int(r["partition"]): int(r["end"]) for r in rows}


def end_before(ends: dict[int, int]) -> Column:
    """The end offset a record's partition had before publishing (-1 for an empty partition)."""
    base = F.lit(-1).cast("bigint")
    if ends:
        table = F.create_map(*[x for p, e in sorted(ends.items()) for x in (F.lit(p), F.lit(e).cast("bigint"))])
        base = F.coalesce(table[F.col("partition")], base)
    return base


def assign_positions(encoded: DataFrame, topic: str, partitions: int, ends: dict[int, int],
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Encoded rows (``row_no, key, value``) as records of ``topic`` with partition and offset; columns
    named in ``keep`` are carried along."""
    partition = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(partitions))) \
        .otherwise(F.pmod(F.col("row_no"), F.lit(partitions))).cast("int")
    base = end_before(ends)
    return (encoded.withColumn("partition", partition)
            .select("row_no", F.lit(topic).alias("topic"), "partition",
                    (base + 1 + F.col("row_no")).alias("offset"),
                    F.current_timestamp().alias("timestamp"), "key", "value", *keep))


def published_rows(rows: DataFrame, topic: str, partitions: int, ends: dict[int, int],
                   class_name: str, uid: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """The records publishing ``rows`` produces, with ``row_no``; the same for every evaluation but the
    timestamp. Source columns named in ``keep`` are carried along."""
    return assign_positions(encode_records(rows, class_name, uid, keep), topic, partitions, ends, keep)


def check_published(spark: SparkSession, rows: DataFrame, expected: DataFrame, topic_table: str,
                    topic: str, partitions: int, class_name: str, uid: int, result_table: str,
                    ends: dict[int, int]) -> DataFrame:
    """Read the records back from ``topic_table``, compare them with ``expected`` (the records to publish,
    with the source ``id`` and ``name``), and fail on any
    difference: a missing or repeated record, other bytes, or a payload that does not decode to the row.

    Only records past the ``ends`` the positions were assigned from are read back. The lowest of them is a plain
    comparison that reaches the scan, so files and row groups of older records are skipped. The joined result is written to ``result_table`` once; the check and
    the returned frame both read it.
    """
    readback = (spark.read.schema(RAW).parquet(topic_table)
                .where((F.col("topic") == topic) & (F.col("offset") > end_before(ends)))
                .where(F.col("offset") > min([ends.get(p, -1) for p in range(partitions)]))
                .select("partition", "offset", F.col("timestamp").alias("read_timestamp"),
                        F.col("key").alias("read_key"), F.col("value").alias("read_value"),
                        F.lit(True).alias("found")))
    joined = expected.drop("timestamp").join(readback, ["partition", "offset"], "left")
    joined = decode_payload(joined, "read_value", class_name, uid, prefix="read_")
    mismatch = (F.col("found").isNull() | (F.col("row_no") < 0)
                | ~F.col("key").eqNullSafe(F.col("read_key")) | ~F.col("value").eqNullSafe(F.col("read_value"))
                | (F.col("read_status") != "ok")
                | ~F.col("id").eqNullSafe(F.col("read_id")) | ~F.col("name").eqNullSafe(F.col("read_name")))
    (joined.select("row_no", "topic", "partition", "offset", F.col("read_timestamp").alias("timestamp"),
                   F.col("read_key").alias("key"), F.col("read_value").alias("value"),
                   mismatch.alias("mismatch"))
     .write.parquet(result_table))
    result = spark.read.parquet(result_table)
    summary = result.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("mismatch"), 1)).alias("bad")).first()
    source_rows = rows.count()
    if summary["bad"] or summary["n"] != source_rows:
        raise PublishMismatchError("%d of %d published rows differ when read back (%d rows read)"
                                   % (summary["bad"], source_rows, summary["n"]))
    return result.drop("mismatch")


def publish(spark: SparkSession, rows: DataFrame, existing: DataFrame, topic_table: str, topic: str,
            partitions: int, class_name: str, uid: int, result_table: str) -> DataFrame:
    """Append ``rows`` (``row_no, id, name``) to ``topic`` after the records in ``existing``, keyed by id.

    Records go to the Parquet topic table ``topic_table`` (existing files are left alone), are read back and
    compared with ``rows``; returns one row per source row with its record's position, key and value.
    """
    ends = end_offsets(existing, topic)
    expected = published_rows(rows, topic, partitions, ends, class_name, uid, keep=("id", "name"))
    write_topic_table(expected.select(*RAW_COLUMNS), topic_table)
    return check_published(spark, rows, expected, topic_table, topic, partitions, class_name, uid, result_table,
                           ends)


def rows_held(rows: DataFrame, existing: DataFrame, class_name: str, uid: int) -> DataFrame:
    """How many records in ``existing`` hold each ``user`` (``id`` and ``name``) of ``rows``; no row for those without
    any. A record holds a row if its key, id and name are exactly the row's."""
    user = F.struct("id", "name")
    wanted = broadcast_if_small(rows.select(user.alias("user")).distinct())
    records = (with_status(existing, class_name, uid)
               .where((F.col("status") == "ok") & F.col("key").eqNullSafe(F.col("id").cast("binary")))
               .select(user.alias("user"), "topic", "partition", "offset").join(wanted, "user", "left_semi"))
    return records.distinct().groupBy("user").agg(F.count(F.lit(1)).alias("held"))


def unpublished_rows(rows: DataFrame, held: DataFrame) -> DataFrame:
    """The ``rows`` (``row_no, id, name``) that no record holds yet, given the result of ``rows_held``. Where several
    rows are equal, those with the lowest ``row_no`` count as held first."""
    rows = rows.select("row_no", "id", "name")
    known = rows.withColumn("user", F.struct("id", "name")).join(held, "user", "left")
    surplus = numbered(known.where("held is not null"), ["user"], ["row_no"], "number").where("number >= held")
    return known.where("held is null").select(*rows.columns).unionByName(surplus.select(*rows.columns))


def publish_kafka(rows: DataFrame, topic: str, class_name: str, uid: int, options: dict[str, str]) -> None:
    """Publish ``rows`` (``row_no, id, name``) to a Kafka topic, keyed by id; the broker assigns partitions
    (by key hash) and offsets. Read the records back with ``read_kafka`` to compare them with the rows."""
    encoded = encode_records(rows, class_name, uid).select(F.lit(topic).alias("topic"), "key", "value")
    write_kafka(encoded, options)
