"""The application's jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables (``topic_log``, ``publish_rows``,
``route_rules``, ``lookup_keys``, ``count_changes``, ``committed_offsets``, one Parquet file each) and
returns a DataFrame. Jobs that keep state (streams, appended tables, checkpoints) write under a fresh folder
in the cluster's shared checkpoint folder (``spark.checkpoint.dir``) and return a read of what they wrote. Those
with a ``home`` argument keep their state in that folder instead, and a later run with the same ``home`` continues
where the last one ended.

The deployment these jobs serve: records of topic ``user`` carry payloads of class
``net.sample.accounts.User`` with serial version uid ``5A17C3E29B04D1F6``; the topic has 12 partitions;
``acct-counter`` and ``acct-audit`` are the consuming applications whose positions are committed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyledger import schemas
from keyledger.functions import protobuf
from keyledger.functions.casefold import equals_ignore_case
from keyledger.operators import counts, offsets, records, routing, sizing, summaries
from keyledger.operators import topics as topic_writes
from keyledger.session import new_work_dir, prepare_partitioned_writes, prepare_streaming
from keyledger.sources import publish as publishing
from keyledger.sources.topics import RAW_COLUMNS, read_topic_table, stream_table, write_topic_table
from keyledger.streaming import audit as audit_streams
from keyledger.streaming import counts as count_streams
from keyledger.streaming import publish as publish_streams
from keyledger.streaming import route as route_streams
from keyledger.streaming.acknowledge import start_acknowledgements
from keyledger.streaming.feed import BatchTable, ChangeFeed, replace_partitions, stored
from keyledger.streaming.hot_keys import SKETCHES, start_key_sketches
from keyledger.streaming.hot_keys import hot_keys as find_hot_keys

USER_TOPIC = "user"
EU_TOPIC = "user-eu"
USER_PARTITIONS = 12
MORE_PARTITIONS = 48
USER_CLASS = "net.sample.accounts.User"
USER_UID = 0x5A17C3E29B04D1F6
COUNTER_APP = "acct-counter"
AUDIT_APP = "acct-audit"
# Name of the counting application's table of counts, below its application id.
COUNT_STORE = "user-count-state-store"
# Literal that ``filter_ignore_case`` selects names by.
NAME_LITERAL = "kessa"
# Batch that ``counts_as_of_batch`` and ``count_changes_since`` read the feed at.
AS_OF_BATCH = 23
# First and last day that the reports from daily summaries cover.
PERIOD = ("2026-03-08", "2026-03-14")
# Share of a topic's records from which a key counts as hot.
HOT_SHARE = 0.0045
# Files per micro-batch when a stream works through an archive: a backfill becomes a series of bounded
# batches (``availableNow`` honours the limit) instead of one batch over the whole archive.
FILES_PER_BATCH = 1000


def table(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """One input table, read with its declared schema (never inferred)."""
    return spark.read.schema(schema).parquet("%s/%s.parquet" % (folder.rstrip("/"), name))


def topic_log(spark: SparkSession, folder: str, topics=USER_TOPIC, stream: bool = False) -> DataFrame:
    return read_topic_table(spark, "%s/topic_log.parquet" % folder.rstrip("/"), topics, stream=stream,
                            max_files_per_trigger=FILES_PER_BATCH if stream else None)


def user_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of topic user with their payload decoded and checked."""
    return records.decode_records(topic_log(spark, folder), USER_CLASS, USER_UID)


def ok_user_records(spark: SparkSession, folder: str) -> DataFrame:
    return user_records(spark, folder).where(F.col("status") == "ok")


def rules(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "route_rules", schemas.ROUTE_RULES)


def count_changes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "count_changes", schemas.UPDATES)


# ------------------------------------------------------------------------------------------- counts

def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of all records per key of topic user; the payload is not read."""
    return counts.count_by_key(records.audit_records(topic_log(spark, folder)))


def count_valid_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count per key of topic user, counting only records whose payload decodes."""
    return counts.count_by_key(ok_user_records(spark, folder))


def group_by_selector(spark: SparkSession, folder: str) -> DataFrame:
    """Count of decodable records grouped by the payload id."""
    return counts.group_by_selector(ok_user_records(spark, folder), F.col("id"))


def lookup_count(spark: SparkSession, folder: str) -> DataFrame:
    """The current count of each requested key, computed from the topic."""
    probes = table(spark, folder, "lookup_keys", schemas.LOOKUP_KEYS)
    return counts.lookup_counts(probes, records.audit_records(topic_log(spark, folder)))


def key_text_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of topic user whose text stands for several byte keys, which the counts merge."""
    return counts.key_text_collisions(topic_log(spark, folder))


def key_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of topic user that differ only in case or surrounding spaces."""
    return counts.key_twins(records.audit_records(topic_log(spark, folder)))


def scan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of the change feed with its current count, also as a ``key:count`` line."""
    return counts.scan_counts(count_changes(spark, folder))


def compact_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compacts the change feed into a table with one row per key, from which current counts are then read."""
    feed = ChangeFeed(spark, new_work_dir(spark, "compact_count_changes"))
    history = count_changes(spark, folder)
    last = history.agg(F.max("batch_id")).first()[0]
    if last is not None:
        feed.write_totals(counts.latest_counts(history), last)
    return feed.recent()


def counts_as_of_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The count table as it stood after batch 23."""
    return counts.counts_as_of(count_changes(spark, folder), AS_OF_BATCH)


def count_changes_since(spark: SparkSession, folder: str) -> DataFrame:
    """Keys changed after batch 23, with the old and the new total."""
    return counts.changes_since(count_changes(spark, folder), AS_OF_BATCH)


def lookup_materialized_count(spark: SparkSession, folder: str) -> DataFrame:
    """The current count of each requested key, read from the change feed."""
    probes = table(spark, folder, "lookup_keys", schemas.LOOKUP_KEYS)
    return counts.lookup_latest(probes, count_changes(spark, folder))


def count_store(spark: SparkSession, home: str) -> ChangeFeed:
    """The counting application's table of counts below ``home``."""
    return ChangeFeed.named(spark, home, COUNTER_APP, COUNT_STORE)


def query_counts(spark: SparkSession, folder: str, home: str) -> DataFrame:
    """The current count of each requested key, from the table that another run keeps in ``home``."""
    return counts.lookup_latest(table(spark, folder, "lookup_keys", schemas.LOOKUP_KEYS), count_store(spark, home).recent())


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that carry at least 0.45% of topic user's records, watched as a stream in bounded memory."""
    sketches = BatchTable(spark, new_work_dir(spark, "hot_keys"), SKETCHES)
    count_streams.run_to_end(start_key_sketches(topic_log(spark, folder, stream=True), sketches, "user_hot_keys"))
    return find_hot_keys(sketches.read(), HOT_SHARE)


def count_changes_in_state(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of counts as the counting stream's own state tells it, without reading the table of counts."""
    prepare_streaming(spark)
    feed = count_store(spark, new_work_dir(spark, "count_changes_in_state"))
    count_streams.run_to_end(count_streams.start_counts(topic_log(spark, folder, stream=True), feed, "user_state_changes"))
    return count_streams.state_changes(spark, feed.checkpoint, 0)


def materialize_counts(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Streams topic user into a named, checkpointed change feed and reads the final counts from it."""
    prepare_streaming(spark)
    feed = count_store(spark, home or new_work_dir(spark, "materialize_counts"))
    query = count_streams.start_counts(topic_log(spark, folder, stream=True), feed, "user_counts")
    count_streams.run_to_end(query)
    return feed.current().select("key", "count")


def user_count_app(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """The whole application: audit every record, check every payload, keep running counts per key.

    Raises ``BadRecordError`` naming the first bad record it meets; no count that includes it is written.
    """
    return _count_checked(spark, topic_log(spark, folder, stream=True), home or new_work_dir(spark, "user_count_app"))


def _count_checked(spark: SparkSession, log: DataFrame, home: str) -> DataFrame:
    """Audits, checks and counts the stream ``log`` with all state in ``home``."""
    prepare_streaming(spark)
    feed = count_store(spark, home)
    audit = audit_streams.start_audit_trail(log, home + "/audit", "user_audit")
    count_query = count_streams.start_checked_counts(log, USER_TOPIC, feed, USER_CLASS, USER_UID, "user_checked_counts")
    try:
        count_streams.run_to_end(count_query)
    except Exception as exc:
        audit.stop()  # its checkpoint lets the next run continue the trail
        raise _bad_record_cause(exc) from exc
    count_streams.run_to_end(audit)
    return feed.current().select("key", "count")


def _bad_record_cause(exc: Exception) -> Exception:
    """The ``BadRecordError`` a failed stream carries in its message, rebuilt for the caller."""
    found = re.search(r"unreadable payload at topic (.*?), partition (-?\d+), offset (-?\d+): (\w+)", str(exc))
    if found is None:
        return exc
    return records.BadRecordError(found.group(1), int(found.group(2)), int(found.group(3)), found.group(4))


def _with_next_batch(spark: SparkSession, folder: str, home: str) -> tuple[ChangeFeed, int]:
    """The table of counts in ``home`` after one more batch, and its number: the new totals of keys with records past
    the positions reached before, and then the advanced positions.

    A new table begins with the totals in ``count_changes``, compacted to one row per key, and the positions in
    ``committed_offsets``."""
    feed = count_store(spark, home)
    if feed.is_streamed():
        raise ValueError("the table at %s is written by a stream" % feed.root)
    last = feed.last_committed()
    if last is None:
        history = count_changes(spark, folder)
        last = history.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        feed.write_totals(counts.latest_counts(history), last)
        committed = table(spark, folder, "committed_offsets", schemas.COMMITTED_OFFSETS)
    else:
        committed = feed.positions()
    log = topic_log(spark, folder)
    new = counts.count_by_key(records.audit_records(offsets.unprocessed(log, committed, COUNTER_APP, [USER_TOPIC])))
    feed.write(counts.add_to_latest(feed.recent(as_of=last), new), last + 1)
    feed.commit(offsets.next_commit_offsets(log, committed, COUNTER_APP, [USER_TOPIC]), last + 1)
    return feed, last + 1


def resume_counts(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Continues the counts from the change feed with the records past the committed positions; returns all totals."""
    return compact_then_append(spark, folder, home or new_work_dir(spark, "resume_counts")).select("key", "count")


def append_count_batch(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Appends the next change-feed batch: new totals of keys with records past the committed positions."""
    feed, batch_id = _with_next_batch(spark, folder, home or new_work_dir(spark, "append_count_batch"))
    return feed.read(batch_id)


def compact_then_append(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Compacts the change feed, appends the next batch to it, and reads each key's latest count and its batch."""
    feed, _ = _with_next_batch(spark, folder, home or new_work_dir(spark, "compact_then_append"))
    return feed.current()


def resume_counts_stream(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Continues the counts like ``resume_counts``, but as a stream whose state begins with the earlier totals; every
    micro-batch advances the positions."""
    prepare_streaming(spark)
    feed = count_store(spark, home or new_work_dir(spark, "resume_counts_stream"))
    count_streams.run_to_end(count_streams.start_resumed_counts(
        topic_log(spark, folder, stream=True), feed, counts.latest_counts(count_changes(spark, folder)),
        table(spark, folder, "committed_offsets", schemas.COMMITTED_OFFSETS), COUNTER_APP, [USER_TOPIC],
        "user_resumed_counts"))
    return feed.current().select("key", "count")


# ------------------------------------------------------------------------------------------- positions

def read_from_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Records of topics user and user-eu from where the counting application last committed."""
    committed = table(spark, folder, "committed_offsets", schemas.COMMITTED_OFFSETS)
    topics = [USER_TOPIC, EU_TOPIC]
    return offsets.unprocessed(topic_log(spark, folder, topics), committed, COUNTER_APP, topics).select(*RAW_COLUMNS)


def next_commit_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Positions the counting application commits once it has processed the whole log."""
    committed = table(spark, folder, "committed_offsets", schemas.COMMITTED_OFFSETS)
    topics = [USER_TOPIC, EU_TOPIC]
    return offsets.next_commit_offsets(topic_log(spark, folder, topics), committed, COUNTER_APP, topics)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each application is behind, per topic partition, and the time of its oldest waiting record."""
    return offsets.consumer_lag(table(spark, folder, "topic_log", schemas.RAW),
                                table(spark, folder, "committed_offsets", schemas.COMMITTED_OFFSETS))


def missing_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in the archived topics: ranges of offsets without any record."""
    return offsets.missing_offsets(table(spark, folder, "topic_log", schemas.RAW))


def resume_audit(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Continues the audit trail from the audit application's committed positions.

    Appends the entries as the trail's next batch, then stores the advanced positions, and returns the entries.
    """
    trail = BatchTable(spark, home or new_work_dir(spark, "resume_audit"), schemas.AUDIT)
    last = trail.last_committed()
    committed = table(spark, folder, "committed_offsets", schemas.COMMITTED_OFFSETS) if last is None else trail.positions()
    batch_id = 0 if last is None else last + 1
    log = topic_log(spark, folder)
    trail.write(records.audit_records(offsets.unprocessed(log, committed, AUDIT_APP, [USER_TOPIC])), batch_id)
    trail.commit(offsets.next_commit_offsets(log, committed, AUDIT_APP, [USER_TOPIC]), batch_id)
    return trail.read(batch_id)


# ------------------------------------------------------------------------------------------- topics

def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Topic user read as a checkpointed stream from its earliest record, written to a table and read back."""
    prepare_streaming(spark)
    work = new_work_dir(spark, "topic_source")
    query = (topic_log(spark, folder, stream=True).writeStream.queryName("user_source")
             .format("parquet").option("path", work + "/records")
             .option("checkpointLocation", work + "/records/_checkpoint")
             .trigger(availableNow=True).start())
    count_streams.run_to_end(query)
    return spark.read.schema(schemas.RAW).parquet(work + "/records").select(*RAW_COLUMNS)


def publish_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the typed rows to topic user after its existing records, then reads them back."""
    work = new_work_dir(spark, "publish_user_rows")
    rows = table(spark, folder, "publish_rows", schemas.PUBLISH_ROWS)
    return publishing.publish(spark, rows, topic_log(spark, folder), work + "/topic", USER_TOPIC,
                              USER_PARTITIONS, USER_CLASS, USER_UID, work + "/published")


def publish_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the typed rows as a stream, then reads the records back; fails if any row is missing or differs."""
    prepare_streaming(spark)
    work = new_work_dir(spark, "publish_stream")
    ends = publish_streams.fixed_end_offsets(spark, topic_log(spark, folder), USER_TOPIC, work + "/end_offsets")
    source = stream_table(spark, "%s/publish_rows.parquet" % folder.rstrip("/"), schemas.PUBLISH_ROWS, FILES_PER_BATCH)
    query = publish_streams.start_publisher(source, ends, work + "/topic", USER_TOPIC, USER_PARTITIONS,
                                            USER_CLASS, USER_UID, work + "/_checkpoint", "user_publisher")
    count_streams.run_to_end(query)
    rows = table(spark, folder, "publish_rows", schemas.PUBLISH_ROWS)
    expected = publishing.published_rows(rows, USER_TOPIC, USER_PARTITIONS, ends, USER_CLASS, USER_UID, keep=("id", "name"))
    return publishing.check_published(spark, rows, expected, work + "/topic", USER_TOPIC, USER_PARTITIONS, USER_CLASS,
                                      USER_UID, work + "/published", ends)


def resume_publish(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Publishes only the typed rows that topic user does not hold yet, and reads them back; with the same ``home``, a
    second run finds nothing left to publish."""
    topic = (home or new_work_dir(spark, "resume_publish")) + "/topic"
    work = new_work_dir(spark, "resume_publish")
    existing = topic_log(spark, folder).unionByName(stored(spark, topic, schemas.RAW))
    rows = table(spark, folder, "publish_rows", schemas.PUBLISH_ROWS)
    publishing.rows_held(rows, existing, USER_CLASS, USER_UID).write.parquet(work + "/held")
    publishing.unpublished_rows(rows, spark.read.parquet(work + "/held")).write.parquet(work + "/missing")
    missing = spark.read.schema(schemas.PUBLISH_ROWS).parquet(work + "/missing")
    return publishing.publish(spark, missing, existing, topic, USER_TOPIC, USER_PARTITIONS, USER_CLASS, USER_UID,
                              work + "/published")


def publish_acknowledgements(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the typed rows to a new topic and matches every row with its record as a stream of acknowledgements."""
    prepare_streaming(spark)
    work = new_work_dir(spark, "publish_acknowledgements")
    rows = table(spark, folder, "publish_rows", schemas.PUBLISH_ROWS)
    sent = publishing.published_rows(rows, USER_TOPIC, USER_PARTITIONS, {}, USER_CLASS, USER_UID)
    sent.select("row_no", "partition", "offset", F.col("timestamp").alias("sent_at")).write.parquet(work + "/sent")
    write_topic_table(sent, work + "/topic")
    count_streams.run_to_end(start_acknowledgements(
        spark.readStream.schema(schemas.SENT).parquet(work + "/sent"),
        read_topic_table(spark, work + "/topic", USER_TOPIC, stream=True), "10 minutes", work + "/acknowledged", "user_acks"))
    return spark.read.schema(schemas.ACKNOWLEDGED).parquet(work + "/acknowledged")


def repartition_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Copies topic user to a new topic with four times as many partitions, keeping the order of each key's records."""
    path = new_work_dir(spark, "repartition_topic")
    topic_writes.repartition_topic(topic_log(spark, folder), MORE_PARTITIONS).write.parquet(path)
    return spark.read.parquet(path)


def migrate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Moves topic user from Java-serialized payloads to Protobuf messages.

    Records that cannot be moved are set aside with their bytes and the reason. Both tables are read back: they must add
    up to the source, and every message must be what its old payload gives.
    """
    prepare_partitioned_writes(spark)
    work = new_work_dir(spark, "migrate_payloads")
    source = topic_log(spark, folder)
    both = topic_writes.as_messages(source, USER_CLASS, USER_UID)
    both.withColumn("moved", F.col("problem").isNull()).write.partitionBy("moved").parquet(work + "/both")
    written = spark.read.parquet(work + "/both")
    moved = written.where("moved = 'true'")
    (moved.select("topic", "partition", "offset", "timestamp", "key", F.col("message").alias("value"))
     .write.parquet(work + "/topic"))
    topic = spark.read.schema(schemas.RAW).parquet(work + "/topic")
    written.where("moved = 'false'").select(*RAW_COLUMNS, F.col("problem").alias("reason")).write.parquet(work + "/set_aside")
    old = records.with_status(moved, USER_CLASS, USER_UID).select("partition", "offset", "status", "id", "name")
    place, parts = ["partition", "offset"], sizing.parts(topic)
    differ = topic.repartition(parts, *place).join(old.repartition(parts, *place), place, "full").where(
        F.col("status").isNull() | ~protobuf.reads_as("value", F.when(F.col("status") == "ok", F.struct("id", "name"))))
    total = topic_writes.distinct_records(source.select("topic", "partition", "offset")).count()
    if differ.limit(1).count() or topic.count() + spark.read.parquet(work + "/set_aside").count() != total:
        raise RuntimeError("the migrated topic at %s differs from its source" % work)
    return topic.select("partition", "offset", "timestamp", "key", "value")


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrites the archived topics and the change feed of counts without the users in ``lookup_keys``, and writes a
    receipt with the number of records of each."""
    work = new_work_dir(spark, "erase_users")
    log = table(spark, folder, "topic_log", schemas.RAW)
    keys = table(spark, folder, "lookup_keys", schemas.LOOKUP_KEYS)
    write_topic_table(topic_writes.without_users(log, keys, USER_CLASS, USER_UID), work + "/topics")
    count_changes(spark, folder).join(keys.select("key").distinct(), "key", "left_anti").write.parquet(work + "/count_changes")
    topic_writes.records_of_users(log, keys, USER_CLASS, USER_UID).write.parquet(work + "/receipt")
    return spark.read.schema(schemas.RAW).parquet(work + "/topics").select(*RAW_COLUMNS)


def publish_and_count(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the typed rows to a new topic, then audits, checks, counts and routes every record of it.

    Returns the counts. Routing and counting are separate streams, so each can be restarted without the other.
    """
    prepare_partitioned_writes(spark)
    work = new_work_dir(spark, "publish_and_count")
    rows = table(spark, folder, "publish_rows", schemas.PUBLISH_ROWS)
    publishing.publish(spark, rows, spark.createDataFrame([], schemas.RAW), work + "/topic", USER_TOPIC,
                       USER_PARTITIONS, USER_CLASS, USER_UID, work + "/published")
    log = read_topic_table(spark, work + "/topic", USER_TOPIC, stream=True, max_files_per_trigger=FILES_PER_BATCH)
    totals = _count_checked(spark, log, work)
    count_streams.run_to_end(route_streams.start_routed_sink(log, rules(spark, folder), USER_CLASS, USER_UID,
                                                             work + "/routed", "user_router"))
    return totals


def route_user_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Routes topic user by the ordered name rules, one streaming write for all target topics."""
    prepare_streaming(spark)
    work = new_work_dir(spark, "route_user_topics")
    prepare_partitioned_writes(spark)
    query = route_streams.start_routed_sink(topic_log(spark, folder, stream=True), rules(spark, folder), USER_CLASS, USER_UID,
                                            work + "/routed", "user_router")
    count_streams.run_to_end(query)
    # a declared schema: topic names such as 0042 stay text, and an empty table can be read
    return spark.read.schema(schemas.ROUTED).parquet(work + "/routed").select(*route_streams.ROUTED_COLUMNS)


def audit_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The audit trail of topic user as its own checkpointed stream, read back from its table."""
    prepare_streaming(spark)
    work = new_work_dir(spark, "audit_stream")
    query = audit_streams.start_audit_trail(topic_log(spark, folder, stream=True), work + "/audit", "user_audit")
    count_streams.run_to_end(query)
    return spark.read.schema(schemas.AUDIT).parquet(work + "/audit")


# ------------------------------------------------------------------------------------------- records

def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of topic user with typed columns and a payload status."""
    return user_records(spark, folder)


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows to record keys and payloads."""
    return records.encode_records(table(spark, folder, "publish_rows", schemas.PUBLISH_ROWS), USER_CLASS, USER_UID)


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records of topic user, or ``BadRecordError`` when any payload is unreadable."""
    return records.validate_records(topic_log(spark, folder), USER_CLASS, USER_UID)


def ingested(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Writes topic user in one pass as a typed table and a quarantine table, and reads both back."""
    prepare_partitioned_writes(spark)
    work = new_work_dir(spark, job)
    log = records.split_by_status(topic_log(spark, folder), USER_CLASS, USER_UID)
    log.write.partitionBy("table").parquet(work)
    return spark.read.schema(log.schema).parquet(work)


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sets aside the records of topic user whose payload cannot be decoded, raw bytes kept, with the reason;
    the others go on to the typed table."""
    return ingested(spark, folder, "quarantine_bad_records").where("table = 'quarantine'").select(
        "topic", "partition", "offset", "timestamp", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"),
        "status")


def ingest_user_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests topic user into a typed records table and a quarantine table in one pass, then checks that
    the two add up to the input."""
    both = ingested(spark, folder, "ingest_user_archive")
    typed = both.where("table = 'records'")
    total, kept, set_aside = topic_log(spark, folder).count(), typed.count(), both.where("table = 'quarantine'").count()
    if kept + set_aside != total:
        raise RuntimeError("ingest lost rows: %d typed + %d quarantined != %d read" % (kept, set_aside, total))
    return typed.select(*records.RECORD_COLUMNS)


def latest_users(spark: SparkSession, folder: str) -> DataFrame:
    """The user table that topic user describes: newest id and name per record key, without deleted users."""
    return records.latest_users(topic_log(spark, folder), USER_CLASS, USER_UID)


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's history: which id and name held from which record to which."""
    work = new_work_dir(spark, "user_history")
    records.user_states(topic_log(spark, folder), USER_CLASS, USER_UID).write.parquet(work + "/states")
    records.user_versions(spark.read.parquet(work + "/states")).write.parquet(work + "/versions")
    return records.user_history(spark.read.parquet(work + "/versions"))


def payload_status_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Payload status counts per partition of topics user and user-eu, with the offsets they span."""
    return records.status_by_partition(topic_log(spark, folder, [USER_TOPIC, EU_TOPIC]), USER_CLASS, USER_UID)


def verify_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every row to publish; counts the rows that do not come back unchanged."""
    return records.verify_roundtrip(table(spark, folder, "publish_rows", schemas.PUBLISH_ROWS), USER_CLASS, USER_UID)


def audit_records(spark: SparkSession, folder: str) -> DataFrame:
    """One audit entry per record of topic user."""
    return records.audit_records(topic_log(spark, folder))


def audit_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The audit trail of topic user as printable lines."""
    return records.audit_log_lines(topic_log(spark, folder))


def payload_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size percentiles per topic partition in the second week of March, from stored daily summaries."""
    path = new_work_dir(spark, "payload_sizes")
    replace_partitions(summaries.daily_sizes(table(spark, folder, "topic_log", schemas.RAW)), path, "day")
    return summaries.sizes_in_period(spark.read.parquet(path), *PERIOD)


# ------------------------------------------------------------------------------------------- routing

def filter_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable records of topic user whose name equals ``kessa`` ignoring case."""
    kept = ok_user_records(spark, folder).where(equals_ignore_case("name", NAME_LITERAL))
    return kept.select("partition", "offset", "key", "name")


def branch_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each decodable record with the target of the first rule its name satisfies."""
    return routing.branch_first_match(ok_user_records(spark, folder), rules(spark, folder))


def count_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Routed records per target topic and key."""
    return routing.count_by_route(ok_user_records(spark, folder), rules(spark, folder))


def route_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Records each routing rule receives, 0 for rules never reached."""
    return routing.route_volume(ok_user_records(spark, folder), rules(spark, folder))


def route_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Different users each route reached in the second week of March, and those any two routes share, from stored daily
    summaries."""
    path = new_work_dir(spark, "route_audience")
    decoded = records.with_status(topic_log(spark, folder), USER_CLASS, USER_UID).where(F.col("status") == "ok")
    replace_partitions(summaries.daily_audience(routing.route(decoded, rules(spark, folder))), path, "day")
    return summaries.audience_in_period(spark.read.parquet(path), *PERIOD)


def route_by_contained_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each decodable record with the target of the first rule whose text occurs anywhere in its name."""
    return routing.route_containing(ok_user_records(spark, folder), rules(spark, folder)).select(
        "partition", "offset", "key", "name", "route")
