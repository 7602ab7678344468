"""Record-level jobs: decode, encode, validate, quarantine and audit topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.functions.keys import key_text
from keyledger.functions.payload import decode_payload, encode_payload, with_encoded_payload
from keyledger.operators.ordered import numbered, with_neighbour
from keyledger.sources.topics import RAW_COLUMNS

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "id", "name"]


class BadRecordError(RuntimeError):
    """A record's payload cannot be decoded; the message names its topic, partition, offset and status."""

    def __init__(self, topic, partition, offset, status):
        super().__init__("unreadable payload at topic %s, partition %s, offset %s: %s"
                         % (topic, partition, offset, status))
        self.topic, self.partition, self.offset, self.status = topic, partition, offset, status


def with_status(raw: DataFrame, class_name: str, uid: int | None = None) -> DataFrame:
    """Raw records plus ``key_text``, ``status``, ``id`` and ``name``; the raw key and value stay."""
    df = decode_payload(raw, "value", class_name, uid)
    return df.withColumn("key_text", key_text("key"))


def decode_records(raw: DataFrame, class_name: str, uid: int | None = None) -> DataFrame:
    """``RAW`` to ``RECORDS`` plus ``status``: one row per record, key as text, payload fields as columns."""
    df = with_status(raw, class_name, uid)
    return df.select("topic", "partition", "offset", "timestamp", F.col("key_text").alias("key"),
                     "id", "name", "status")


def first_bad_record(decoded: DataFrame):
    """The position and status of one record whose status is not ``ok``, or None; stops at the first."""
    found = (decoded.where(F.col("status") != "ok")
             .select("topic", "partition", "offset", "status").limit(1).collect())
    return found[0] if found else None


def validate_records(raw: DataFrame, class_name: str, uid: int | None = None,
                     on_error: str = "fail") -> DataFrame:
    """Quality gate over every payload, null keys included.

    ``on_error="fail"`` raises ``BadRecordError`` naming a bad record, else returns the decoded records;
    the check is a Spark job that runs before the records are returned, so later steps cannot skip it by
    not reading the payload. ``on_error="report"`` returns the decoded records with their ``status``
    instead of failing.
    """
    decoded = decode_records(raw, class_name, uid)
    if on_error == "report":
        return decoded
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'report'")
    bad = first_bad_record(decoded)
    if bad is not None:
        raise BadRecordError(bad["topic"], bad["partition"], bad["offset"], bad["status"])
    return decoded.drop("status")


def quarantine_records(raw: DataFrame, class_name: str, uid: int | None = None) -> DataFrame:
    """Records whose payload cannot be decoded, raw bytes kept, with the reason in ``status``."""
    df = with_status(raw, class_name, uid)
    return df.where(F.col("status") != "ok").select(*RAW_COLUMNS, "status")


def status_by_partition(raw: DataFrame, class_name: str, uid: int | None = None) -> DataFrame:
    """Per topic, partition and payload status: how many records, and the lowest and highest offset.

    A report that locates corrupt stretches of a topic without moving any record: the aggregation is
    partial per task, so each task sends a handful of rows to the shuffle.
    """
    df = with_status(raw, class_name, uid)
    return (df.groupBy("topic", "partition", "status")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def latest_users(raw: DataFrame, class_name: str, uid: int | None = None) -> DataFrame:
    """The newest id and name per record key (bytes), without the users whose newest record is a deletion.

    Records that no reader understands are passed over. The newest record has the highest offset, then partition;
    a null or empty payload deletes. Every task keeps one record per key before the shuffle.
    """
    known = (with_status(raw.where(F.col("key").isNotNull()), class_name, uid)
             .where(~F.col("status").isin("malformed", "wrong_class")))
    newest = F.max_by(F.struct("status", "id", "name", "partition", "offset", "timestamp"), F.struct("offset", "partition"))
    return (known.groupBy("key").agg(newest.alias("newest")).where(F.col("newest.status") == "ok")
            .select("key", *["newest." + c for c in ("id", "name", "partition", "offset", "timestamp")]))


def user_states(raw: DataFrame, class_name: str, uid: int | None = None) -> DataFrame:
    """What every readable record says about its key's user: ``deleted``, or an ``id`` and ``name``. One row per record,
    however often it was delivered."""
    known = (with_status(raw.where(F.col("key").isNotNull()), class_name, uid)
             .where(~F.col("status").isin("malformed", "wrong_class")))
    return (known.select("key", "offset", "partition", "timestamp", (F.col("status") != "ok").alias("deleted"), "id", "name")
            .dropDuplicates(["key", "offset", "partition"]))


def user_versions(states: DataFrame) -> DataFrame:
    """The records of ``user_states`` at which a user changed, with their ``number`` among the key's records and how many
    it has (``in_all``). Records are ordered by offset, then partition."""
    order, state = ["offset", "partition"], ["deleted", "id", "name"]
    placed = with_neighbour(numbered(states, ["key"], order, "number", "in_all"), ["key"], order, state, "before")
    same = F.col("before").isNotNull() & F.col("before").eqNullSafe(F.struct(*state))
    return placed.where(~same).drop("before")


def user_history(versions: DataFrame) -> DataFrame:
    """One row per version of a user that is no deletion: how many records say so, and from which record to which it
    held; the end is null for the current one."""
    place = ["partition", "offset", "timestamp"]
    ended = with_neighbour(versions, ["key"], ["offset", "partition"], [*place, "number"], "next", after=True)
    return ended.where("not deleted").select(
        "key", "id", "name", (F.coalesce("next.number", "in_all") - F.col("number")).cast("bigint").alias("records"),
        *[F.col(c).alias("from_" + c) for c in place], *[F.col("next." + c).alias("to_" + c) for c in place])


def split_by_status(raw: DataFrame, class_name: str, uid: int | None = None) -> DataFrame:
    """One frame holding both outcomes, for a single partitioned write: ``table`` is ``records`` for
    decodable rows (typed columns) and ``quarantine`` for the rest (raw bytes and status)."""
    df = with_status(raw, class_name, uid)
    ok = F.col("status") == "ok"
    return df.select(
        "topic", "partition", "offset", "timestamp",
        F.when(ok, F.col("key_text")).alias("key"), "id", "name",
        F.when(~ok, F.col("key")).alias("raw_key"), F.when(~ok, F.col("value")).alias("raw_value"),
        F.when(~ok, F.col("status")).alias("status"),
        F.when(ok, F.lit("records")).otherwise(F.lit("quarantine")).alias("table"),
    )


def encode_records(rows: DataFrame, class_name: str, uid: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows (``row_no, id, name``) to record keys and payloads: key = UTF-8 bytes of id.

    Columns named in ``keep`` are carried along after ``value``.
    """
    return rows.select("row_no", F.col("id").cast("binary").alias("key"),
                       encode_payload("id", "name", class_name, uid).alias("value"), *keep)


def verify_roundtrip(rows: DataFrame, class_name: str, uid: int) -> DataFrame:
    """One row: how many rows were encoded and decoded, and how many did not give back id and name."""
    encoded = with_encoded_payload(rows.select("id", "name"), "id", "name", class_name, uid)
    decoded = decode_payload(encoded, "value", class_name, uid, prefix="decoded_")
    mismatch = ((F.col("decoded_status") != "ok")
                | ~F.col("id").eqNullSafe(F.col("decoded_id"))
                | ~F.col("name").eqNullSafe(F.col("decoded_name")))
    return decoded.agg(F.count(F.lit(1)).alias("rows_checked"),
                       F.count(F.when(mismatch, 1)).alias("mismatches"))


def audit_records(raw: DataFrame) -> DataFrame:
    """One audit entry per record: topic, partition, offset and key text; the payload is not read."""
    return raw.select("topic", "partition", "offset", key_text("key").alias("key"))


def audit_log_lines(raw: DataFrame) -> DataFrame:
    """The audit trail as printable lines; a null key prints as ``null``."""
    return raw.select(
        "topic", "partition", "offset",
        F.format_string("Offset: %d for topic: %s and key: %s at partition: %d",
                        "offset", "topic", key_text("key"), "partition").alias("line"))
