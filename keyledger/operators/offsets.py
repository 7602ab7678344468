"""Consumer positions: which records an application has processed, and what to commit next.

A committed ``next_offset`` is the first offset not yet processed in its (topic, partition); a partition
without a commit starts at its earliest record. The positions table has one row per partition, so it is
broadcast after a size check and the log is never shuffled to apply it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators.ordered import with_neighbour
from keyledger.operators.sizing import broadcast_if_small


# With more committed positions than this, a join applies them instead of plain comparisons.
PUSHED_POSITIONS = 200


def _positions(committed: DataFrame, app_id: str, topics: Iterable[str]) -> DataFrame:
    return (committed.where((F.col("app_id") == app_id) & F.col("topic").isin(list(topics)))
            .groupBy("topic", "partition").agg(F.max("next_offset").alias("committed_offset")))


def unprocessed(records: DataFrame, committed: DataFrame, app_id: str, topics: Iterable[str]) -> DataFrame:
    """Records of ``topics`` at or past ``app_id``'s committed positions (all of an uncommitted partition)."""
    topics = list(topics)
    positions = _positions(committed, app_id, topics)
    known = positions.limit(PUSHED_POSITIONS + 1).collect()
    records = records.where(F.col("topic").isin(topics))
    if len(known) <= PUSHED_POSITIONS:  # these reach the scan, which then skips the processed part
        for p in known:
            records = records.where((F.col("topic") != p["topic"]) | (F.col("partition") != p["partition"])
                                    | (F.col("offset") >= p["committed_offset"]))
        return records
    return (records
            .join(broadcast_if_small(positions), ["topic", "partition"], "left")
            .where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
            .drop("committed_offset"))


def next_commit_offsets(records: DataFrame, committed: DataFrame, app_id: str, topics: Iterable[str]) -> DataFrame:
    """Positions to commit once everything in ``records`` is processed: per partition with a commit or a
    record, the larger of the committed position and one past the highest offset seen."""
    topics = list(topics)
    ends = (records.where(F.col("topic").isin(topics))
            .groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_next")))
    return (ends.join(_positions(committed, app_id, topics), ["topic", "partition"], "full")
            .select(F.lit(app_id).alias("app_id"), "topic", "partition",
                    F.greatest("committed_offset", "log_next").alias("next_offset")))


def consumer_lag(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Per application and partition of the topics it consumes: the committed position, how many different
    records are past it (all if it is null), and the time of the oldest of them.

    The positions are applied before anything is shuffled, so only waiting records are, and of those the offset alone.
    """
    place = ["topic", "partition"]
    positions = committed.groupBy("app_id", *place).agg(F.max("next_offset").alias("next_offset"))
    seen = (records.select(*place, "offset", "timestamp")
            .join(broadcast_if_small(committed.select("app_id", "topic").distinct()), "topic")
            .join(broadcast_if_small(positions), ["app_id", *place], "left"))
    waiting = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    # one row per waiting offset, and one (null) for all others of a partition
    once = (seen.groupBy("app_id", *place, F.when(waiting, F.col("offset")).alias("waiting"))
            .agg(F.min(F.when(waiting, F.col("timestamp"))).alias("timestamp")))
    lag = once.groupBy("app_id", *place).agg(F.count("waiting").alias("pending"), F.min("timestamp").alias("oldest_pending"))
    return positions.join(lag, ["app_id", *place], "full").select(
        "app_id", *place, "next_offset", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"), "oldest_pending")


def missing_offsets(records: DataFrame) -> DataFrame:
    """The longest runs of offsets between two archived ones of a topic partition that no record has. Repeated
    deliveries change nothing, and nothing is missing below the lowest or above the highest offset."""
    place = ["topic", "partition"]
    before = F.col("before.offset")
    return (with_neighbour(records.select(*place, "offset"), place, ["offset"], ["offset"], "before")
            .where(F.col("offset") - before > 1)
            .select(*place, (before + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"),
                    (F.col("offset") - before - 1).alias("missing")))
