"""Per-key counts and reads of the change feed of counts.

Counts use ``groupBy(...).count()``: a partial count in each task before the shuffle, so a hot key sends
one row per task, not one per record. The change feed (``key, count, batch_id``) holds a key's running
total at the end of each micro-batch in which it changed; a batch written twice appears twice, identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.functions.keys import key_text
from keyledger.operators.sizing import is_small


def group_by_selector(df: DataFrame, selector: Column) -> DataFrame:
    """Count rows per value of ``selector``; rows whose selector is null are dropped."""
    keyed = df.select(selector.alias("key")).where(F.col("key").isNotNull())
    return keyed.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def count_by_key(records: DataFrame) -> DataFrame:
    """Running count of all records per key text; every delivery counts, null keys are dropped."""
    return group_by_selector(records, F.col("key"))


def _only_probed(rows: DataFrame, probes: DataFrame) -> DataFrame:
    """``rows`` restricted to probed keys when the probe keys are few enough to broadcast.

    The broadcast semi join drops other keys inside each task, before any shuffle. With more probe keys
    than that, ``rows`` stay whole: a shuffled semi join would send every record of a hot key to one task,
    while aggregating first sends one partial count per key and task.
    """
    wanted = probes.select("key").where(F.col("key").isNotNull()).distinct()
    return rows.join(F.broadcast(wanted), "key", "left_semi") if is_small(wanted) else rows


def key_text_collisions(raw: DataFrame) -> DataFrame:
    """Text keys that more than one distinct byte key reads as: ``key``, how many byte keys, how many records.

    Two aggregations, each partial before its shuffle: first per (text, bytes), then per text.
    """
    per_bytes = (raw.where(F.col("key").isNotNull())
                 .groupBy(key_text("key").alias("text"), F.col("key").alias("bytes"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_bytes.groupBy(F.col("text").alias("key"))
            .agg(F.count(F.lit(1)).alias("byte_keys"), F.sum("n").alias("records"))
            .where(F.col("byte_keys") > 1))


def key_twins(records: DataFrame) -> DataFrame:
    """Keys that differ only in case or in surrounding spaces, which the counts keep apart.

    One row per folded key (``lower(trim(key))``) that more than one key text folds to: ``folded``, the
    number of distinct ``variants``, and the ``records`` they hold together. Two partial aggregations.
    """
    per_key = (records.where(F.col("key").isNotNull()).groupBy("key")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_key.groupBy(F.lower(F.trim(F.col("key"))).alias("folded"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("records"))
            .where(F.col("variants") > 1))


def lookup_counts(probes: DataFrame, records: DataFrame) -> DataFrame:
    """The count of each probed key (null for a null or unseen key), one answer per probe row."""
    counts = count_by_key(_only_probed(records, probes))
    return probes.join(counts, "key", "left").select("probe_no", "key", "count")


def lookup_latest(probes: DataFrame, feed: DataFrame) -> DataFrame:
    """The current count of each probed key from a change feed, one answer per probe row."""
    current = latest_counts(_only_probed(feed, probes))
    return probes.join(current.select("key", "count"), "key", "left").select("probe_no", "key", "count")


def latest_counts(feed: DataFrame) -> DataFrame:
    """One row per key: its count at its highest ``batch_id``, and that batch (repeated rows are harmless).

    The key is every column other than ``count`` and ``batch_id``.
    """
    key = [c for c in feed.columns if c not in ("count", "batch_id")]
    return feed.groupBy(*key).agg(F.max_by("count", "batch_id").alias("count"), F.max("batch_id").alias("batch_id"))


def scan_counts(feed: DataFrame) -> DataFrame:
    """Every key with its current count, and the printable line ``key:count``."""
    return latest_counts(feed).select(
        "key", "count", F.concat(F.col("key"), F.lit(":"), F.col("count").cast("string")).alias("line"))


def counts_as_of(feed: DataFrame, batch_id: int) -> DataFrame:
    """The count table as it stood after ``batch_id``: keys first changed later are absent."""
    return latest_counts(feed.where(F.col("batch_id") <= batch_id))


def changes_since(feed: DataFrame, batch_id: int) -> DataFrame:
    """Keys changed after ``batch_id``, with the total as of ``batch_id`` (null if none) and the latest."""
    before = F.col("batch_id") <= batch_id
    return (feed.groupBy("key")
            .agg(F.max_by(F.when(before, F.col("count")), F.when(before, F.col("batch_id"))).alias("previous_count"),
                 F.max_by("count", "batch_id").alias("count"),
                 F.max("batch_id").alias("batch_id"))
            .where(F.col("batch_id") > batch_id))


def add_to_latest(feed: DataFrame, fresh: DataFrame) -> DataFrame:
    """New totals of the keys in ``fresh`` (one row per key with its ``count``): what the feed ends with, plus it.

    The feed is folded to one row per key before the join, so a key with many batches is one row there.
    """
    key = [c for c in fresh.columns if c != "count"]
    prior = latest_counts(feed).select(*key, F.col("count").alias("prior"))
    return fresh.join(prior, key, "left").select(*key, (F.coalesce("prior", F.lit(0)) + F.col("count")).alias("count"))
