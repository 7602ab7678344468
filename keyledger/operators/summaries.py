"""Daily summaries of topics that answer questions about any period without reading the log again.

Each summary is one small sketch per day and group. Sketches are built in every task before the shuffle, and those of
several days merge into the one of the whole period, so neither a hot group nor a long period gathers records anywhere.
A summary table is partitioned by ``day``; writing a day again replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of a quantile sketch. Its ranks are off by less than half a percent.
QUANTILE_SKETCH = 800
# Distinct users of a sketch that are kept as they are, as a power of two; beyond, counts are off by about 0.4%.
USER_SKETCH = 16


def day(timestamp: str = "timestamp") -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def _within(summaries: DataFrame, first: str, last: str) -> DataFrame:
    return summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def daily_sizes(raw: DataFrame) -> DataFrame:
    """Per day, topic and partition: how many payloads there were, the largest, and a sketch of their sizes in bytes.
    Null payloads are left out; a record delivered twice counts twice."""
    size = F.octet_length("value").cast("bigint")
    return (raw.where(F.col("value").isNotNull()).groupBy(day().alias("day"), "topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.max(size).alias("largest"),
                 F.kll_sketch_agg_bigint(size, F.lit(QUANTILE_SKETCH)).alias("sizes")))


def sizes_in_period(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Per topic and partition, payload sizes from day ``first`` through ``last``: exact number and maximum, and the
    sizes that 50, 90 and 99% of the payloads do not exceed."""
    merged = (_within(summaries, first, last).groupBy("topic", "partition")
              .agg(F.sum("records").alias("records"), F.max("largest").alias("largest"),
                   F.kll_merge_agg_bigint("sizes").alias("sizes")))
    found = F.kll_sketch_get_quantile_bigint("sizes", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return merged.withColumn("found", found).select(
        "topic", "partition", "records", *[F.col("found")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
        "largest")


def daily_audience(routed: DataFrame) -> DataFrame:
    """Per day and route, a sketch of the different keys among records with a ``route``. Keys are told apart by their
    bytes; null keys are nobody."""
    known = routed.where(F.col("key").isNotNull() & F.col("route").isNotNull())
    # sketches pass over empty input, so the empty key enters as a hash too
    return known.groupBy(day().alias("day"), "route").agg(F.theta_sketch_agg(F.xxhash64("key"), F.lit(USER_SKETCH)).alias("users"))


def audience_in_period(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """For every two routes (and each with itself) how many different users both reached from day ``first`` through
    ``last``. One row per pair of routes is what is asked for, and there are only as many as rules have targets."""
    merged = _within(summaries, first, last).groupBy("route").agg(F.theta_union_agg("users", F.lit(USER_SKETCH)).alias("users"))
    a, b = (merged.select(F.col("route").alias("route_" + side), F.col("users").alias("users_" + side)) for side in "ab")
    shared = F.when(F.col("route_a") == F.col("route_b"), F.col("users_a")).otherwise(F.theta_intersection("users_a", "users_b"))
    return a.join(b, F.col("route_a") <= F.col("route_b")).select(
        "route_a", "route_b", F.theta_sketch_estimate(shared).cast("bigint").alias("users"))
