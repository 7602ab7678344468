"""Routing records by ordered rules on their payload name.

Rules are a table (``rule_no, match_name, target_topic``). A record takes the rule with the lowest ``rule_no``
whose ``match_name`` equals its name ignoring case; a null ``match_name`` matches every record. Names and rules
are folded once and joined, so the cost of a record does not depend on the number of rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.functions.casefold import equals_ignore_case, fold_case
from keyledger.functions.contained import first_contained
from keyledger.operators.sizing import broadcast_if_small, is_small


def filter_ignore_case(df: DataFrame, literal: str, column: str = "name") -> DataFrame:
    """Rows whose whole ``column`` equals ``literal`` ignoring case; a null never matches."""
    return df.where(equals_ignore_case(column, literal))


def route(df: DataFrame, rules: DataFrame, column: str = "name") -> DataFrame:
    """Add ``rule_no`` and ``route`` (the target topic) of the first rule each row satisfies, null if none does.

    The records are not shuffled while the rules are few enough to broadcast. ``df`` may be a stream.
    """
    everything = F.when(F.col("match_name").isNull(), F.col("rule_no"))
    known = rules.agg(F.min(everything).alias("rule_no"), F.min_by("target_topic", everything).alias("route"),
                      F.max(F.length("match_name")).alias("longest")).first()
    named = rules.where(F.col("match_name").isNotNull())
    if known["rule_no"] is not None:  # rules after one that matches everything are never reached
        named = named.where(F.col("rule_no") < known["rule_no"])
    first = (named.groupBy(fold_case("match_name").alias("__folded"))
             .agg(F.min("rule_no").alias("__rule_no"), F.min_by("target_topic", "rule_no").alias("__route")))
    folded = F.when(F.length(column) <= (known["longest"] or 0), fold_case(column))
    kept = [c for c in df.columns if c not in ("rule_no", "route")]
    return (df.withColumn("__folded", folded).join(broadcast_if_small(first), "__folded", "left")
            .select(*kept, F.coalesce("__rule_no", F.lit(known["rule_no"]).cast("int")).alias("rule_no"),
                    F.when(F.col("__rule_no").isNotNull(), F.col("__route")).otherwise(F.lit(known["route"])).alias("route")))


def branch(df: DataFrame, rules: DataFrame, target_topic: str, column: str = "name") -> DataFrame:
    """The rows of one route: those whose first matching rule sends them to ``target_topic``."""
    return route(df, rules, column).where(F.col("route") == target_topic)


def branch_first_match(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Each record with the route of the first rule its name satisfies (null when none does)."""
    return route(records, rules).select("partition", "offset", "key", "name", "route")


def count_by_route(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Records per (route, key); records with a null key or no route are not counted."""
    routed = route(records, rules).where(F.col("route").isNotNull() & F.col("key").isNotNull())
    return routed.groupBy("route", "key").agg(F.count(F.lit(1)).alias("count"))


def route_volume(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Records each rule receives, one row per rule, 0 for a rule that is never reached."""
    per_rule = (route(records, rules).where(F.col("rule_no").isNotNull())
                .groupBy("rule_no").agg(F.count(F.lit(1)).alias("records")))
    return (rules.select("rule_no", "target_topic").join(per_rule, "rule_no", "left")
            .select("rule_no", "target_topic", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def route_containing(df: DataFrame, rules: DataFrame, column: str = "name") -> DataFrame:
    """Like ``route``, but a rule matches where its ``match_name`` occurs anywhere within ``column``, ignoring case.

    The rules' texts travel to every Python worker as one dictionary, so they must pass the size check of a broadcast;
    ``ValueError`` otherwise.
    """
    if not is_small(rules):
        raise ValueError("too many rules to search names for")
    texts, everything, targets = {}, None, {}
    for rule in rules.select("rule_no", "target_topic", fold_case("match_name").alias("text")).orderBy("rule_no").collect():
        targets[rule["rule_no"]] = rule["target_topic"]
        if rule["text"] is None:
            everything = rule["rule_no"]
            break  # later rules are never reached
        texts.setdefault(rule["text"], rule["rule_no"])
    found = F.coalesce(first_contained(texts)(fold_case(column)), F.lit(everything).cast("int"))
    known = df.sparkSession.createDataFrame(list(targets.items()), "rule_no int, route string")
    kept = [c for c in df.columns if c not in ("rule_no", "route")]
    return df.select(*kept, found.alias("rule_no")).join(F.broadcast(known), "rule_no", "left").select(*kept, "rule_no", "route")
