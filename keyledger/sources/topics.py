"""Topics as Spark sources and sinks.

A topic is read either from Kafka or from a Parquet *topic table*: files with the ``RAW`` schema, one row
per delivered record, optionally laid out in ``topic=<name>`` folders. The same reader serves a batch
replay and a stream; the schema is always given, never inferred.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyledger.schemas import RAW

RAW_COLUMNS = [f.name for f in RAW.fields]


def _as_list(topics: str | Iterable[str]) -> list[str]:
    return [topics] if isinstance(topics, str) else list(topics)


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of the Parquet table at ``path``, a folder or a single file, as a stream.

    A stream over a single file reads its folder restricted to that file name, because a streaming file source needs a
    folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_topic_table(spark: SparkSession, path: str, topics: str | Iterable[str] | None = None,
                     stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topics`` (all topics when None) from a Parquet topic table at ``path``.

    ``path`` may be a folder or a single file. The topic filter reaches the Parquet scan, so other topics' row
    groups are skipped where their statistics allow.
    """
    df = stream_table(spark, path, RAW, max_files_per_trigger) if stream else spark.read.schema(RAW).parquet(path)
    df = df.select(*RAW_COLUMNS)
    if topics is not None:
        df = df.where(F.col("topic").isin(_as_list(topics)))
    return df


def _is_folder(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def read_kafka(spark: SparkSession, topics: str | Iterable[str], options: dict[str, str],
               stream: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    """Records of ``topics`` from Kafka with the ``RAW`` columns; ``options`` pass through (``kafka.*``).

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka")
          .option("subscribe", ",".join(_as_list(topics)))
          .option("startingOffsets", starting_offsets)
          .options(**options)
          .load())
    return df.select(*RAW_COLUMNS)


def kafka_starting_offsets(committed: DataFrame, topics: str | Iterable[str]) -> str:
    """``startingOffsets`` JSON for the Kafka source from a table of committed positions.

    A committed partition resumes at its ``next_offset``; partitions without a commit are absent from the
    JSON and so start at the earliest record. The source takes all positions as one text, one per partition.
    """
    rows = committed.where(F.col("topic").isin(_as_list(topics))).select("topic", "partition", "next_offset")
    spec: dict[str, dict[str, int]] = {}
    for r in rows.collect():
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["next_offset"])
    return json.dumps(spec, sort_keys=True)


def write_topic_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append ``RAW`` records to a Parquet topic table, one folder per topic."""
    df.select(*RAW_COLUMNS).write.mode(mode).partitionBy("topic").parquet(path)


def write_kafka(df: DataFrame, options: dict[str, str]) -> None:
    """Write records to Kafka; each row's ``topic`` column names its topic (one write for all topics)."""
    df.select("topic", "key", "value").write.format("kafka").options(**options).save()
