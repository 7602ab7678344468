"""Tables that grow by one numbered batch at a time, and the change feed of counts among them.

All are ordinary Parquet tables, partitioned by ``batch_id``. Writing a batch replaces that batch's partition and
nothing else (dynamic partition overwrite), so a micro-batch that is replayed after a failure writes the same rows to
the same place. Under a table's root::

    batches/     the rows of every batch, kept for good
    totals/      change feeds only: one row per key with its latest total through some batch, to start reading from
    positions/   the consumer positions reached with a batch, for jobs that keep them; written last, so a job that
                 died halfway finds its batch unfinished and writes it again
    _checkpoint/ the streaming checkpoint that wrote the batches; it belongs with the table
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyledger.operators.counts import latest_counts
from keyledger.schemas import COMMITTED_OFFSETS, UPDATES

_BATCH = StructField("batch_id", LongType(), False)


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``; an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``rows`` to the table at ``path``. Of what is there, only the partitions that they belong to go."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("parquet.bloom.filter.enabled#key", "key" in rows.columns)
     .partitionBy(*partition_by).parquet(path))


class BatchTable:
    """A table at ``root`` that is written one numbered batch at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    @property
    def checkpoint(self) -> str:
        return self.root + "/_checkpoint"

    def is_streamed(self) -> bool:
        """Whether a stream has started to write this table."""
        try:
            self.spark.read.text(self.checkpoint + "/metadata")
            return True
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write batch ``batch_id``, in place of what an earlier attempt may have written of it."""
        columns = [c for c in self.schema.names if c != "batch_id"]
        replace_partitions(rows.select(*columns, F.lit(batch_id).cast("bigint").alias("batch_id")),
                           self.root + "/batches", "batch_id")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The rows of all batches, or of one."""
        schema = self.schema if "batch_id" in self.schema.names else StructType([*self.schema.fields, _BATCH])
        rows = stored(self.spark, self.root + "/batches", schema)
        return (rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)).select(*self.schema.names)

    def commit(self, positions: DataFrame, batch_id: int) -> None:
        """Store the consumer positions reached with batch ``batch_id``; the batch then counts as finished."""
        replace_partitions(positions.select(*COMMITTED_OFFSETS.names, F.lit(batch_id).cast("bigint").alias("batch_id")),
                           self.root + "/positions", "batch_id")

    def _committed(self) -> DataFrame:
        return stored(self.spark, self.root + "/positions", StructType([*COMMITTED_OFFSETS.fields, _BATCH]))

    def positions(self) -> DataFrame:
        """The consumer positions reached so far."""
        place = ["app_id", "topic", "partition"]
        return self._committed().groupBy(*place).agg(F.max("next_offset").alias("next_offset"))

    def last_committed(self) -> int | None:
        """Number of the last batch whose positions are stored."""
        return self._committed().agg(F.max("batch_id")).first()[0]


class ChangeFeed(BatchTable):
    """A change feed of running counts stored at ``root``: totals per key, or per all columns of ``schema`` other
    than ``count`` and ``batch_id``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType = UPDATES):
        super().__init__(spark, root, schema)

    @classmethod
    def named(cls, spark: SparkSession, location: str, app_id: str, store: str) -> ChangeFeed:
        """The store ``store`` of application ``app_id`` below ``location``: whoever knows the three finds it."""
        return cls(spark, "%s/%s/%s" % (location.rstrip("/"), app_id, store))

    def _totals(self) -> DataFrame:
        through = StructField("through", LongType(), False)
        return stored(self.spark, self.root + "/totals", StructType([*self.schema.fields, through]))

    def recent(self, as_of: int | None = None) -> DataFrame:
        """All rows that current counts depend on: the newest folded totals and the batches after them. With
        ``as_of``, the same as it stood after that batch; a ``LookupError`` says that the feed begins later."""
        totals, batches = self._totals(), self.read()
        upto = F.lit(True) if as_of is None else F.col("through") <= as_of
        known = totals.agg(F.max(F.when(upto, F.col("through"))).alias("newest"), F.min("through").alias("first")).first()
        if as_of is not None:
            batches = batches.where(F.col("batch_id") <= as_of)
            if known["newest"] is None and known["first"] is not None and batches.isEmpty():
                raise LookupError("the feed at %s begins after batch %d" % (self.root, as_of))
        if known["newest"] is None:
            return batches
        return (totals.where(F.col("through") == known["newest"]).drop("through")
                .unionByName(batches.where(F.col("batch_id") > known["newest"])))

    def current(self, as_of: int | None = None) -> DataFrame:
        """One row per key: its latest total and the batch it came from."""
        return latest_counts(self.recent(as_of))

    def fold(self, upto: int) -> None:
        """Store one row per key as of batch ``upto``. Reading current counts starts from there; the batches stay."""
        self.write_totals(self.current(as_of=upto), upto)

    def write_totals(self, rows: DataFrame, through: int) -> None:
        """Store ``rows`` (one per key) as the state through batch ``through``, in order of their keys. With the files'
        key ranges and Bloom filters, a lookup reads few of them."""
        keys = self.schema.names[:-2]
        replace_partitions(rows.select(*self.schema.names, F.lit(through).cast("bigint").alias("through")).sort(*keys),
                           self.root + "/totals", "through")
