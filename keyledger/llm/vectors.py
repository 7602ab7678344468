"""Near duplicates among embeddings, found with an inverted multi-index.

The two halves of the vectors have a codebook each, and the pairs of their centroids form a grid of cells.
Every vector is kept in its own cell and looks for partners in the cells around it, nearest first: a cell's
distance is how far the vector would have to move, over both halves, to be assigned there. It stops at the distance
that gives the target recall. This is measured before on made partners: sampled vectors are moved towards other ones,
so along directions that the data have, until they are only just similar enough. True partners are as near or nearer.
Candidates are verified by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.components import connected_components
from keyledger.session import new_work_dir

# Vectors that the codebooks are learned from at most.
TRAINING_ROWS = 20_000
# The reach is measured with so many made partners at most.
MEASURED_PARTNERS = 20_000
# The grid is made so fine that a cell holds about this many vectors, and cells are compared in such blocks.
CELL_VECTORS = 200
BLOCK_VECTORS = 2048
# A codebook has a centroid for so many training vectors at most.
CENTROID_ROWS = 10


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _resized(rows: np.ndarray, length: int) -> np.ndarray:
    """Rows cut or filled up with zeros. This moves no two of them further apart."""
    out = np.zeros((len(rows), length))
    out[:, :rows.shape[1]] = rows[:, :length]
    return out


def _index_rows(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of any lengths as rows for an index of ``length`` components."""
    lengths, out = column.value_lengths().to_numpy(), np.empty((len(column), length))
    for one in np.unique(lengths):
        at = np.flatnonzero(lengths == one)
        out[at] = _resized(_matrix(column.take(pa.array(at))), length)
    return out


def learn_centroids(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means, started from rows spread evenly over the sample."""
    centroids = np.unique(rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = ((centroids ** 2).sum(axis=1) - 2 * rows @ centroids.T).argmin(axis=1)
        held = np.bincount(nearest, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, rows)
        centroids[held > 0] = total[held > 0] / held[held > 0, None]
    return np.unique(centroids, axis=0)


class MultiIndex:
    """The grid of two codebooks."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.length, self.half = sample.shape[1], sample.shape[1] // 2
        self.books = [learn_centroids(part, centroids) for part in (sample[:, :self.half], sample[:, self.half:])]
        self._gaps = []
        for book in self.books:
            gaps = np.sqrt(np.maximum(((book[:, None] - book[None]) ** 2).sum(axis=2), 1e-300))
            self._gaps.append(gaps)

    def moves(self, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half: every row's centroid, and the squared distance to the region of every centroid."""
        out = []
        for part, book, gaps in zip((rows[:, :self.half], rows[:, self.half:]), self.books, self._gaps):
            distance = (book ** 2).sum(axis=1) - 2 * part @ book.T
            nearest = distance.argmin(axis=1)
            beyond = (distance - distance[np.arange(len(rows)), nearest][:, None]) / (2 * gaps[nearest])
            beyond[np.arange(len(rows)), nearest] = 0
            out.append((nearest, beyond ** 2))
        return out

    def cells(self, rows: np.ndarray) -> np.ndarray:
        (first, _), (second, _) = self.moves(rows)
        return first * len(self.books[1]) + second

    def cells_within(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for all cells that are at most ``reach`` (squared) away, by row and nearest first."""
        (_, first), (_, second) = self.moves(rows)
        row, a = np.nonzero(first <= reach)
        left = reach - first[row, a]
        at, b = np.nonzero(second[row] <= left[:, None])
        row, cell, total = row[at], a[at] * len(self.books[1]) + b, first[row[at], a[at]] + second[row[at], b]
        order = np.lexsort((total, row))
        return row[order], cell[order]


def _reach_for(index: MultiIndex, rows: np.ndarray, least: float, recall: float) -> float:
    """How far (squared) vectors have to look to find the share ``recall`` of partners with the cosine ``least``."""
    rows = rows[:MEASURED_PARTNERS]
    aside = np.random.default_rng(1).permutation(rows)
    aside = aside - (aside * rows).sum(axis=1, keepdims=True) * rows
    length = np.sqrt((aside ** 2).sum(axis=1))
    some = length > 1e-6  # not for copies
    if not some.any():
        return 2 - 2 * least
    rows, aside = rows[some], aside[some] / length[some, None]
    away = []
    for at in range(0, len(rows), 1024):
        part = slice(at, at + 1024)
        partners = index.moves(least * rows[part] + (1 - least ** 2) ** 0.5 * aside[part])
        away.append(sum(beyond[np.arange(len(beyond)), cell]
                        for (_, beyond), (cell, _) in zip(index.moves(rows[part]), partners)))
    return float(np.quantile(np.concatenate(away), recall, method="higher")) + 1e-12


def _place(index: MultiIndex, reach: float | None):
    """Each vector's own cell (no reach), or all cells it looks into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                rows = _index_rows(part.column(3), index.length)
                if reach is None:
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(index.cells(rows))],
                                                     names=[*part.schema.names, "cell"])
                else:
                    row, cell = index.cells_within(rows, reach)
                    yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, pa.array(cell)],
                                                     names=[*part.schema.names, "cell"])
    return run


def _verify(index: MultiIndex, reach: float, least: float):
    def run(table: pa.Table) -> pa.Table:
        """Links from a block of queries to a block of a cell's own vectors. A vector counts the links that it finds
        itself, and those by which it is found from a cell that it does not look into: so each pair counts once for
        both."""
        table = table.combine_chunks()
        here = table["cell"][0].as_py()
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        rows = _matrix(table["embedding"].combine_chunks())
        queries, members = np.flatnonzero(asks), np.flatnonzero(~asks)
        label, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        found, moves = [], None
        for at in range(0, len(queries), 512):
            some = queries[at:at + 512]
            a, b = np.nonzero((rows[some] @ rows[members].T >= least) & (ids[some][:, None] != ids[members]))
            np.add.at(links, some[a], 1)
            cells = index.cells(_resized(rows[some], index.length))[a]
            away = cells != here
            if away.any():
                if moves is None:
                    moves = [beyond for _, beyond in index.moves(_resized(rows[members], index.length))]
                one, other = np.divmod(cells[away], len(index.books[1]))
                member = b[away]
                unseen = moves[1][member, other] > reach - moves[0][member, one]
                np.add.at(links, members[member[unseen]], 1)
            found.append((some[a], members[b]))
        left, right = (np.concatenate(x) if found else np.zeros(0, dtype=int) for x in (zip(*found) if found else ((), ())))
        order = np.argsort(ids, kind="stable")
        rank = np.argsort(order)
        while len(left):  # every vector takes the smallest id it is connected to within the block
            before = label.copy()
            low = np.where(rank[label[left]] < rank[label[right]], label[left], label[right])
            for side in (left, right):
                best = rank[label]
                np.minimum.at(best, side, rank[low])
                label = order[best]
            label = label[label]
            if (label == before).all():
                break
        some = np.union1d(left, right).astype(int)
        return pa.table({"vec_id": ids[some], "links": links[some], "linked_to": ids[label[some]]})
    return run


def near_vectors(vectors: DataFrame, least: float = 0.98, recall: float = 0.995) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id`` long, ``embedding`` array of float, ``label``): ``vec_id``,
    ``n_links`` (other vectors of the same label with a cosine of ``least`` or more), ``component_id`` (smallest id
    reachable over links) and ``kept`` (it is that one).

    Only vectors of equal length are compared. No pair below ``least`` is linked; of its other partners, a vector finds
    about the share ``recall`` or more. Vectors that are null, empty, zero, or hold null or non-finite components, and
    vectors without a label or id link with nothing.
    """
    spark = vectors.sparkSession
    all_ids = vectors.select("vec_id")
    usable = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.size("embedding").alias("size"),
                            F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and label is not null and exists(embedding, x -> x != 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    sizes = usable.groupBy("size").count().withColumn("all", F.expr("sum(count) over ()")).orderBy(
        F.desc("count"), "size").first()
    if not sizes:
        return all_ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    sample = (usable.where(F.col("size") == sizes["size"]).orderBy(F.xxhash64("vec_id"), "vec_id")
              .select("embedding").limit(TRAINING_ROWS).toArrow())
    rows = _index_rows(sample["embedding"].combine_chunks(), max(sizes["size"], 2))
    index = MultiIndex(rows, int(np.clip((sizes["all"] / CELL_VECTORS) ** 0.5, 1, max(len(rows) // CENTROID_ROWS, 1))))

    reach = _reach_for(index, rows, least, recall)
    kind = "vec_id long, label long, size int, embedding array<double>, cell long"
    key = ["label", "size", "cell"]
    own = usable.mapInArrow(_place(index, None), kind)
    blocks = own.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    asking = usable.mapInArrow(_place(index, reach), kind)
    ask_blocks = asking.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("ask_blocks"))
    cells = blocks.join(ask_blocks, key)

    def dealt(df: DataFrame, asks: bool) -> DataFrame:
        """Every block of queries meets every block of the cell's vectors."""
        mine, other = ("ask_blocks", "blocks") if asks else ("blocks", "ask_blocks")
        return (df.join(cells, key)
                .withColumn(mine, F.pmod(F.xxhash64("vec_id"), mine).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(*key, "blocks", "ask_blocks", "vec_id", "embedding", F.lit(asks).alias("asks")))

    folder = new_work_dir(spark, "near_vectors")
    (dealt(own, False).unionByName(dealt(asking, True)).groupBy(*key, "blocks", "ask_blocks")
     .applyInArrow(_verify(index, reach, least), "vec_id long, links long, linked_to long").write.parquet(folder))
    links = spark.read.schema("vec_id long, links long, linked_to long").parquet(folder)
    components = connected_components(links.select("vec_id", "linked_to")).withColumnRenamed("node", "vec_id")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links")).join(components, "vec_id")
    component = F.coalesce("component", "vec_id")
    return all_ids.join(counts, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
