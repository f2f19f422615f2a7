"""Near-duplicate vectors found with an inverted multi-index.

Each half of a unit vector has a codebook of its own; the pairs of their words form a
grid of cells.  A vector is filed under the cell of its nearest words.  A search
visits cells in the order in which a near neighbour is likely to lie there, until the
target recall is reached, and verifies what it finds by the exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from foldstack.llm.components import connected_components, join_groups
from foldstack.session import work_path

# Distinct vectors that the codebooks are fitted on.
MAX_SAMPLE = 20_000
# Vectors that a cell holds on average; the codebooks grow with the table.
CELL_VECTORS = 64
MAX_WORDS = 512
TARGET_RECALL = 0.995
# Vectors of a cell that are compared in one block.
BLOCK_VECTORS = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, words: int, random: np.random.Generator) -> np.ndarray:
    """Centres of ``words`` clusters by Lloyd's iterations."""
    centres = points[random.permutation(len(points))[:words]]
    for _ in range(10):
        nearest = distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return ((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1))


class MultiIndex:
    """Codebooks of both halves and the reach that gives the target recall."""

    def __init__(self, sample: np.ndarray, words: int, similarity: float):
        random = np.random.default_rng(7)
        self.split = sample.shape[1] // 2
        self.books = [codebook(half, min(words, len(sample)), random) for half in self.halves(sample)]
        self.gaps = [np.sqrt(np.maximum(distances(book, book), 1e-12)) for book in self.books]
        # Near neighbours at the least similarity, in directions that the data vary in.
        others = sample[random.permutation(len(sample))] + random.normal(0, 1e-3, sample.shape)
        others -= (others * sample).sum(1, keepdims=True) * sample
        others /= np.maximum(np.linalg.norm(others, axis=1, keepdims=True), 1e-12)
        near = similarity * sample + np.sqrt(1 - similarity ** 2) * others
        cells = [distances(half, book).argmin(1) for half, book in zip(self.halves(near), self.books)]
        costs = [cost[np.arange(len(sample)), cell] for cost, cell in zip(self.costs(sample), cells)]
        self.reach = float(np.quantile(costs[0] + costs[1], TARGET_RECALL))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.split], vectors[:, self.split:]

    def costs(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each half to the region of each word; 0 for its own."""
        out = []
        for half, book, gaps in zip(self.halves(vectors), self.books, self.gaps):
            far = distances(half, book)
            own = far.argmin(1)
            beyond = (far - far[np.arange(len(far)), own][:, None]) / (2 * gaps[own])
            beyond[np.arange(len(far)), own] = 0
            out.append(beyond ** 2)
        return out

    def visits(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Cells to visit for each vector, nearest first; the first is its own.

        A multi-sequence traversal: both halves' words are sorted by cost, and only
        pairs whose sum is within reach are combined.
        """
        cells = []
        for first, second in zip(*self.costs(vectors)):
            rows, columns = (np.flatnonzero(c <= self.reach) for c in (first, second))
            total = first[rows][:, None] + second[columns]
            i, j = np.nonzero(total <= self.reach)
            order = np.argsort(total[i, j], kind="stable")
            cells.append((rows[i] * len(self.books[1]) + columns[j])[order])
        return cells


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _verify(similarity: float, id_type: pa.DataType):
    """Exact comparison of the vectors that ask with those filed in a block."""
    def compare(table: pa.Table) -> pa.Table:
        ids, codes = np.unique(table["id"].to_numpy(), return_inverse=True)
        vectors, copies = unit(_matrix(table["vector"])), table["copies"].to_numpy()
        asks = table["asks"].to_numpy(zero_copy_only=False)
        filed, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(asking), 1024):
            part = asking[at:at + 1024]
            near = vectors[part] @ vectors[filed].T >= similarity
            near &= codes[part][:, None] > codes[filed]  # each pair is looked for once
            i, j = np.nonzero(near)
            a, b = part[i], filed[j]
            links += np.bincount(codes[a], copies[b], len(ids)).astype(np.int64)
            links += np.bincount(codes[b], copies[a], len(ids)).astype(np.int64)
            group = join_groups(group, codes[a], codes[b])
        linked = np.flatnonzero(links)
        return pa.table({"id": pa.array(ids[linked], id_type), "links": links[linked],
                         "root": pa.array(ids[group[linked]], id_type)})
    return compare


def near_vectors(vectors: DataFrame, similarity: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per row: identifier, ``n_links``, ``component_id`` and ``kept``.

    Vectors are compared where labels and lengths are equal.  ``n_links`` counts the
    other vectors whose cosine is at least ``similarity``, ``component_id`` is the
    smallest identifier that links reach, ``kept`` marks the row that has it.  Null
    labels, and vectors that are null, empty, zero or have null or non-finite parts,
    link with nothing.  Equal vectors are compared once and counted as often as they
    occur.  Other columns are ignored, whatever their names.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    sound = (F.col("label").isNotNull() & F.col("id").isNotNull() & (F.size("vector") > 0)
             & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & F.exists("vector", lambda x: x != 0))
    keys = ["label", "length", "hash", "hash2"]
    hashed = rows.filter(sound).withColumns({
        "length": F.size("vector"), "hash": F.xxhash64("vector"),
        "hash2": F.xxhash64(F.lit(1), F.reverse("vector"))})
    first = hashed.groupBy(*keys).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    members_path, path = work_path(spark, "vector-copies"), work_path(spark, "vectors")
    hashed.select("id", *keys).join(first, keys).select("id", "first", "copies").write.parquet(members_path)
    members = spark.read.parquet(members_path)
    (rows.join(members.filter("id = first").dropDuplicates(["id"]).drop("first"), "id")
     .dropDuplicates(["id"]).withColumn("length", F.size("vector")).write.parquet(path))
    distinct = spark.read.parquet(path)

    id_type = rows.schema["id"].dataType
    found = None
    for length, count, labels in (distinct.groupBy("length")
                                  .agg(F.count("*"), F.countDistinct("label")).collect()):
        part = _links(distinct.filter(F.col("length") == length), count, labels, similarity,
                      id_type.simpleString(), to_arrow_type(id_type), spark)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    path = work_path(spark, "vector-links")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))
                                  .union(members.select("id", "first")))
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    counted = (members.join(links, "first", "left").dropDuplicates(["id"])
               .select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    component = F.coalesce("component", "id")
    return (rows.select("id").join(counted, "id", "left")
            .join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def _links(distinct: DataFrame, count: int, labels: int, similarity: float, id_type: str,
           arrow_type: pa.DataType, spark) -> DataFrame:
    """``id, links, root`` from every block in which a vector has near neighbours."""
    sample = (distinct.orderBy(F.xxhash64("id")).limit(MAX_SAMPLE).select("vector").toArrow())
    words = int(np.clip(np.sqrt(count / labels / CELL_VECTORS), 1, MAX_WORDS))
    index = MultiIndex(unit(_matrix(sample["vector"])), words, similarity)

    @F.arrow_udf("array<int>")
    def visits(vectors: pa.Array) -> pa.Array:
        cells = index.visits(unit(_matrix(vectors)))
        return pa.array([c.astype(np.int32) for c in cells], pa.list_(pa.int32()))

    path = work_path(spark, "vector-cells")
    (distinct.select("id", "label", "vector", "copies", visits.asNondeterministic()("vector").alias("cells"))
     .write.parquet(path))
    placed = spark.read.parquet(path).withColumn("cell", F.col("cells")[0])
    sizes = (placed.groupBy("label", "cell").count()
             .select("label", "cell", (1 + F.floor(F.col("count") / BLOCK_VECTORS)).alias("blocks")))
    # A large cell becomes a grid of blocks: filed vectors by row, asking ones by column.
    own = F.array(F.pmod(F.xxhash64("id"), "blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    columns = ["label", "cell", "id", "vector", "copies"]
    filed = (placed.select(columns).join(sizes, ["label", "cell"])
             .select(*columns, F.lit(False).alias("asks"), F.explode(own).alias("row"), every.alias("columns"))
             .withColumn("column", F.explode("columns")).drop("columns"))
    asking = (placed.withColumn("cell", F.explode("cells")).select(columns).join(sizes, ["label", "cell"])
              .select(*columns, F.lit(True).alias("asks"), F.explode(every).alias("row"), own[0].alias("column")))
    return (filed.unionByName(asking).groupBy("label", "cell", "row", "column")
            .applyInArrow(_verify(similarity, arrow_type), f"id {id_type}, links long, root {id_type}"))
