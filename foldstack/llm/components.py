"""Connected components of a distributed set of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstack.session import work_path

# One task finishes the groups when no more links than this are left (16 MB).
ONE_TASK_LINKS = 1_000_000


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked places; a group is named by its smallest place."""
    while True:
        left, right = group[a], group[b]
        apart = left != right
        if not apart.any():
            return group
        np.minimum.at(group, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (group[group] != group).any():
            group = group[group]


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's links as one link from each node to the smallest it reaches."""
    held = [batch for batch in batches if batch.num_rows]
    if held:
        table = pa.Table.from_batches(held)
        nodes, places = np.unique(np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]),
                                  return_inverse=True)
        group = join_groups(np.arange(len(nodes)), *np.split(places, 2))
        kind = table.schema.field("a").type
        yield from pa.table({"a": pa.array(nodes, kind), "b": pa.array(nodes[group], kind)}).to_batches()


def _stored(df: DataFrame) -> DataFrame:
    path = work_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _tie_to_least(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step: neighbours are tied to the smallest one."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = (both.join(least, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
    least = tied.groupBy("a").agg(F.min("b").alias("least"))
    return (tied.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"),
                                         F.col("least").alias("b")).filter("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, no nulls).

    ``component`` is the smallest node that can be reached.  Every task first reduces
    its own links to a forest.  Up to ``ONE_TASK_LINKS`` of what is left are finished
    by one task.  More are tied into stars in rounds, whose number grows with the
    logarithm of the longest path.  Results between go to the shared checkpoint folder.
    """
    kind = links.schema["a"].dataType.simpleString()
    schema = f"a {kind}, b {kind}"
    left = _stored(links.mapInArrow(forest, schema).filter("a != b"))
    if left.count() <= ONE_TASK_LINKS:
        return _stored(left.repartition(1).mapInArrow(forest, schema)).toDF("node", "component")
    state = None
    while True:
        left = _stored(_tie_to_least(left))
        now = left.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (left.groupBy("a").agg(F.min("b").alias("component"))
                    .union(left.select("b", "b").distinct()).toDF("node", "component"))
        state = now
