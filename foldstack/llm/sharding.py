"""Documents dealt to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; no table of ranges is
kept.  When a shard is appended, the rows that move all go to the new one, and only its
fair share of them moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldstack.llm.texts import map_batches, stored_for_join
from foldstack.session import work_path

_FACTOR = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every 64-bit key: each key jumps ahead until it would pass the last shard."""
    shard = np.zeros(len(keys), np.int64)
    moving, key, ahead = np.arange(len(keys)), keys.astype(np.uint64), shard.copy()
    while len(moving):
        shard[moving] = ahead
        key = key * _FACTOR + np.uint64(1)
        ahead = ((ahead + 1) * (2.0 ** 31 / ((key >> np.uint64(33)) + 1.0))).astype(np.int64)
        on = ahead < shards
        moving, key, ahead = moving[on], key[on], ahead[on]
    return shard


def _hashed_key(id_col: str, text_col: str) -> Column:
    """A 64-bit hash of the key as text, so that it is the same for every integer type."""
    key = F.xxhash64(F.col(id_col).cast("string"))
    return F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(key)


def shard_column(shards: int, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The shard of each row, from 0; a row without a key is placed by its text."""
    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards), dtype="int32")

    return shard(_hashed_key(id_col, text_col))


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write whole rows to one folder per shard, ``shard=0`` and so on, without a shuffle.

    An input column named ``shard`` is replaced.
    """
    (docs.withColumn("shard", shard_column(shards, id_col, text_col))
     .write.partitionBy("shard").parquet(path))


def shard_manifest(docs: DataFrame, shards: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: where it lies, and where it would lie with one shard more.

    ``size`` is the text's UTF-8 bytes and one, ``text_crc32`` its checksum; a null text
    counts as empty.  ``slot`` numbers the rows of a shard from 0 without gaps.  Repeated
    rows get slots of their own, an empty table gives no rows, and other columns are
    ignored, whatever their names.

    Tasks number their own rows; counts per task then give each its first slot.  So no
    shard passes through one task, however few shards there are.  The numbered rows are
    written to the shared checkpoint folder, which keeps slots when an executor is lost.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, filled = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            keys = batch.column(3).to_numpy(zero_copy_only=False)
            shard = jump_hash(keys, shards)
            slot = np.empty(len(keys), np.int64)
            for place in np.unique(shard):
                rows = np.flatnonzero(shard == place)
                slot[rows] = filled[place] + np.arange(len(rows))
                filled[place] += len(rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(shard.astype(np.int32)), pa.array(slot),
                 pa.array(jump_hash(keys, shards + 1).astype(np.int32)),
                 pa.array(np.full(len(keys), task, np.int32))],
                names=["id", "size", "text_crc32", "shard", "slot", "grown_shard", "task"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"),
                       (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), _hashed_key(id_col, text_col).alias("key"))
    id_type = rows.schema["id"].dataType.simpleString()
    path = work_path(docs.sparkSession, "shards")
    map_batches(rows, number, f"id {id_type}, size long, text_crc32 long, shard int, slot long,"
                              " grown_shard int, task int").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy("shard", "task").count()
              .select("shard", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    return (rows.join(stored_for_join(firsts), ["shard", "task"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("slot") + F.col("first")).alias("slot"), "grown_shard"))
