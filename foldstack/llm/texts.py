"""Shared text helpers: bounded Arrow batches, byte words and shingle hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.session import work_path

MAX_BATCH_ROWS = 1000
MAX_BATCH_BYTES = 32 << 20
# Rows of identifiers and numbers that are sent to every task instead of shuffling texts.
BROADCAST_ROWS = 500_000

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = 0x9E3779B97F4A7C15


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch limits where they are higher.

    A batch of ten thousand long documents would not fit a Python worker.
    """
    rows = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000"))
    if rows <= 0 or rows > MAX_BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(MAX_BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(MAX_BATCH_BYTES))


def stored_for_join(rows: DataFrame) -> DataFrame:
    """``rows``, narrow ones, written down and marked for broadcast if they are few.

    Beyond ``BROADCAST_ROWS`` the texts that they are joined with are shuffled.
    """
    path = work_path(rows.sparkSession, "join-side")
    rows.write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]],
                                                  Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with batches small enough for very long texts."""
    limit_batches(df.sparkSession)
    return df.mapInArrow(function, schema)


def byte_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, remembered for at most ``limit`` words."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes | str) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= self.limit:
            self.clear()
        if len(word) <= 40:
            self[word] = value
        return value

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for place in range(size):
        factor = np.uint64(pow(_STEP, place + 1, 1 << 64))
        total = total + hashes[place:place + count] * factor
    return np.unique(mix(total))
