"""Packing documents into fixed-length training sequences.

Bounded-space online packing: a task keeps a fixed number of open windows.  A
document's full windows are cut off first and leave at once; its remainder goes
to the open window it fills best.  When none has room, the fullest window is
emitted and a new one opens.  Windows still open when a task ends are merged in
later, much smaller rounds.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from foldstack.llm.texts import map_batches
from foldstack.session import work_path

OPEN_WINDOWS = 64
# Open windows of earlier tasks that one task of the merging round takes.
MERGED_WINDOWS = 16_384

# The word split of byte-level vocabularies.
_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters that versions of Unicode may class differently; their texts take the slow way.
_UNSETTLED = re.compile("[^\0-\u052f\u2000-\u206f\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")


class TokenBytes:
    """Token ids of a text as little-endian 32-bit bytes.

    A byte-level vocabulary whose merges are in the order of their ids says all that a
    faster encoder needs to give the same ids.
    """

    def __init__(self, tokenizer_file: str):
        self.library = Tokenizer.from_file(tokenizer_file)
        self.marks = [x.content for x in self.library.get_added_tokens_decoder().values()]
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        self.fast = None
        if merged == sorted(merged):
            # Printable bytes stand for themselves, the others for code points from 256 on.
            printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
            others = [x for x in range(256) if x not in printable]
            letters = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}
            ranks = {bytes(map(letters.get, token)): rank for token, rank in model["vocab"].items()
                     if token not in self.marks}
            self.fast = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks,
                                          special_tokens={})

    def of(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.fast and not _UNSETTLED.search(text) and not any(x in text for x in self.marks):
            ids = self.fast.encode_ordinary(text)
        else:
            ids = self.library.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _token_bytes(tokenizer_file: str) -> TokenBytes:
    return TokenBytes(tokenizer_file)


class OpenWindows:
    """At most ``count`` windows with room left, found by best fit."""

    def __init__(self, size: int, count: int):
        self.size, self.count = size, count
        self.room: list[tuple[int, int]] = []  # (room left, window), ascending
        self.opened = 0

    def new(self) -> int:
        self.opened += 1
        return self.opened - 1

    def place(self, length: int) -> tuple[int, int]:
        """Window and offset for a piece; may emit the fullest open window."""
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            room, window = self.room.pop(at)
        else:
            if len(self.room) >= self.count:
                self.room.pop(0)
            room, window = self.size, self.new()
        if room > length:
            insort(self.room, (room - length, window))
        return window, self.size - room


PIECES = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long,"
          " sequence_id long, offset long, open boolean")


def pack(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 0,
         open_windows: int = OPEN_WINDOWS, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its sequence and offset there.

    A document is its token ids and ``end_id``; a null or empty text is the end id
    alone.  Every id lies in exactly one piece, and a sequence's pieces follow each
    other without gaps.  Repeated rows are packed as separate documents.  Columns
    other than the two named are ignored.  The first round is written to the shared
    checkpoint folder, so a lost executor never leads to a second, different packing.
    """
    spark = docs.sparkSession

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _token_bytes(tokenizer_file)
        windows = OpenWindows(size, open_windows)
        task = TaskContext.get().partitionId() << 36
        end = np.array([end_id], "<u4").tobytes()
        held: dict[int, list[tuple]] = {}  # pieces of windows that are still open
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.of(text.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    length = min(size, total - start)
                    window, offset = (windows.place(length) if length < size
                                      else (windows.new(), 0))
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    piece = (key, start, length, crc, total, task + window, offset)
                    if length < size:
                        held.setdefault(window, []).append(piece)
                    else:
                        out.append((*piece, False))
            still = {window for _, window in windows.room}
            for window in [x for x in held if x not in still]:
                out += [(*piece, False) for piece in held.pop(window)]
            yield _rows(out)
        yield _rows([(*piece, True) for pieces in held.values() for piece in pieces])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 8
        types = [arrow_id, *[pa.int64()] * 6, pa.bool_()]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                 "offset", "open"]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(columns, types)], names=names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType
    arrow_id = to_arrow_type(id_type)
    path = work_path(spark, "packing")
    map_batches(rows, first_round,
                PIECES.format(id=id_type.simpleString())).write.parquet(path)
    pieces = spark.read.parquet(path)
    merged = merge_windows(pieces.filter("open").groupBy("sequence_id")
                           .agg(F.sum("length").alias("filled")), size, open_windows)
    moved = (pieces.filter("open").join(merged, "sequence_id")
             .withColumn("sequence_id", F.col("merged_id"))
             .withColumn("offset", F.col("offset") + F.col("shift")))
    columns = [c for c in pieces.columns if c != "open"]
    return (pieces.filter("NOT open").select(columns).unionByName(moved.select(columns))
            .withColumnRenamed("doc_id", id_col))


def merge_windows(left_over: DataFrame, size: int, open_windows: int) -> DataFrame:
    """Pack partly filled windows together: ``sequence_id, merged_id, shift``.

    A task takes about ``MERGED_WINDOWS`` of them, so the padding that is left is
    at most ``open_windows`` windows in so many.
    """
    spark = left_over.sparkSession
    path = work_path(spark, "packing-open")
    left_over.write.parquet(path)
    left_over = spark.read.parquet(path)
    tasks = 1 + left_over.count() // MERGED_WINDOWS

    def later_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [x for batch in batches
                for x in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())]
        windows, heads, out = OpenWindows(size, open_windows), {}, []
        for filled, sequence in sorted(rows, reverse=True):
            window, shift = windows.place(filled)
            out.append((sequence, heads.setdefault(window, sequence), shift))
        columns = list(zip(*out)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                         names=["sequence_id", "merged_id", "shift"])

    return (left_over.repartition(tasks, "sequence_id")
            .mapInArrow(later_round, "sequence_id long, merged_id long, shift long"))
