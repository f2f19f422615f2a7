"""Ranked lexical search without random access (NRA).

Documents are searched a segment at a time.  For every term a segment has a list of
documents in falling order of what the term adds to their scores.  A search reads the lists
of its terms side by side from the top.  What was read bounds each document's score from
below; what the unread rests could still add bounds it from above.  Reading goes on until
every document that could be among the best has its exact score.  The best of all segments
are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldstack.llm.texts import map_batches
from foldstack.session import work_path

# Searches that are answered in one pass over the documents, by the bytes of their texts.
BLOCK_BYTES = 8 << 20
# Words of documents that a task searches at once.
SEGMENT_WORDS = 4_000_000
# Items that a search first reads of each list; every later step reads twice as many.
FIRST_READ = 512
# Strength of term repetition (in tenths) and of document length (in percent).
K1_TENTHS, B_PERCENT = 12, 25

_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_BYTES = bytes(x if x >= 128 or x in _LETTERS else 32 for x in bytes(range(256)).lower())
_DOCS, _WORDS = -1, -2


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return text.translate(_BYTES).split()


class _Vocabulary(dict):
    """Numbers of the searched terms; ``NOT_SEARCHED`` for all others."""
    NOT_SEARCHED = -1

    def __missing__(self, term: bytes) -> int:
        return self.NOT_SEARCHED


def resolve(lists: Sequence[tuple[np.ndarray, np.ndarray]], n_docs: int, count: int,
            floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents with their exact scores, among them the ``count`` best and all ties.

    Each list holds documents and what its term adds to them, largest first.  Documents that
    cannot reach ``floor`` may be left out.
    """
    lower = np.zeros(n_docs, np.int64)
    done, step = 0, FIRST_READ
    while True:
        end = done + step
        tails = [int(gains[end]) if end < len(gains) else 0 for _, gains in lists]
        rest = sum(tails)
        counted = np.zeros(n_docs, np.int64)  # tails of lists in which the document was read
        for (docs, gains), tail in zip(lists, tails):
            lower[docs[done:end]] += gains[done:end]
            if tail:
                counted[docs[:end]] += tail
        bar = floor
        if n_docs > count:
            bar = max(bar, int(np.partition(lower, n_docs - count)[n_docs - count]))
        able = np.flatnonzero(lower + rest - counted >= max(bar, 1))
        if (counted[able] == rest).all():
            return able, lower[able]
        done, step = end, 2 * step


class _Segment:
    """Term lists of the documents that a task has gathered."""

    def __init__(self, ids: pa.Array, lengths: np.ndarray, words: np.ndarray, sizes: np.ndarray,
                 n_terms: int, n_docs: int, n_words: int):
        self.ids = ids
        docs = np.repeat(np.arange(len(sizes)), sizes)
        pairs, tf = np.unique(docs * n_terms + words, return_counts=True)
        docs, term = pairs // n_terms, pairs % n_terms
        norm = 100 - B_PERCENT + (B_PERCENT * lengths * n_docs) // max(n_words, 1)
        gain = (1_000_000_000 * tf) // (1000 * tf + K1_TENTHS * norm[docs])
        order = np.lexsort((-gain, term))
        self.docs, self.gain = docs[order], gain[order]
        self.ends = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, search: list[tuple[int, int]], count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``count`` documents and scores for terms with their weights."""
        lists = []
        for term, weight in search:
            part = slice(self.ends[term], self.ends[term + 1])
            if weight and part.start < part.stop:
                lists.append((self.docs[part], weight * self.gain[part]))
        docs, scores = resolve(lists, len(self.ids), count, floor) if lists else (np.empty(0, int),) * 2
        if len(docs) > count:
            rank = np.empty(len(self.ids), np.int64)
            rank[pc.sort_indices(self.ids, null_placement="at_start").to_numpy()] = np.arange(len(rank))
            order = np.lexsort((rank[docs], -scores))[:count]
            docs, scores = docs[order], scores[order]
        return docs, scores


def _gathered(batches: Iterator[pa.RecordBatch], vocabulary: _Vocabulary) -> Iterator[tuple]:
    """Segments of documents: identifiers, lengths, searched words, and their number for each."""
    ids, lengths, words, sizes, size = [], [], [], [], 0
    for batch in batches:
        ids.append(batch.column(0))
        for text in batch.column(1):
            found = terms(text.as_py() or b"")
            codes = np.fromiter(map(vocabulary.__getitem__, found), np.int64, len(found))
            codes = codes[codes >= 0]
            lengths.append(len(found))
            words.append(codes)
            sizes.append(len(codes))
            size += len(found)
        if size >= SEGMENT_WORDS:
            yield pa.concat_arrays(ids), np.array(lengths), np.concatenate(words), np.array(sizes)
            ids, lengths, words, sizes, size = [], [], [], [], 0
    if lengths:
        yield pa.concat_arrays(ids), np.array(lengths), np.concatenate(words), np.array(sizes)


def _counts(docs: DataFrame, vocabulary: _Vocabulary) -> dict[int, int]:
    """Documents that hold each searched term, and the number of all documents and words."""
    n_terms = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_words = np.zeros(n_terms, np.int64), 0, 0
        for ids, lengths, words, sizes in _gathered(batches, vocabulary):
            pairs = np.unique(np.repeat(np.arange(len(ids)), sizes) * n_terms + words)
            held += np.bincount(pairs % n_terms, minlength=n_terms)
            n_docs += int((lengths > 0).sum())
            n_words += int(lengths.sum())
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([_DOCS, _WORDS, *term.tolist()], pa.int64()),
             pa.array([n_docs, n_words, *held[term].tolist()], pa.int64())], names=["term", "n"])

    counted = map_batches(docs, count, "term long, n long").groupBy("term").agg(F.sum("n"))
    return dict(map(tuple, counted.collect()))


def _search_block(docs: DataFrame, texts: list[bytes], count: int) -> DataFrame:
    """``item, doc, score``: the best documents of every task for the texts of one block."""
    found = [terms(text) for text in texts]
    vocabulary = _Vocabulary({t: i for i, t in enumerate(dict.fromkeys(t for x in found for t in x))})
    totals = _counts(docs, vocabulary)
    n_docs, n_words = totals.get(_DOCS, 0), totals.get(_WORDS, 0)
    searches = []
    for words in found:
        codes, repeats = np.unique([vocabulary[w] for w in words], return_counts=True)
        searches.append([(int(code), int(times) * math.floor(
            1000 * math.log((2 * n_docs + 2) / (2 * totals.get(int(code), 0) + 1))))
            for code, times in zip(codes, repeats)])
    n_terms, id_type = len(vocabulary), docs.schema["doc"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = [[0] * count for _ in searches]  # the best scores so far, in rising order
        for ids, lengths, words, sizes in _gathered(batches, vocabulary):
            segment = _Segment(ids, lengths, words, sizes, n_terms, n_docs, n_words)
            items, places, scores = [], [], []
            for item, weights in enumerate(searches):
                best, score = segment.best(weights, count, floors[item][0])
                floors[item] = sorted([*floors[item], *score.tolist()])[-count:]
                items.append(np.full(len(best), item))
                places.append(best)
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(items), pa.int32()), ids.take(pa.array(np.concatenate(places))),
                 pa.array(np.concatenate(scores), pa.int64())], names=["item", "doc", "score"])

    return map_batches(docs, search, f"item int, doc {id_type}, score long")


def search_documents(docs: DataFrame, items: DataFrame, count: int = 20, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id",
                     item_text_col: str = "text") -> DataFrame:
    """The ``count`` documents that score highest for every item: item, rank, document, score.

    A term adds more the rarer it is, the oftener the document has it and the shorter the
    document is; terms that an item repeats add again.  Only documents with a score above 0
    are ranked, equal scores by rising identifier, so null and empty texts never appear.
    Repeated documents are ranked each, repeated items once; items that share an identifier
    but not a text get ranks of their own.  Empty tables give no rows.  Other columns are
    ignored, whatever their names.

    Items are searched in blocks of about ``BLOCK_BYTES`` of text.  Only one block at a time
    is on the driver; each takes two passes over the documents, without a shuffle of texts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").cast("binary").alias("text"))
    root = work_path(spark, "search")
    (items.select(F.col(item_col).alias("key"), F.col(item_text_col).cast("string").cast("binary").alias("text"))
     .filter(F.length("text") > 0).distinct().write.parquet(f"{root}/items"))
    items = spark.read.parquet(f"{root}/items")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES
    key, doc = (frame.schema[name].dataType.simpleString() for frame, name in ((items, "key"), (docs, "doc")))
    found = spark.createDataFrame([], f"key {key}, rank int, doc {doc}, score long")
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).collect()
        rows = [row for row in rows if terms(row.text)]
        if not rows:
            continue
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        best = (_search_block(docs, [row.text for row in rows], count)
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count))
        names = spark.createDataFrame([(i, row.key) for i, row in enumerate(rows)], f"item int, key {key}")
        path = f"{root}/found/block={block}"
        best.join(F.broadcast(names), "item").select("key", "rank", "doc", "score").write.parquet(path)
        found = found.union(spark.read.parquet(path))
    return found.select(F.col("key").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
