"""Frequent phrases and collocations, mined with relations of occurrences.

Each level keeps a stored relation of where its frequent phrases occur, in the order of the
text.  Two phrases of k words that start at adjacent places make one of k + 1 words: the
relation is merged with itself, one place further on.  The new phrases are counted as groups,
and only places of frequent ones are kept to be extended again, since no part of a frequent
phrase is rarer than the phrase.

Places are kept by a bitmap of the frequent phrases.  Its size is fixed, so it can go to every
task.  It keeps some rare phrases too, but counts are exact and leave those out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldstack.llm.texts import map_batches
from foldstack.session import work_path

# Words that a task gathers before it stores them, as one run for each group.
RUN_WORDS = 2_500_000
# Runs in a stored file.  A file's rows are held in memory together while it is written and
# read, and runs are large, so long files would take more room the more text a task has.
RUNS_PER_FILE = 4
# Counted phrases travel in bundles, as single rows would take twice the room.  There are as many
# for each task, but never fewer than the least.
TASK_BUNDLES, LEAST_BUNDLES = 4, 1024
# Places in the bitmap of frequent phrases: 4 MB, a power of two.
FILTER_BITS = 1 << 25
# Bits in a row of Spark's bitmaps.
_ROW_BITS = 32768
NOWHERE = -1

# One row for each run of text.  `codes` has the number in `phrases` of the phrase that starts at
# each place, and NOWHERE between places that are not adjacent.
RELATION = "grp string, codes array<int>, phrases array<binary>"

_BREAK = b"."
_BYTES = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" " + _BREAK * 9)


class _Codes(dict):
    """Numbers words from 0 in the order in which they first come."""

    def __init__(self):
        super().__init__({_BREAK: NOWHERE})

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self) - 1
        return code


def _run(group: str, codes: np.ndarray, phrases: pa.Array) -> pa.RecordBatch:
    ends = pa.array([0, len(phrases)], pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([group], pa.string()), pa.array([codes], pa.list_(pa.int32())),
         pa.ListArray.from_arrays(ends, phrases)], names=["grp", "codes", "phrases"])


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of all words."""
    held: dict[str, tuple[_Codes, list[np.ndarray]]] = {}
    size = 0

    def stored() -> Iterator[pa.RecordBatch]:
        for group, (words, places) in held.items():
            del words[_BREAK]
            yield _run(group, np.concatenate(places), pa.array(words, pa.binary()))
        held.clear()

    for batch in batches:
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            tokens = text.as_py().lower().translate(_BYTES).replace(_BREAK, b" . ").split()
            if tokens:
                tokens.append(_BREAK)
                words, places = held.setdefault(group, (_Codes(), []))
                places.append(np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens)))
                size += len(tokens)
            if size >= RUN_WORDS:
                yield from stored()
                size = 0
    yield from stored()


def _merged(codes: np.ndarray, phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places where one phrase starts next to another, and the pair there as one number."""
    starts = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    return starts, codes[starts].astype(np.int64) * len(phrases) + codes[starts + 1]


def _texts(pairs: np.ndarray, phrases: pa.Array) -> pa.Array:
    """The phrases one word longer that pairs of adjacent ones make."""
    first, second = np.divmod(pairs, max(len(phrases), 1))
    lasts = pa.array([p.rpartition(b" ")[2] for p in phrases.to_pylist()], pa.binary())
    return pc.binary_join_element_wise(phrases.take(pa.array(first)), lasts.take(pa.array(second)), b" ")


def _hashes(phrases: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(p, 42) for p in phrases.to_pylist()], np.uint64)


def _pair_hashes(hashes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of longer phrases, by those of the two phrases that make them."""
    return hashes[first] ^ (hashes[second] << np.uint64(1))


def _counted(words: int, bundles: int):
    """Counts phrases of ``words`` words in each run of the relation below.

    A phrase's bundle follows from its text, so all its counts meet in one place.  Phrases with
    the same beginning are dealt to a sixteenth of the bundles: few enough to lie side by side
    there, which packs them well, and enough to part those with a very common beginning.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, codes, phrases in zip(*batch.columns):
                codes, texts = codes.values.to_numpy(), phrases.values
                if words == 1:
                    counts = np.bincount(codes[codes >= 0], minlength=len(texts))
                    bundle = _hashes(texts)
                else:
                    pairs, counts = np.unique(_merged(codes, texts)[1], return_counts=True)
                    hashes, (first, second) = _hashes(texts), np.divmod(pairs, max(len(texts), 1))
                    bundle = hashes[first] + hashes[second] % np.uint64(bundles // 16)
                    texts = _texts(pairs, texts)
                bundle = (bundle % np.uint64(bundles)).astype(np.int32)
                order = np.argsort(bundle, kind="stable")
                numbers, starts = np.unique(bundle[order], return_index=True)
                ends = pa.array([*starts, len(order)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group.as_py()] * len(numbers), pa.string()), pa.array(numbers),
                     pc.binary_join(pa.ListArray.from_arrays(ends, texts.take(pa.array(order))), b"\n"),
                     pa.ListArray.from_arrays(ends, pa.array(counts[order], pa.int32()))],
                    names=["grp", "bundle", "phrases", "counts"])
    return count


def _phrase_counts(relation: DataFrame, words: int) -> DataFrame:
    """``grp, phrase, n`` for all candidates of ``words`` words."""
    bundles = max(LEAST_BUNDLES, TASK_BUNDLES * relation.rdd.getNumPartitions())
    counted = map_batches(relation, _counted(words, bundles),
                          "grp string, bundle int, phrases binary, counts array<int>")
    pairs = F.arrays_zip(F.split(F.col("phrases").cast("string"), "\n"), F.col("counts"))
    return (counted.repartition("bundle").select("bundle", "grp", F.inline(pairs))
            .toDF("bundle", "grp", "phrase", "n").groupBy("bundle", "grp", "phrase")
            .agg(F.sum("n").alias("n")).drop("bundle"))


def _frequent_bits(frequent: DataFrame, words: int) -> bytes:
    """A bitmap with a bit for every frequent phrase, found by the hashes of its two ends."""
    place = F.xxhash64("phrase")
    if words > 1:
        parts = F.split("phrase", " ")
        place = F.xxhash64(_part(parts, 1, words - 1)).bitwiseXOR(
            F.shiftleft(F.xxhash64(_part(parts, 2, words - 1)), 1))
    place = place.bitwiseAND(FILTER_BITS - 1) + 1
    rows = (frequent.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bitmap = bytearray(FILTER_BITS // 8)
    for row in rows:
        start = (row["row"] - 1) * _ROW_BITS // 8
        bitmap[start:start + len(row["bits"])] = row["bits"]
    return bytes(bitmap)


def _kept(words: int, bitmap: bytes):
    """The relation of phrases of ``words`` words that have a bit, from the one below."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            for group, codes, phrases in zip(*batch.columns):
                codes, texts = codes.values.to_numpy(), phrases.values
                hashes = _hashes(texts)
                if words == 1:
                    starts = np.flatnonzero(codes >= 0)
                    pairs, place = codes[starts], hashes[codes[starts]]
                else:
                    starts, pairs = _merged(codes, texts)
                    place = _pair_hashes(hashes, codes[starts], codes[starts + 1])
                place = (place & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                good = (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                if not good.any():
                    continue
                pairs, code = np.unique(pairs[good], return_inverse=True)
                kept = np.full(len(codes) + 1, NOWHERE, np.int32)
                kept[starts[good]] = code
                kept = kept[(kept >= 0) | (np.roll(kept, 1) >= 0)]  # one NOWHERE parts as well as many
                yield _run(group.as_py(), kept, texts.take(pa.array(pairs)) if words == 1 else _texts(pairs, texts))
    return keep


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5,
                     group_col: str = "lang", text_col: str = "text",
                     no_group: str = "und") -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``max_words`` words that occur ``min_count`` times or more in a group.

    Returns ``grp, phrase, words, n`` and, for every group with words, ``grp, total``: all
    its words.  A-Z count as a-z; ``. , ; : ! ?`` and line ends part pieces that no phrase
    crosses; spaces and tabs part words.  Overlapping occurrences all count.  Null texts are
    empty, a null group is ``no_group``, repeated rows count again, and an empty table gives
    none.  Relations and counts are stored in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit(no_group)).alias("grp"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    root = work_path(spark, "phrases")
    relation = map_batches(rows, _word_runs, RELATION)
    for words in range(1, max_words + 1):
        relation.write.options(compression="zstd", maxRecordsPerFile=RUNS_PER_FILE).parquet(f"{root}/relation-{words}")
        relation = spark.read.parquet(f"{root}/relation-{words}")
        if words == 1:
            size = F.size(F.filter("codes", lambda code: code >= 0))
            (relation.groupBy("grp").agg(F.sum(size.cast("long")).alias("total")).filter("total > 0")
             .write.parquet(f"{root}/totals"))
        (_phrase_counts(relation, words).filter(F.col("n") >= min_count)
         .write.parquet(f"{root}/frequent/words={words}"))
        frequent = spark.read.parquet(f"{root}/frequent/words={words}")
        if words == max_words or frequent.isEmpty():
            break
        relation = map_batches(relation, _kept(words, _frequent_bits(frequent, words)), RELATION)
    return (spark.read.parquet(f"{root}/frequent").select("grp", "phrase", "words", "n"),
            spark.read.parquet(f"{root}/totals"))


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _whole(name: str) -> Column:
    return F.col(name).cast("decimal(20,0)")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5,
                 covered_percent: int = 100, group_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """Frequent phrases of two words or more, with how much oftener they occur than by chance.

    Columns ``grp, phrase, a, l, r, n, score``.  A phrase that occurs ``a`` times is cut in
    two parts, which occur ``l`` and ``r`` times among the group's ``n`` words, and scores
    1000 * a * n / (l * r), rounded down; the cut with the lowest score counts, the first of
    equals.  A phrase inside a longer one that has ``covered_percent`` or more of its
    occurrences is left out.  Odd rows are treated as by :func:`frequent_phrases`.
    """
    frequent, totals = frequent_phrases(docs, min_count, max_words, group_col, text_col)
    phrases = frequent.filter("words > 1").withColumn("w", F.split("phrase", " "))
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1),
                                 lambda start: _part(F.col("w"), start, size)))))
    covering = (phrases.filter("words > 2").select("grp", inner.alias("phrase"), F.col("n").alias("longer"))
                .groupBy("grp", "phrase").agg(F.max("longer").alias("longer")))
    left = phrases.join(covering, ["grp", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * _whole("longer") < covered_percent * _whole("n")))
    cuts = left.select("grp", "phrase", F.col("n").alias("a"), "w", "words",
                       F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("grp", "phrase", "a", "cut", _part(F.col("w"), 1, F.col("cut")).alias("first"),
                       _part(F.col("w"), F.col("cut") + 1, F.col("words")).alias("rest"))
    scored = (cuts.join(frequent.select("grp", F.col("phrase").alias("first"), F.col("n").alias("l")), ["grp", "first"])
              .join(frequent.select("grp", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["grp", "rest"])
              .join(totals.withColumnRenamed("total", "n"), "grp")
              .withColumn("above", 1000 * _whole("a") * _whole("n"))
              .withColumn("below", _whole("l") * _whole("r"))
              .withColumn("score", F.expr("above div below")))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("low")
    return (scored.groupBy("grp", "phrase", "a", "n").agg(lowest)
            .select("grp", "phrase", "a", "low.l", "low.r", "n", "low.score"))


def top_collocations(docs: DataFrame, count: int = 2000, **settings) -> DataFrame:
    """The ``count`` best collocations of each group, ranked from 1.

    Equal scores are ordered by falling frequency, then by the phrase's bytes.
    """
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(docs, **settings).withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= count)
            .select("grp", "rank", "phrase", "a", "l", "r", "n", "score"))
