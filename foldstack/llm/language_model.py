"""Language-model scores by deleted interpolation of n-gram estimates.

The probability of a word after another mixes the maximum-likelihood bigram, the
unigram and a uniform share.  The mixture depends on how often the context was seen;
its weights are learned by expectation-maximisation on counts of training documents
that were deleted from the estimates.

No vocabulary is broadcast.  Documents are dealt into chunks.  Each chunk sends its
distinct n-grams, with their training counts, to the part of the hash range they
belong to.  There they are summed over the corpus, and the totals go back to the
chunks that asked, in the order of the n-grams, so that the answer is only numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.llm.texts import WordHashes, byte_words, map_batches, mix
from foldstack.session import work_path

# Text bytes of a chunk, and text bytes whose n-grams fill one part of the hash range.
CHUNK_BYTES = 8 << 20
PART_BYTES = 12 << 20
# Tokens that a task gathers before it sends their n-grams on.
FLUSH_TOKENS = 2_000_000
# Bytes of n-grams that a task hands over at once.
BATCH_BYTES = 4 << 20
# N-grams that a part counts at once.
SLICE = 500_000
# One in so many training documents is deleted from the estimates to learn the weights.
DELETED = 5
CONTEXT_BUCKETS = 24
# Steps of probability, in parts of an octave, that the learning tells apart.
_STEPS = 8
_SUFFIX = np.uint64((1 << 40) - 1)
_END = np.uint64(0x5851F42D4C957F2D)
_START = np.uint64(0x14057B7EF767814F)


class Tokens:
    """Word and pair codes of texts; every text ends with one end token."""

    def __init__(self, parts: int):
        self.parts, self.hashes = np.uint64(parts), WordHashes()

    def part(self, codes: np.ndarray) -> np.ndarray:
        return ((codes >> np.uint64(32)) * self.parts) >> np.uint64(32)

    def words(self, text: str | None) -> np.ndarray:
        return np.append(self.hashes.of(byte_words(text)), _END)

    def pairs(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Part of the hash range and 40 more bits for each word with the one before."""
        before = np.r_[_START, words[:-1]]
        before[np.cumsum(sizes)[:-1]] = _START
        codes = mix(before * np.uint64(0x9E3779B97F4A7C15) + words)
        return (self.part(codes) << np.uint64(40)) | (codes & _SUFFIX)


def _narrow(pairs: np.ndarray) -> bytes:
    """The 40 bits of each pair in five bytes."""
    return pairs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _widen(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def _questions(parts: int):
    """N-grams of each chunk by part of the hash range, with their training counts."""
    names = ["part", "chunk", "words", "word_counts", "pairs", "pair_counts"]
    types = [pa.int64(), pa.int64(), *[pa.binary()] * 4]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    def send(held: dict[int, list[tuple[bool, np.ndarray]]], tokens: Tokens) -> Iterator[pa.RecordBatch]:
        """Empties ``held``, the texts of each chunk."""
        rows, size = [], 0
        while held:
            chunk, texts = held.popitem()
            sizes = np.array([len(words) for _, words in texts])
            known = np.repeat([k for k, _ in texts], sizes)
            words = np.concatenate([words for _, words in texts])
            found = []
            for codes in (words, tokens.pairs(words, sizes)):
                distinct, back = np.unique(codes, return_inverse=True)
                found.append((distinct, np.bincount(back[known], minlength=len(distinct)).astype("<u4")))
            (words, word_counts), (pairs, pair_counts) = found
            edges = np.arange(parts + 1, dtype=np.uint64)
            word_ends = np.searchsorted(tokens.part(words), edges)
            pair_ends = np.searchsorted(pairs >> np.uint64(40), edges)
            for part in range(parts):
                a, b = slice(*word_ends[part:part + 2]), slice(*pair_ends[part:part + 2])
                if a.start < a.stop or b.start < b.stop:
                    rows.append((part, chunk, words[a].tobytes(), word_counts[a].tobytes(),
                                 _narrow(pairs[b]), pair_counts[b].tobytes()))
                    size += sum(map(len, rows[-1][2:]))
                    if size >= BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
        if rows:
            yield batch(rows)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held, size = Tokens(parts), {}, 0
        for batch in batches:
            for chunk, known, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                          batch.column(2)):
                words = tokens.words(text.as_py())
                held.setdefault(chunk, []).append((known, words))
                size += len(words)
                if size >= FLUSH_TOKENS:
                    yield from send(held, tokens)
                    size = 0
        yield from send(held, tokens)
    return ask


_ANSWER = "chunk long, part long, words binary, pairs binary, words_kept binary, pairs_kept binary"


def _slices(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Places of about ``SLICE`` codes at a time, in ascending ranges of the codes."""
    if len(codes):
        low, count = int(codes.min()), 1 + len(codes) // SLICE
        wide = int(codes.max()) - low + 1
        for at in range(count):
            first, last = low + wide * at // count, low + wide * (at + 1) // count - 1
            yield np.flatnonzero((codes >= np.uint64(first)) & (codes <= np.uint64(last)))


def _answers(chunks: int):
    """Corpus totals for the n-grams of every chunk; chunk -1 has totals of the part.

    Chunks from ``chunks`` on hold deleted documents.  They also get the counts that
    are left without all deleted documents.
    """
    def answer(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        names, place = np.unique(table["chunk"].to_numpy(), return_inverse=True)
        order = np.argsort(place, kind="stable")

        def joined(column: str) -> bytes:
            lists = table[column].to_numpy()
            return b"".join(lists[i] for i in order)

        sums, columns = np.zeros((2, 2)), []
        for keys, counts, width in (("words", "word_counts", 8), ("pairs", "pair_counts", 5)):
            sizes = pc.binary_length(table[keys]).to_numpy() // width
            owner = np.repeat(place[order].astype(np.int32), sizes[order])
            codes = joined(keys)
            codes = np.frombuffer(codes, np.uint64) if width == 8 else _widen(codes)
            number = np.frombuffer(joined(counts), "<u4")
            totals, left = [[] for _ in names], [[] for _ in names]
            for own in _slices(codes):
                asks, times = owner[own], number[own]
                distinct, back = np.unique(codes[own], return_inverse=True)
                total = np.bincount(back, times, len(distinct))
                kept = np.bincount(back, times * (names[asks] < chunks), len(distinct))
                if keys == "words":
                    sums += [[x.sum(), (x > 0).sum()] for x in (total, kept)]
                ends = np.searchsorted(asks, np.arange(len(names) + 1))
                for at, name in enumerate(names):
                    asked = np.unique(back[ends[at]:ends[at + 1]])
                    totals[at].append(total[asked].astype("<u4").tobytes())
                    if name >= chunks:
                        left[at].append(kept[asked].astype("<u4").tobytes())
            columns.append([[b"".join(x) for x in side] for side in (totals, left)])
        (words, words_kept), (pairs, pairs_kept) = columns
        rows = list(zip(names.tolist(), [part] * len(names), words, pairs, words_kept, pairs_kept))
        rows.append((-1, part, sums[0].tobytes(), b"", sums[1].tobytes(), b""))
        types = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                        names=["chunk", "part", "words", "pairs", "words_kept", "pairs_kept"])
    return answer


class Estimates:
    """Token by token: count of the word, bigram and unigram estimates, context bucket."""

    def __init__(self, texts: list[str | None], answer: pa.Table, parts: int, trained: float,
                 suffix: str = ""):
        tokens = Tokens(parts)
        lists = [tokens.words(text) for text in texts]
        self.sizes = np.array([len(x) for x in lists])
        self.starts = np.cumsum(self.sizes) - self.sizes
        words = np.concatenate(lists)
        del lists
        answer = answer.take(pa.array(np.argsort(answer["part"].to_numpy())))

        def counts(codes: np.ndarray, name: str) -> np.ndarray:
            own = np.frombuffer(b"".join(x.as_py() for x in answer[name + suffix]), "<u4")
            return own[np.unique(codes, return_inverse=True)[1]].astype(np.float64)

        self.count = counts(words, "words")
        pairs = counts(tokens.pairs(words, self.sizes), "pairs")
        context = np.r_[0.0, self.count[:-1]]
        context[self.starts] = self.count[-1]  # as many starts as ends
        self.bigram = np.divide(pairs, np.maximum(context, 1), out=pairs)
        self.unigram = self.count / max(trained, 1)
        self.bucket = np.minimum(np.log2(context + 1).astype(np.int8), CONTEXT_BUCKETS - 1)


def learn_weights(rows: list[tuple[int, int, int, int]], words: float) -> np.ndarray:
    """Mixture weights (bigram, unigram, uniform) for each context bucket by EM.

    ``rows``: bucket, steps of the bigram and unigram estimates, number of tokens.
    """
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    if not rows:
        return weights
    bucket, second, first, number = np.array(rows, np.int64).T

    def estimate(steps: np.ndarray) -> np.ndarray:
        return np.where(steps < 0, 0.0, 2.0 ** (-steps / _STEPS))

    parts = np.c_[estimate(second), estimate(first), np.full(len(bucket), 1 / (words + 1))]
    for _ in range(100):
        share = weights[bucket] * parts
        share *= (number / share.sum(1))[:, None]
        for part in range(3):
            # A token of each kind is assumed, so that no weight becomes 0.
            weights[:, part] = np.bincount(bucket, share[:, part], CONTEXT_BUCKETS) + 1
        weights /= weights.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Base-10 log probabilities of all texts, learned from the rows where ``training`` holds.

    Per row: identifier, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (unigrams with half a count added) and
    ``score``.  Words lie between ASCII white space, A-Z lower-cased.  A null or empty
    text is its end token.  Rows may repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("known"),
                       F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, parts = 1 + size // CHUNK_BYTES, 1 + size // PART_BYTES
    key = F.xxhash64("id", F.lit(3))
    deleted = F.col("known") & (F.pmod(F.xxhash64("id"), F.lit(DELETED)) == 0)
    rows = rows.withColumn("chunk", F.when(deleted, chunks + F.pmod(key, F.lit(1 + chunks // DELETED)))
                           .otherwise(F.pmod(key, F.lit(chunks))))
    path = work_path(spark, "ngram-counts")
    (map_batches(rows.select("chunk", "known", "text"), _questions(parts),
                 "part long, chunk long, words binary, word_counts binary, pairs binary, pair_counts binary")
     .groupBy("part").applyInArrow(_answers(chunks), _ANSWER).write.parquet(path))
    answers = spark.read.parquet(path)
    sums = np.zeros((2, 2))
    for row in answers.filter("chunk = -1").select("words", "words_kept").collect():
        sums += [np.frombuffer(row.words), np.frombuffer(row.words_kept)]
    (trained, words), (kept_tokens, kept_words) = sums.tolist()
    answers = answers.filter("chunk >= 0")

    def steps(estimates: np.ndarray) -> np.ndarray:
        return np.where(estimates > 0, np.round(-_STEPS * np.log2(np.maximum(estimates, 1e-30))), -1)

    def held_out(texts: pa.Table, answer: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("b", "s2", "s1", "n")})
        found = Estimates(texts["text"].to_pylist(), answer, parts, kept_tokens, "_kept")
        cells, number = np.unique(np.c_[found.bucket, steps(found.bigram), steps(found.unigram)]
                                  .astype(np.int64), axis=0, return_counts=True)
        return pa.table({"b": cells[:, 0], "s2": cells[:, 1], "s1": cells[:, 2], "n": number})

    table = (rows.filter(F.col("chunk") >= chunks).select("chunk", "text").groupBy("chunk")
             .cogroup(answers.filter(F.col("chunk") >= chunks).groupBy("chunk"))
             .applyInArrow(held_out, "b long, s2 long, s1 long, n long")
             .groupBy("b", "s2", "s1").agg(F.sum("n").alias("n")))
    weights = learn_weights([tuple(r) for r in table.collect()], kept_words)

    def score(texts: pa.Table, answer: pa.Table) -> pa.Table:
        found = Estimates(texts["text"].to_pylist(), answer, parts, trained)
        # One array at a time: a chunk has more than a million tokens.
        chance = weights[found.bucket, 2] / (words + 1)
        for part, estimate in enumerate((found.bigram, found.unigram)):
            estimate *= weights[found.bucket, part]
            chance += estimate
        del found.bigram, found.unigram, estimate
        base = np.log10((found.count + 0.5) / (trained + 0.5 * (words + 1)))
        return pa.table({
            "id": texts["id"], "n_tokens": found.sizes.astype(np.int64),
            "n_known": np.add.reduceat((found.count > 0).astype(np.int64), found.starts),
            "base_score": np.add.reduceat(base, found.starts),
            "score": np.add.reduceat(np.log10(chance), found.starts)})

    scored = (rows.select("chunk", "id", "text").groupBy("chunk").cogroup(answers.groupBy("chunk"))
              .applyInArrow(score, f"id {id_type.simpleString()}, n_tokens long, n_known long,"
                                   " base_score double, score double"))
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known",
                         F.lit(int(trained)).cast("long").alias("train_tokens"), "base_score", "score")
