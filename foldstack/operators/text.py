"""Tagged-corpus operators: token counts, vocabularies, id encoding and padding.

A corpus row holds ``tokens``: an array of (word, tag) structs in order.
Vocabulary ids are assigned by the distributed ranking (count descending,
then token), and sentences are re-assembled from (position, id) pairs whose
groups are bounded by the sentence length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstack.operators.aggregate import top_by_count
from foldstack.operators.common import attach_one_row
from foldstack.operators.ranking import row_positions, top_rows

PAD, UNK = "<pad>", "<unk>"


def token_rows(corpus: DataFrame, key: str = "sentence_id", tokens: str = "tokens") -> DataFrame:
    """One row per token: key, position (0-based), word, tag."""
    return corpus.select(key, F.posexplode(tokens).alias("position", "_t")).select(
        key, "position", F.col("_t.word").alias("word"), F.col("_t.tag").alias("tag"))


def token_frequencies(tokens: DataFrame) -> DataFrame:
    words = tokens.groupBy(F.lower("word").alias("token")).agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("token").isNotNull()).select(F.lit("word").alias("kind"), "token", "n")
    tags = tokens.groupBy(F.col("tag").alias("token")).agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("token").isNotNull()).select(F.lit("tag").alias("kind"), "token", "n")
    return words.unionByName(tags)


def top_word_of_top_tag(tokens: DataFrame) -> DataFrame:
    top_tag = top_by_count(tokens, [], "tag", "tag_count")
    lowered = tokens.select(F.lower("word").alias("word"), "tag")
    in_tag = lowered.join(F.broadcast(top_tag.select("tag")), "tag", "left_semi")
    top_word = top_by_count(in_tag, [], "word", "word_count")
    return attach_one_row(top_tag, top_word).select("tag", "tag_count", "word", "word_count")


def top_words_by_tag(tokens: DataFrame, k: int) -> DataFrame:
    counts = (tokens.select("tag", F.lower("word").alias("word")).dropna()
              .groupBy("tag", "word").agg(F.count(F.lit(1)).alias("n")))
    return top_rows(counts, ["tag"], [F.desc("n"), "word"], k).select("tag", "rank", "word", "n")


def build_vocabulary(tokens: DataFrame, min_freq: int = 3) -> DataFrame:
    """Word and tag vocabularies: specials first, then tokens by count desc, token."""
    spark = tokens.sparkSession
    words = (tokens.groupBy(F.col("word").alias("token")).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("token").isNotNull() & (F.col("n") >= min_freq))
             .withColumn("_o", -F.col("n")))
    words = row_positions(words, ["_o", "token"], [], out="_pos").select(
        F.lit("word").alias("kind"), "token", (F.col("_pos") + 2).cast("int").alias("id"), "n")
    tags = (tokens.groupBy(F.col("tag").alias("token")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("token").isNotNull()).withColumn("_o", -F.col("n")))
    tags = row_positions(tags, ["_o", "token"], [], out="_pos").select(
        F.lit("tag").alias("kind"), "token", (F.col("_pos") + 1).cast("int").alias("id"), "n")
    specials = spark.createDataFrame(
        [("word", PAD, 0, None), ("word", UNK, 1, None), ("tag", PAD, 0, None)],
        "kind string, token string, id int, n long")
    return specials.unionByName(words).unionByName(tags)


def encode_tokens(tokens: DataFrame, vocab: DataFrame, key: str = "sentence_id") -> DataFrame:
    """Per sentence: word ids and tag ids in token order, unknown words -> <unk>."""
    wv = vocab.where((F.col("kind") == "word") & F.col("n").isNotNull()).select(
        F.col("token").alias("word"), F.col("id").alias("_wid"))
    tv = vocab.where((F.col("kind") == "tag") & F.col("n").isNotNull()).select(
        F.col("token").alias("tag"), F.col("id").alias("_tid"))
    ids = (tokens.join(wv, "word", "left").join(tv, "tag", "left")
           .select(key, "position", F.coalesce("_wid", F.lit(1)).alias("w"),
                   F.col("_tid").alias("t")))
    grouped = ids.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("position", "w", "t"))).alias("_s"))
    return grouped.select(key, F.transform("_s", lambda x: x["w"]).cast("array<int>").alias("word_ids"),
                          F.transform("_s", lambda x: x["t"]).cast("array<int>").alias("tag_ids"))


def pad_batches(encoded: DataFrame, batch_size: int = 32, key: str = "sentence_id") -> DataFrame:
    """Batches of ``batch_size`` sentences, longest first, right-padded with 0."""
    with_len = encoded.withColumn("length", F.size("word_ids").cast("int")).withColumn("_o", -F.col("length"))
    pos = row_positions(with_len, ["_o", key], [], out="_p")
    pos = pos.withColumn("batch", (F.col("_p") / batch_size).cast("int")) \
        .withColumn("pos", (F.col("_p") % batch_size).cast("int"))
    longest = pos.groupBy("batch").agg(F.max("length").alias("_max"))
    j = pos.join(longest, "batch")
    pad = F.array_repeat(F.lit(0), F.col("_max") - F.col("length"))
    return j.select(key, "batch", "pos", "length",
                    F.concat("word_ids", pad).alias("word_ids"), F.concat("tag_ids", pad).alias("tag_ids"))
