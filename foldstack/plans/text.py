"""Jobs over the tagged-sentence corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.text import clean_text as clean_text_expr
from foldstack.operators import text as ops
from foldstack.operators.aggregate import equal_width_histogram, top_by_count
from foldstack.operators.common import attach_one_row
from foldstack.operators.split import exact_split
from foldstack.sources.tables import read_table

# Stop words removed by default from the corpus text.
DEFAULT_STOP_WORDS = ["ka", "lo", "mi"]


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_sentences")


def sentence_split(spark: SparkSession, data_dir: str, seed: int = 127) -> DataFrame:
    return exact_split(corpus(spark, data_dir).select("sentence_id"), "sentence_id",
                       [0.8, 0.1, 0.1], ["train", "valid", "test"], seed).select("sentence_id", "part")


def clean_text(spark: SparkSession, data_dir: str,
               stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    return corpus(spark, data_dir).select("sentence_id", clean_text_expr("text", stop_words).alias("clean"))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.token_frequencies(ops.token_rows(corpus(spark, data_dir)))


def top_word_of_top_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_word_of_top_tag(ops.token_rows(corpus(spark, data_dir)))


def top_words_by_tag(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent lower-cased words of every tag, ties to the smallest word."""
    return ops.top_words_by_tag(ops.token_rows(corpus(spark, data_dir)), k)


def build_vocabulary(spark: SparkSession, data_dir: str, min_freq: int = 3) -> DataFrame:
    return ops.build_vocabulary(ops.token_rows(corpus(spark, data_dir)), min_freq)


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = ops.token_rows(corpus(spark, data_dir))
    vocab = ops.build_vocabulary(tokens)
    encoded = ops.encode_tokens(tokens, vocab)
    # Sentences without tokens still get (empty) id arrays.
    ids = corpus(spark, data_dir).select("sentence_id")
    return ids.join(encoded, "sentence_id", "left").select(
        "sentence_id", F.coalesce("word_ids", F.array().cast("array<int>")).alias("word_ids"),
        F.coalesce("tag_ids", F.array().cast("array<int>")).alias("tag_ids"))


def pad_batches(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    return ops.pad_batches(encode_tokens(spark, data_dir), batch_size)


def sentence_length_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    lengths = corpus(spark, data_dir).select(F.size("tokens").alias("length"))
    return equal_width_histogram(lengths, ["length"], bins).drop("column_name")


def majority_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every token with the most common tag and score it in percent."""
    tokens = ops.token_rows(corpus(spark, data_dir))
    top = top_by_count(tokens, [], "tag", "tag_count")
    total = tokens.groupBy().agg(F.count(F.lit(1)).alias("n_tokens"))
    return attach_one_row(top, total).select(
        "tag", "n_tokens", F.bround(100.0 * F.col("tag_count") / F.col("n_tokens"), 3).alias("accuracy_pct"))
