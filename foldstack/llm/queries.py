"""The operators applied to the stored tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.llm import (decontamination, jaccard_join, language_model, licenses, near_vectors,
                           packing, phrases, ranked_search, secrets, sharding,
                           token_counts, toxicity)
from foldstack.llm.spans import spans_text
from foldstack.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2,048 tokens."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"),
                                     _tokenizer("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1,024 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"),
                        _tokenizer("byte_bpe_50k.json"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 on four-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"),
                                       words=4, percent=85)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, and the sentences that say so."""
    return (licenses.find_licenses(read_table(spark, data_dir, "documents"))
            .select("doc_id", "license_sentences", "licenses"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents, one row per document and item."""
    return decontamination.contamination(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


def _digest(spans: F.Column) -> F.Column:
    return F.sha2(spans_text(spans), 256)


def _count(spans: str, field: str, value: object) -> F.Column:
    return F.size(F.filter(spans, lambda span: span[field] == value)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of secrets per document, a digest of their places, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    strong = F.filter("secrets", lambda s: s["kind"].isin(*secrets.STRONG))
    return found.select("doc_id", *[_count("secrets", "kind", kind).alias(f"n_{kind}")
                                    for kind in secrets.STRONG],
                        _digest(strong).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.93 or more under one label."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


# A document scoring at least this counts as toxic.
TOXIC = 0.7


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    The labels of the others, told by a checksum of the identifier, are held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    lexicon = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon, out_col="score")
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= TOXIC).cast("int").alias("predicted")))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their terms."""
    return ranked_search.search_documents(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return (phrases.top_collocations(read_table(spark, data_dir, "documents"))
            .withColumnRenamed("grp", "lang"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in eight shards, and its shard if there were nine."""
    rows = sharding.shard_manifest(read_table(spark, data_dir, "documents"), shards=8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                       "grown_shard")
