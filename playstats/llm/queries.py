"""Each corpus operator applied to the tables of a folder, as ``fn(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import decontamination, language_model, licenses, near_duplicates, packing, personal_data, quality, repeated_spans, sharding, vector_duplicates, vector_search, whitening
from playstats.llm.tables import read_table
from playstats.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file, in ``folder`` or else the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the probability that it is unfit for training, and whether to keep it."""
    return quality.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def deduplicated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of the rest."""
    kept = repeated_spans.without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def shuffled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 40 shuffled shards and list where each one went."""
    shards = sharding.write_shards(read_table(spark, folder, "documents"), fresh_dir(spark, "shards"))
    return shards.select(
        F.col("record.doc_id").alias("doc_id"), "size", F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates that it belongs to."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the plain kinds, and all spans."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings closest to every twentieth one."""
    return vector_search.top_vectors(read_table(spark, folder, "embeddings"), "id % 20 = 0", k=20)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 32 strongest principal components, each with variance 1."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), k=32, scale=64, offset=1_000_000)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-duplicates of the same label, and their group."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"), min_cosine=0.98)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model learnt from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string")) % 10 == 0
    scores = language_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
