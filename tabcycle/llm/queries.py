"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.llm.decontamination import remove_benchmark_spans
from tabcycle.llm.minhash import Similarity
from tabcycle.llm.near_duplicates import group_near_duplicates
from tabcycle.llm.passages import remove_repeated_passages
from tabcycle.llm.quality import evaluate_quality
from tabcycle.llm.sharding import shard_documents
from tabcycle.llm.style_tree import extract_main_text
from tabcycle.llm.suffixes import remove_repeated_bytes
from tabcycle.llm.surrogates import replace_personal_data
from tabcycle.llm.token_store import write_token_store
from tabcycle.llm.unigram import encode_texts, load_unigram
from tabcycle.runtime import new_scratch_path
from tabcycle.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.tabcycle.surrogate.secret"
# This key is public, so use it only for demos.
DEMO_SURROGATE_KEY = "demonstration"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", heavy=True)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the driver-local path of a vocabulary file. `directory` defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def get_surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_CONF, DEMO_SURROGATE_KEY)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matched items."""
    contamination_df = remove_benchmark_spans(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that are near-duplicates of a passage in an earlier document."""
    return remove_repeated_passages(read_documents(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document meets the fixed thresholds and is an inlier for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(read_documents(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def main_text_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text of each web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, sf_dir, "pages", heavy=True))


def sentencepiece_encoding(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the original text."""
    return encode_texts(
        read_documents(spark, sf_dir),
        load_unigram(resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)),
    )


def token_store_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read back each one's offset, token count and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    stored_df = write_token_store(
        read_table(spark, sf_dir, "documents"), store_path, tokenizer_path
    ).read(packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in earlier documents, and summarize the result per document."""
    return remove_repeated_bytes(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        read_documents(spark, sf_dir), Similarity(threshold=0.85)
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, co-locating identical texts where they fit."""
    return shard_documents(read_table(spark, sf_dir, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace personal data in each document with surrogates, using the session's surrogate key."""
    return replace_personal_data(
        read_documents(spark, sf_dir).select("doc_id", "text"), get_surrogate_key(spark)
    )
