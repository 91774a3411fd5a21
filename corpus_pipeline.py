"""From raw documents to token ids: quality rules, near duplicates, benchmark text, personal data, encoding.

Every stage takes `(spark, docs, sf_dir)` and works on all that the stage before it kept. All but the last return
the `COLUMNS` of the documents table and leave out any others. Nulls, repeated rows and empty tables are handled as
the docstring of the stage's operator says.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.llm.corpus import materialize
from tabcycle.llm.decontamination import drop_contaminated
from tabcycle.llm.near_duplicates import drop_near_duplicates
from tabcycle.llm.quality import drop_low_quality
from tabcycle.llm.queries import (
    SENTENCEPIECE_MODEL,
    read_documents,
    get_surrogate_key,
    resolve_tokenizer_path,
)
from tabcycle.llm.surrogates import replace_personal_data
from tabcycle.llm.unigram import encode_texts, load_unigram
from tabcycle.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or an outlier for its language and source."""
    return drop_low_quality(docs.select(*COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per id and the first document per near-duplicate cluster (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item of the `benchmark` table in `sf_dir`."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` where the text changed."""
    pseudonymized = replace_personal_data(
        docs.select(*COLUMNS), get_surrogate_key(spark)
    )
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized.withColumn("n_chars", n_chars).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece, producing `token_ids`, `n_tokens` and `round_trips`."""
    return encode_texts(docs, load_unigram(resolve_tokenizer_path(SENTENCEPIECE_MODEL)))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", pseudonymize),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
