"""Test the corpus queries and pipeline against the sample tables."""

import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabcycle.llm import queries, sql
from tabcycle.llm.__main__ import main
from tabcycle.llm.unigram import decode_tokens, load_unigram
from tests.llm.samples import replace_random_words, generate_words, text
from tests.support import assert_same_rows, column, get_data_dir, rows, run_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_byte_removal, sql.REPEATED_BYTE_COUNTS),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "repeated bytes", "near duplicates"],
)
def test_query_matches_reference_sql(spark, query, statement):
    expected = run_sql(statement, get_data_dir("sf0.001"))
    assert_same_rows(
        query(spark, get_data_dir("sf0.001")).select(*expected.column_names), expected
    )


def test_quality_verdicts_match_reference_sql_and_held_out_labels(spark):
    data_dir = get_data_dir("sf0.01")
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    expected = run_sql(sql.BASE_QUALITY_COUNTS, data_dir)
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    retention_by_label = dict(
        rows(labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_by_label[0] < 0.05 and retention_by_label[1] > 0.99


def test_main_text_extraction_returns_article_blocks(spark):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = pq.read_table(f"{get_data_dir('sf0.01')}/pages.parquet").to_pylist()
    actual = rows(
        queries.main_text_extraction(spark, get_data_dir("sf0.01")), "page_id", "text"
    )
    assert actual == sorted(
        (page["page_id"], extract_article_text(page["html"])) for page in pages
    )


def test_cli_writes_token_offsets_and_checksums(spark, tmp_path):
    main(["token_store_round_trip", get_data_dir("sf0.001"), f"{tmp_path}/result"])
    docs = (
        pq.read_table(f"{get_data_dir('sf0.001')}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    ids = [
        np.array(
            [*tokenizer.encode(doc_text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_text in docs["text"]
    ]
    expected = zip(
        docs["doc_id"],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == list(expected)


def test_pipeline_applies_every_stage(spark, frame, tmp_path):
    # The email address is synthetic.
    email = "jo.doe@example.org"
    benchmark_words = generate_words(500, 20)
    clean_texts = {seed: text(generate_words(seed, 120)) for seed in range(60)}
    dirty_texts = [
        text(generate_words(501, 120), [email]),
        " | ".join(generate_words(502, 120)),
        "short",
        None,
        clean_texts[1],
        clean_texts[1],
    ]
    dirty_texts += [
        text(replace_random_words(generate_words(2, 120), 1, 1)),
        text(generate_words(503, 100), benchmark_words[3:15]),
    ]
    id_text_pairs = [*clean_texts.items(), *enumerate(dirty_texts, 100)]
    docs = [
        (doc_id, doc_text, "en", None, len(doc_text or ""), 0)
        for doc_id, doc_text in id_text_pairs
    ]
    schema = (
        "doc_id long, text string, lang string, source string, n_chars long, kept int"
    )
    frame(schema, [*docs, docs[5]]).write.parquet(f"{tmp_path}/documents.parquet")
    frame("item_id long, text string", [(1, text(benchmark_words))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    model = load_unigram(queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL))
    actual = rows(decode_tokens(corpus_pipeline.run(spark, str(tmp_path)), model))
    assert actual[:-1] == list(clean_texts.items()) and actual[-1][0] == 100
    assert re.fullmatch(
        rf"{text(generate_words(501, 120))} (?!{email})\w\w\.\w{{3}}@\w{{7}}\.org",
        actual[-1][1],
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [None, 2, 2, 3]),
        ("minhash_near_dedup", [None, None, 1, 2, 3]),
        ("benchmark_decontamination", [None, None, 1, 2, 2, 3]),
        ("pii_surrogates", [None, None, 1, 2, 2, 3]),
        ("sentencepiece_encoding", [None, None, 1, 2, 2, 3]),
    ],
)
def test_stage_handles_nulls_duplicates_long_texts_column_collisions_and_empty_input(
    spark, frame, name, kept_ids
):
    id_text_pairs = [
        (None, None),
        (None, text(generate_words(1, 60))),
        (1, ""),
        *[(2, text(generate_words(2, 60)))] * 2,
    ]
    id_text_pairs.append((3, text(generate_words(3, 90_000))))
    schema = "doc_id long, text string, lang string, source string, n_chars long, key int, n_replaced int, kept int"
    docs_df = frame(schema, [(*row, *[None] * 6) for row in id_text_pairs])
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df, empty_result_df = (
        stage(spark, input_df, get_data_dir("sf0.001"))
        for input_df in (docs_df, docs_df.limit(0))
    )
    assert (
        column(result_df, "doc_id", "doc_id") == kept_ids and empty_result_df.isEmpty()
    )
    assert (
        name == corpus_pipeline.STAGES[-1][0]
        or result_df.dtypes == empty_result_df.dtypes == docs_df.dtypes[:5]
    )
