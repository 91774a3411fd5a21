from collections import Counter

import numpy as np
import pytest

from tabcycle.llm.quality import QualityRules, evaluate_quality, drop_low_quality
from tabcycle.llm.robust import chi_square_quantile, fit_mcd
from tabcycle.llm.text_statistics import text_statistics
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    split_words,
    text,
)
from tests.support import rows

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string"


def brute_force(doc_text):
    words = split_words(doc_text)
    lines = [line for line in (doc_text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in doc_text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_brute_force(frame):
    texts = [
        "a a a",
        "a a a a",
        "a b",
        "a b",
        "x y z X y z",
        "é <b>\n\n \n \né <b>\né <b>\r\n#",
        " \n ",
    ]
    texts += [text(generate_words(1, 90_000), generate_words(1, 7)), *EDGE_CASE_TEXTS]
    stats_df = text_statistics(
        frame(DOCS_SCHEMA, list(enumerate(texts))).coalesce(1), keep=["doc_id"]
    )
    assert rows(stats_df, *stats_df.columns[:6]) == [
        (doc_id, *brute_force(doc_text)) for doc_id, doc_text in enumerate(texts)
    ]


def test_chi_square_quantile_approximates_tabulated_value():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, rel=0.01)


def test_mcd_recovers_correlated_gaussian_with_25_percent_outliers(frame):
    rng = np.random.default_rng(1)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([5, -3], covariance, 6000)
    outliers = rng.normal([7, -9], 0.3, (2000, 2))
    points = (
        [(1, list(point)) for point in [*inliers, *outliers]]
        + [(2, [1.0, 1.0])] * 50
        + [(3, [0.0, 0.0])] * 49
    )
    estimates_df = fit_mcd(
        frame("grp long, x array<double>", points),
        [0.05, 0.05],
        support=0.7,
        min_rows=50,
    )
    (_, n_rows, centre, whitening), (_, _, constant_centre, constant_whitening) = rows(
        estimates_df
    )
    estimated_covariance = np.linalg.inv(
        np.reshape(whitening, (2, 2)).T @ np.reshape(whitening, (2, 2))
    )
    assert n_rows == 8000 and centre == pytest.approx([5, -3], abs=0.15)
    assert estimated_covariance / estimated_covariance[1, 1] == pytest.approx(
        covariance, rel=0.1
    )
    assert [*constant_centre, *constant_whitening] == pytest.approx(
        [1, 1, 20, 0, 0, 20], abs=1e-6
    )


def test_style_outliers_are_detected_per_group(frame):
    def make_table_text(seed):
        return " | ".join(generate_words(seed, 80))

    input_rows = [
        (index, text(generate_words(index, 80)), None, "essays", 0)
        for index in range(70)
    ]
    input_rows += [
        (100 + index, make_table_text(index), None, None, 0) for index in range(30)
    ]
    input_rows += [
        (200, make_table_text(200), None, "essays", 0),
        (None, make_table_text(201), None, "tiny", 0),
    ]
    input_rows += [
        (None, text(generate_words(202, 80)), "rare", "tiny", 0),
        (0, "same id, too short", None, "essays", 0),
        input_rows[1],
    ]
    input_rows += [
        (300, text(generate_words(300, 20) * 4), None, "essays", 0),
        (301, None, None, None, 0),
    ]
    docs_df = frame(f"{LABELLED_DOCS_SCHEMA}, key int", input_rows)
    assert Counter(
        rows(drop_low_quality(docs_df, QualityRules(min_group=25)))
    ) == Counter([*input_rows[:100], input_rows[102], input_rows[1]])


def test_small_corpus_falls_back_to_fixed_thresholds(frame):
    docs_df = frame(
        LABELLED_DOCS_SCHEMA,
        [
            (1, text(generate_words(1, 50)), "en", "a"),
            (2, text(generate_words(2, 49)), "en", "a"),
        ],
    )
    actual = rows(
        evaluate_quality(docs_df), "doc_id", "base_failed", "distance", "kept"
    )
    assert actual == [(1, False, None, True), (2, True, None, False)]
    assert evaluate_quality(docs_df.limit(0)).isEmpty()
