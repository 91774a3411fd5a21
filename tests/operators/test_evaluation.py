import math
import random
from datetime import UTC, datetime, timedelta

import pytest

from tabcycle.ml.registry import VERSIONS_SCHEMA
from tabcycle.operators import evaluation, selection
from tests.support import rows

SCORED_SCHEMA = "g string, actual double, predicted double"
START = datetime(2026, 1, 1, tzinfo=UTC)


@pytest.fixture
def versions(frame):
    return lambda entries: frame(
        VERSIONS_SCHEMA, [(*entry, START) for entry in entries]
    )


def test_metrics_include_classes_present_only_in_labels_or_predictions(frame):
    scored_df = frame(
        SCORED_SCHEMA, [("g", 0, 0), ("g", 0, 2), ("g", 1, 0), ("g", 0, 0)]
    )
    assert rows(evaluation.accuracy_and_f1(scored_df, ["g"])) == [("g", 4, 0.5, 0.5)]
    report = rows(
        evaluation.classification_report(scored_df, ["g"]),
        "class_code",
        "support",
        "class_f1",
        "macro_f1",
    )
    assert report == [(0, 3, 2 / 3, 2 / 9), (1, 1, 0, 2 / 9), (2, 0, 0, 2 / 9)]
    assert [
        cell[-1] for cell in rows(evaluation.confusion_matrix(scored_df, ["g"]))
    ] == [2, 0, 1, 1, 0, 0, 0, 0, 0]


def test_binary_metrics_return_zero_on_division_by_zero(frame):
    assert rows(evaluation.binary_metrics(frame(SCORED_SCHEMA, [("g", 0, 2)]))) == [
        (0, 0, 0, 1, 0.0, 0.0, 0.0)
    ]


def test_roc_auc_matches_pairwise_brute_force(frame, many_ranges):
    rng = random.Random(4)
    examples = [(rng.choice([0, 1, 2]), rng.randrange(25) / 25) for _ in range(200)]
    positives, negatives = (
        [score for label, score in examples if (label == 1) == is_positive]
        for is_positive in (True, False)
    )
    pair_scores = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    scored_df = frame(
        "g string, actual double, score double",
        [("both", *e) for e in examples] + [("one class", 1, 0.3)],
    )
    assert rows(evaluation.roc_auc(scored_df, ["g"])) == [
        (
            "both",
            len(positives),
            len(negatives),
            pytest.approx(sum(pair_scores) / len(pair_scores)),
        ),
        ("one class", 1, 0, None),
    ]


def test_r2_is_stable_with_large_offset_and_null_for_zero_variance(frame):
    scored_df = frame(
        SCORED_SCHEMA,
        [("a", 1e9, 1e9 + 2), ("a", 1e9 + 2, 1e9), ("b", 0.1, 0.1), ("b", 0.1, 0.1)],
    )
    assert rows(evaluation.regression_metrics(scored_df, ["g"])) == [
        ("a", 2, 2.0, 2.0, -3.0),
        ("b", 2, 0.0, 0.0, None),
    ]


def test_model_version_resolves_by_alias_then_stage_then_latest(versions):
    versions_df = versions(
        [
            ("a", 1, "r1", "Archived", "champion"),
            ("a", 2, "r2", "Production", None),
            ("b", 2, None, "Production", "Champion"),
            ("b", 3, "r3", None, None),
            ("c", 9, "r4", "production", None),
            ("c", 10, "r5", "Archived", None),
        ]
    )
    resolved = rows(
        selection.resolve_model_version(versions_df),
        "model_name",
        "model_version",
        "resolved_by",
    )
    assert resolved == [("a", 1, "alias"), ("b", 2, "stage"), ("c", 10, "latest")]


def test_promote_runs_is_idempotent_and_preserves_other_aliases(frame, versions):
    versions_df = versions(
        [("a", 1, "old", "None", "champion"), ("a", 4, "other", "None", "backup")]
    )
    selected_runs_df = frame(
        "model_name string, run_id string", [("a", "best"), ("new", "first")]
    )
    promoted_df = selection.promote_runs(
        selection.promote_runs(versions_df, selected_runs_df), selected_runs_df
    )
    expected = [
        ("a", 1, None),
        ("a", 4, "backup"),
        ("a", 5, "champion"),
        ("new", 1, "champion"),
    ]
    assert rows(promoted_df, "model_name", "model_version", "model_alias") == expected


def test_promotion_requires_over_2_percent_lower_mae_or_no_drop_in_recall(
    frame, versions
):
    challengers = {"at the bar": 98.0, "under the bar": 97.9}
    scores = [
        ("old", 1, "mae", 0.0, 100.0),
        ("old", 2, "recall", 1.0, 1.0),
        ("equal recall", 2, "recall", 1.0, 1.0),
    ]
    scores += [(name, 1, "mae", 0.0, error) for name, error in challengers.items()] * 2
    scores += [
        ("under the bar", 3, "mae", 0.0, 1e6),
        ("nothing shared", 4, "mae", 0.0, 500.0),
    ]
    names = [*challengers, "equal recall", "nothing shared"]
    entries = [
        row
        for name in names
        for row in [(name, 1, "old", None, "champion"), (name, 2, name, None, None)]
    ]
    df = frame(
        "run_id string, example_id int, metric string, actual double, predicted double",
        scores,
    )
    assert rows(
        selection.compare_challengers_to_champions(df, versions(entries)),
        "model_name",
        "champion_value",
        "promote",
    ) == [
        ("at the bar", 100.0, False),
        ("equal recall", 1.0, True),
        ("nothing shared", None, True),
        ("under the bar", 100.0, True),
    ]


def replay_promotions(errors):
    champion_error, history = None, []
    for error in errors:
        if error is None or math.isnan(error):
            history.append(("SKIPPED", champion_error))
        elif selection.lowers_error(error, champion_error):
            history.append(("PROMOTED", champion_error))
            champion_error = error
        else:
            history.append(("REJECTED", champion_error))
    return history


@pytest.mark.parametrize("step", [8, 1000])
def test_promotion_audit_matches_sequential_replay(
    frame, many_ranges, monkeypatch, step
):
    monkeypatch.setattr(selection, "REPLAY_STEP", step)
    experiments = {
        "creeping": [100 * 0.993**run_index for run_index in range(30)],
        "negative": [
            5.0,
            -100.0,
            *[-99.5 + run_index for run_index in range(12)],
            -50.0,
            1.0,
        ],
        "usual": [None, 100.0, 98.0, 98.5, 97.9, math.nan, 0.0, 0.0],
    }
    runs = [
        (
            name,
            START + timedelta(microseconds=run_index // 2),
            f"{name} {run_index:02}",
            error,
        )
        for name, errors in {**experiments, "unmeasured": [None, math.inf]}.items()
        for run_index, error in enumerate(errors)
    ]
    schema = "experiment string, start_time timestamp, run_id string, mae double"
    audit_df = selection.replay_promotions(frame(schema, runs))
    actual = [row[1:] for row in rows(audit_df, "run_id", "outcome", "champion_mae")]
    assert actual == [
        entry for errors in experiments.values() for entry in replay_promotions(errors)
    ]
