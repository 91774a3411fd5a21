import math

import numpy as np
import pandas as pd
import pytest
from tabcycle.ml.learners import Forest, Logistic
from tabcycle.plans.encounters import serving, sql
from tabcycle.plans.encounters.schema import (
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    read_encounters,
)
from tabcycle.sources.tables import read_table
from tests.support import column, rows

QUICK_CANDIDATES = {"logistic": Logistic(), "forest": Forest(trees=4, max_depth=3)}


@pytest.fixture
def stays(spark, small):
    return read_encounters(spark, small)


def compute_reference_scores(clean_pdf):
    """Compute reference scores by solving the same logistic objective with Newton's method on a dense design matrix."""
    numeric = clean_pdf[list(NUMERIC_FEATURES)].astype(float)
    categorical = clean_pdf[list(CATEGORICAL_FEATURES)]
    numeric = numeric.fillna(numeric.median())
    one_hot = pd.get_dummies(categorical.fillna(categorical.mode().iloc[0]))
    x = np.column_stack(
        [
            np.ones(len(clean_pdf)),
            (numeric - numeric.mean()) / numeric.std(ddof=0),
            one_hot,
        ]
    )
    weights = np.zeros(x.shape[1])
    penalty = np.arange(x.shape[1]) > 0
    for _ in range(12):
        scores = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * scores * (1 - scores)) @ x + np.diag(penalty)
        weights -= np.linalg.solve(
            hessian, x.T @ (scores - clean_pdf.target.to_numpy()) + penalty * weights
        )
    return scores


@pytest.mark.parametrize(
    "job",
    [serving.readmission_request_scoring, serving.any_readmission_request_scoring],
)
def test_scores_vary_with_request_features(spark, small, job):
    responses = job(spark, small).toPandas()
    scored = responses[responses.outcome == "success"]
    assert (
        responses.arrival_no.is_unique and scored.score.nunique() > len(responses) / 2
    )
    assert (
        scored.prediction == (scored.score > 0.5)
    ).all() and responses.score.count() == len(scored)
