import json
import math

import numpy as np
import pyarrow.compute as pc
import pytest
from tabcycle.plans.penguins import preparation, serving, sql, training
from tabcycle.plans.penguins.schema import COLUMNS, MEASUREMENT_COLUMNS
from tests.support import read_request_bodies, rows, run_sql

SAMPLE_PENGUIN = dict(
    zip(MEASUREMENT_COLUMNS, (40.0, 15.0, 200, "4500"), strict=True),
    island="Nowhere",
    sex="male",
    study_year=2024,
)


@pytest.fixture
def four_species(data_dir):
    """Write 120 synthetic penguins, with duplicates, whose bill length determines species, plus four invalid rows."""
    species = ["b", "B", "na", "é"]
    penguins = [
        (
            species[i % 4],
            "x",
            f" {30 + 10 * (i % 4) + i % 3} ",
            "15",
            "2e2",
            "4e3",
            "f",
            "2024",
        )
        for i in range(120)
    ]
    penguins += [(name, *penguins[0][1:]) for name in (None, "", "NA")] + [
        ("b", "x", "90d", *penguins[0][3:])
    ]
    schema = ", ".join(["line_no bigint", *[f"{name} string" for name in COLUMNS]])
    return data_dir(
        "penguin_rows",
        schema,
        [(2**40 * (i - 60), *penguin) for i, penguin in enumerate(penguins)],
    )


def test_stratified_split_allocates_test_rows_proportionally(spark, small):
    penguins = preparation.penguin_stratified_split(spark, small).toPandas()
    n_test = math.ceil(len(penguins) / 5)
    assert (penguins.data_split == "test").sum() == n_test
    for _, stratum in penguins.groupby("species"):
        assert set(stratum.class_rows) == {len(stratum)}
        assert set(stratum.class_test_rows) == {(stratum.data_split == "test").sum()}
        assert (
            abs(stratum.class_test_rows.iloc[0] - n_test * len(stratum) / len(penguins))
            < 1
        )


@pytest.mark.parametrize(
    "job",
    [
        training.penguin_decision_tree,
        training.penguin_linear_svm,
        training.penguin_kernel_svm,
    ],
)
def test_classifiers_meet_accuracy_threshold_on_test_split(spark, small, job):
    scored = job(spark, small).toPandas()
    test = scored[scored.data_split == "test"]
    assert test.line_no.nunique() == math.ceil(
        run_sql(sql.COMPLETE_PENGUINS, small).num_rows / 5
    )
    model_key = test.drop(columns=["line_no", "species", "predicted"]).agg(
        " ".join, axis=1
    )
    assert (test.species == test.predicted).groupby(model_key).mean().min() >= 0.75
    assert (test.species == test.predicted).mean() >= 0.8


def test_logistic_regression_converges_to_optimum(spark, small):
    fit = training.penguin_logistic_fit(spark, small).toPandas()
    penguins = run_sql(sql.COMPLETE_PENGUINS, small).to_pandas()
    coefficients = fit.pivot(index="species", columns="term", values="coefficient")
    weights = coefficients[list(MEASUREMENT_COLUMNS)].to_numpy()
    x = penguins[list(MEASUREMENT_COLUMNS)].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    exp_logits = np.exp(x @ weights.T + coefficients.intercept.to_numpy())
    probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    y_one_hot = penguins.species.to_numpy()[:, None] == coefficients.index.to_numpy()
    assert np.abs((probs - y_one_hot).T @ x + weights).max() < 1e-3
    assert coefficients.intercept.sum() == pytest.approx(0, abs=1e-9)
    assert fit.objective[0] == pytest.approx(
        -np.log(probs[y_one_hot]).sum() + (weights**2).sum() / 2
    )


@pytest.mark.parametrize(
    "job, table, measures_of, n_models",
    [
        (
            serving.species_request_scoring,
            "predict_requests",
            lambda body: [body[name] for name in MEASUREMENT_COLUMNS],
            2,
        ),
        (
            serving.encoded_species_request_scoring,
            "bird_vector_requests",
            lambda body: body["features"][:4],
            6,
        ),
    ],
    ids=["named", "positional"],
)
def test_served_models_mostly_agree_with_nearest_centroid(
    spark, small, job, table, measures_of, n_models
):
    responses = job(spark, small).filter("outcome = 'success'").toPandas()
    bodies = read_request_bodies(small, table)
    penguins = run_sql(sql.COMPLETE_PENGUINS, small).to_pandas()
    centroids = penguins.groupby("species")[list(MEASUREMENT_COLUMNS)].mean()
    stddevs = penguins[list(MEASUREMENT_COLUMNS)].std()
    request_features = [
        np.array(measures_of(json.loads(bodies[arrival_no])), float)
        for arrival_no in responses.arrival_no
    ]
    nearest_species = [
        (((centroids - features) / stddevs) ** 2).sum(axis=1).idxmin()
        for features in request_features
    ]
    agreement_rates = (
        (responses.species == nearest_species).groupby(responses.model_name).mean()
    )
    assert len(agreement_rates) == n_models and agreement_rates.min() >= 0.7


def test_gradient_boosting_classifies_four_species(spark, four_species):
    correct_df = training.penguin_gradient_boosting(spark, four_species).filter(
        "species = predicted"
    )
    assert rows(correct_df.groupBy("data_split").count()) == [
        ("test", 24),
        ("train", 96),
    ]
