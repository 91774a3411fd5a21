import pytest

from tabcycle.errors import ModelNotFoundError
from tabcycle.ml.examples import prepare_examples
from tabcycle.ml.learners import Boosting, Logistic, Neighbours, Tree
from tabcycle.ml.model import Model
from tabcycle.ml.preprocessing import FeatureSpec
from tabcycle.ml.registry import CHAMPION_ONLY, ModelRegistry, Run, Version
from tests.support import column, rows


@pytest.fixture(scope="module")
def bands(spark):
    """Return three classes in disjoint ranges of x, which a depth-1 tree cannot fully separate."""
    return spark.range(90).selectExpr(
        "id", "id + 100 * (id div 30) AS x", "int(id div 30) AS band"
    )


@pytest.fixture(scope="module")
def examples(bands):
    return prepare_examples(
        bands.filter("id % 3 != 1"),
        FeatureSpec(("x",), standardize=True),
        "band",
        ["id"],
    )


def test_registration_is_idempotent_and_versions_resolve_by_priority(
    workspace, examples
):
    registry = ModelRegistry(workspace)
    model = Model.fit(Tree(max_depth=2), examples)
    with pytest.raises(ModelNotFoundError):
        registry.serving("m")
    registry.record(
        [
            Run("e", model, {"f1": 0.5}, run_id="one"),
            Run("e", model, {"f1": None}, run_id="two"),
        ]
    )
    registry.register({"one": "m"})
    registry.register({"one": "m", "two": "m"})
    assert registry.resolve("m") == Version("m", 2, "two")
    assert registry.resolve("m", CHAMPION_ONLY) is None
    registry.crown({"one": "m"})
    version, loaded_model = registry.serving("m", CHAMPION_ONLY)
    assert (version.number, loaded_model.learner, registry.versions().count()) == (
        1,
        model.learner,
        2,
    )
    assert [registry.metric(run_id, "f1") for run_id in ("one", "two", None)] == [
        0.5,
        None,
        None,
    ]
