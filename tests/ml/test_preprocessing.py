from tabcycle.ml import preprocessing
from tabcycle.ml.preprocessing import FEATURES_COL, FeatureSpec, Preprocessor
from tests.support import column


def test_dense_path_skips_vector_assembler_and_produces_same_features(
    frame, monkeypatch
):
    def collect_feature_vectors():
        return [
            vector.toArray().tolist()
            for vector in column(preprocessor.transform(df), FEATURES_COL, "k")
        ]

    data = [
        (1, 2.0, "a", "b"),
        (2, 0.0, "b", ""),
        (3, None, None, "b"),
        (4, 5.0, "new", None),
    ]
    df = frame("k int, x double, town string, street string", data)
    preprocessor = Preprocessor.fit(
        df.filter("k < 4"), FeatureSpec(("x",), ("town", "street"))
    )
    expected = [[2, 1, 0, 0, 1], [0, 0, 1, 1, 0], [0, 0, 0, 0, 1], [5, 0, 0, 0, 0]]
    with monkeypatch.context() as patch:
        patch.delattr(preprocessing, "VectorAssembler")
        assert collect_feature_vectors() == expected
    monkeypatch.setattr(preprocessing, "DENSE_SLOTS", 3)
    assert collect_feature_vectors() == expected
