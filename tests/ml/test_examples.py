from tabcycle.ml import examples
from tabcycle.ml.preprocessing import FeatureSpec


def test_sparse_frame_preserves_all_rows_in_fewer_partitions(spark, monkeypatch):
    monkeypatch.setattr(examples, "ROWS_PER_TASK", 10)
    points_df = spark.range(240).selectExpr(
        "id AS k", "double(id) AS x", "id % 2 AS kind"
    )
    prepared = examples.prepare_examples(points_df, FeatureSpec(("x",)), "kind", ["k"])
    assert (prepared.n_partitions, prepared.sparse_frame.rdd.getNumPartitions()) == (
        24,
        12,
    )
    assert sorted(row.id for row in prepared.sparse_frame.collect()) == list(range(240))

    monkeypatch.setattr(examples, "SPARSE_ROWS_PER_TASK", 15)
    assert prepared.sparse_frame.rdd.getNumPartitions() == 16
