import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tabcycle.ml import bagging, forests
from tabcycle.ml.examples import prepare_examples
from tabcycle.ml.learners import Forest
from tabcycle.ml.preprocessing import FEATURES_COL, FeatureSpec
from tests.support import column, get_physical_plan, rows


@pytest.fixture(scope="module")
def examples(spark):
    points_df = spark.range(3000).selectExpr(
        "id", "hash(id, 1) AS x", "hash(id, 2) AS y", "hash(id, 3) AS z"
    )
    points_df = points_df.selectExpr(
        "*", "pmod(hash(id), 2) + if(x > 0, 2, 0) + if(y > 0, 4, 0) AS kind"
    )
    return prepare_examples(points_df, FeatureSpec(("x", "y", "z")), "kind", ["id"])


@pytest.fixture(scope="module")
def forest(examples):
    return Forest(trees=4).fit(examples)[0]


def votes(forest, examples):
    return column(
        forest.with_votes(examples.frame, FEATURES_COL, "votes"), "votes", "id"
    )


def test_serialized_subtrees_are_under_a_quarter_of_unpacked_size(forest):
    (serialized_bytes,) = forest.subtrees.selectExpr(
        "sum(length(links) + length(leaves))"
    ).first()
    assert 4 * serialized_bytes < forest.n_bytes


def test_forest_saved_as_raw_arrays_produces_same_votes(
    spark, forest, examples, tmp_path
):
    def unpack_bundle(row):
        links, values = forests._read_nodes(forest.layout, row)
        return {
            "tree": row.tree,
            "bundle": row.bundle,
            "links": links.tobytes(),
            "leaves": values.tobytes(),
        }

    bundles = pa.Table.from_pylist(list(map(unpack_bundle, forest.subtrees.collect())))
    subtrees_df = spark.createDataFrame(
        bundles, "tree int, bundle long, links binary, leaves binary"
    )
    replace(forest, subtrees=subtrees_df).save(str(tmp_path))
    assert votes(forests.StoredForest.load(str(tmp_path)), examples) == votes(
        forest, examples
    )


@pytest.mark.parametrize(
    "route", [forests.StoredForest._trees_to_rows, forests.StoredForest._rows_to_trees]
)
def test_serialized_votes_use_under_one_byte_each_and_sum_losslessly(
    forest, examples, route
):
    features_df = examples.frame.select(
        F.col("id").alias("_row"), F.unwrap_udt(F.col(FEATURES_COL)).alias("vector")
    )
    partial_votes = (
        route(forest, features_df, 2)
        .toArrow()
        .sort_by([("block", "ascending"), ("tree", "ascending")])
    )
    assert (
        partial_votes["payload"].nbytes
        < examples.n_rows * len(examples.classes) * forest.getNumTrees
    )
    vote_totals = pa.Table.from_batches(
        forests._sum_votes(forest.layout, partial_votes.to_batches())
    )
    assert vote_totals.sort_by("_row")["_sums"].to_pylist() == votes(forest, examples)


def test_iter_records_reads_large_batch_without_full_copy(monkeypatch):
    monkeypatch.setattr(forests, "BATCH_BYTES", 350_000)
    batch = pa.record_batch({"tree": range(64), "links": [bytes(100_000)] * 64})
    tracemalloc.start()
    try:
        actual = [
            (row["tree"], len(row["links"]))
            for row in forests.iter_records([batch.slice(0, 0), batch])
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == [(tree, 100_000) for tree in range(64)]
    assert 4 * peak_bytes < batch.nbytes


def test_small_forest_stays_packed_in_task_closure(forest, examples, monkeypatch):
    payloads, original_dumps = [], cloudpickle.dumps
    monkeypatch.setattr(
        cloudpickle,
        "dumps",
        lambda *args: payloads.append(original_dumps(*args)) or payloads[-1],
    )
    assert list(map(sum, votes(forest, examples))) == pytest.approx(
        [forest.getNumTrees] * examples.n_rows
    )
    assert 2 * max(map(len, payloads)) < forest.n_bytes


def test_unshuffled_blocks_use_one_map_in_arrow_and_match_shuffled_blocks(
    spark, forest, examples, monkeypatch
):
    monkeypatch.setattr(bagging, "checkpoint", lambda blocks_df: blocks_df)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        unshuffled_df = bagging._build_blocks(examples, forest.layout)
        shuffled_df = bagging._build_blocks(
            replace(examples, n_partitions=bagging.FEW_BLOCKS + 1), forest.layout
        )
        assert get_physical_plan(unshuffled_df).count(") MapInArrow") == 1
        assert rows(unshuffled_df) == rows(shuffled_df)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
