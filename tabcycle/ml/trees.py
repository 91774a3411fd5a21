"""Pruning of decision trees by minimum split size, which MLlib does not support natively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcycle.runtime import map_concurrently, new_scratch_path
from tabcycle.sources import files

_NODE_KEY = ["treeID", "id"]
_NO_CHILD = -1


def _prune_nodes(nodes: DataFrame, min_split: int) -> DataFrame:
    """Drop the descendants of nodes with fewer than `min_split` rows and renumber the rest in depth-first order."""
    split_nodes = nodes.filter(
        (F.col("leftChild") != _NO_CHILD) & (F.col("rawCount") >= min_split)
    )
    edges = split_nodes.selectExpr(
        "treeID", "id AS parent", "explode(array(leftChild, rightChild)) AS id"
    )
    retained_nodes = (
        nodes.join(edges, _NODE_KEY, "left")
        .filter("id = 0 OR parent IS NOT NULL")
        .withColumn(
            "new_id",
            F.row_number().over(Window.partitionBy("treeID").orderBy("id")) - 1,
        )
    )
    child_id_aggs = F.min("new_id").alias("left"), F.max("new_id").alias("right")
    children = retained_nodes.groupBy("treeID", F.col("parent").alias("id")).agg(
        *child_id_aggs
    )
    new_ids = {
        "id": F.col("new_id"),
        "leftChild": F.col("left"),
        "rightChild": F.col("right"),
    }
    return (
        retained_nodes.join(children, _NODE_KEY, "left")
        .fillna(_NO_CHILD, ["left", "right"])
        .withColumns(new_ids)
    )


def cut_back(model, min_splits: Sequence[int]) -> list:
    """Return one pruned model per minimum split size, in which nodes with fewer training rows become leaves.

    Trees are built greedily, so the result is equivalent to training without ever splitting those nodes.
    """
    if max(min_splits) <= 2:
        return [model] * len(min_splits)
    spark = SparkSession.active()
    model_path = new_scratch_path(spark, "trees")
    model.save(model_path)
    saved_nodes = spark.read.parquet(f"{model_path}/data")
    nodes = saved_nodes.select(F.lit(0).alias("treeID"), "*")

    def prune_model(min_split: int):
        if min_split <= 2:
            return model
        pruned_path = new_scratch_path(spark, "trees")
        _prune_nodes(nodes, min_split).select(*saved_nodes.columns).write.parquet(
            f"{pruned_path}/data"
        )
        files.copy(spark, f"{model_path}/metadata", f"{pruned_path}/metadata")
        return type(model).load(pruned_path)

    return map_concurrently(prune_model, min_splits)
