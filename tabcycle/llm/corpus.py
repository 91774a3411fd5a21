"""Shared helpers for corpus operators: document keys, Arrow batch processing and materialization."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabcycle.runtime import (
    BROADCAST_BYTES,
    fits_broadcast,
    new_scratch_path,
    get_shuffle_partitions,
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_JOIN_BYTES = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager:
    """Temporarily limit the Arrow batch size. An executor holds several off-heap copies of each batch."""
    return _override_conf(spark, _BATCH_BYTES, str(max_bytes))


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager:
    """Temporarily prefer shuffled hash joins to sort-merge when one side's partitions are all small at runtime."""
    return _override_conf(spark, _HASH_JOIN_BYTES, str(BROADCAST_BYTES))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, letting Spark clean up unused shuffle files."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "stage"))


@contextmanager
def materialized_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large table for one `with` block, then delete its temporary directory."""
    spark = df.sparkSession
    temp_dir = new_scratch_path(df.sparkSession, "brief")
    yield _write_and_reload(df, temp_dir)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table. Hint a broadcast join if it fits, to avoid shuffling texts; otherwise sort-merge."""
    lookup = materialize(df)
    return lookup.hint("broadcast" if fits_broadcast(lookup) else "merge")


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[Sequence]], schema: str, *args
) -> DataFrame:
    """Run `func(batches, *args)` on each partition. It must yield the columns of `schema` as arrays or lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches, *args):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(to_arrow_array, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return df.mapInArrow(process_partition, spark_schema)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last. All rows with a null id are kept."""
    if drop_null_ids(docs).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_text_row = F.max(F.struct("text", F.struct("*").alias("row")))["row"]
    deduplicated = (
        drop_null_ids(docs)
        .groupBy("doc_id")
        .agg(max_text_row.alias("row"))
        .select("row.*")
    )
    return materialize(deduplicated.unionByName(docs.filter(F.isnull("doc_id"))))


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, then apply `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(F.isnotnull("doc_id"))


def row_key(*columns: str) -> Column:
    """Build a join key that identifies a row and its duplicates, even if `doc_id` is null or not unique."""
    return F.struct("doc_id", *[F.xxhash64(name).alias(name) for name in columns])


def with_group_leader(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a duplicate `key`, adding each group's smallest `doc_id` as `leader`."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return df.join(materialize_lookup(groups.filter("size > 1").drop("size")), key)


def sum_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def estimate_task_count(df: DataFrame, total_size: float, max_per_task: int) -> int:
    """Return the task count needed to stay within `max_per_task`, and at least the shuffle partition count."""
    return max(get_shuffle_partitions(df.sparkSession), ceil(total_size / max_per_task))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than once per element inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
