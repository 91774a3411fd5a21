"""Parquet I/O for input tables and for the versioned tables that jobs maintain in a workspace."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabcycle.operators.relational import anti_join_batches, anti_join_rows
from tabcycle.runtime import create_local_dataframe, new_scratch_path
from tabcycle.sources import files

WriteMode = Literal["append", "replace", "reload"]
# Target on-disk bytes per task for CPU-intensive work such as parsing or hashing.
_HEAVY_BYTES_PER_TASK = 128 * 1024
_BYTES_PER_SCAN_TASK = 4 * 1024 * 1024
MERGED_AT_ONCE = 8
# A stream only replays its last micro-batch, so older idempotency tokens can be evicted.
MAX_RETAINED_TOKENS = 16


def read_table(
    spark: SparkSession, data_dir: str, name: str, heavy: bool = False
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory.

    Set `heavy` when per-row processing is expensive. A table too small to yield one input split
    per core is then repartitioned to increase parallelism; a large table keeps its partitioning.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if heavy:
        size_bytes = files.get_size_in_bytes(spark, path)
        n_cores = spark.sparkContext.defaultParallelism
        if 2 * _HEAVY_BYTES_PER_TASK <= size_bytes < n_cores * _BYTES_PER_SCAN_TASK:
            return df.repartition(
                min(n_cores, size_bytes // _HEAVY_BYTES_PER_TASK), df.columns[0]
            )
    return df


class VersionedParquetTable:
    """A single-writer Parquet table that stores each write in a new subdirectory.

    A write is committed by adding the next numbered manifest to `_notes`, listing the active subdirectories. Files
    are never deleted. As a result, writes are atomic, a table can be overwritten from its own rows, and opening it
    requires no directory listing. Any retention policy must preserve `live_paths` and the manifests.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._latest = {"number": 0, "writes": [], "replaced": [], "tokens": {}}

    def _note_path(self, number: int) -> str:
        return f"{self.path}/_notes/{number:08d}.json"

    def _note(self) -> dict:
        """Return the latest manifest: active `writes`, `replaced` batches, recent `tokens` and the `schema`.

        The latest version is located by exponential search.
        """
        version, step = self._latest["number"], 1
        while step:
            found = files.exists(self.spark, self._note_path(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        if version > self._latest["number"]:
            self._latest = json.loads(
                files.read_text(self.spark, self._note_path(version))
            )
        return self._latest

    def _write(
        self,
        df: DataFrame,
        keep: slice = slice(None),
        token: str = "",
        batch: tuple = (),
        **options: str,
    ) -> DataFrame:
        """Commit `df`, retaining the earlier writes selected by `keep`, and return the written rows."""
        previous = self._note()
        version = previous["number"] + 1
        name = f"write-{version:08d}-{uuid.uuid4().hex[:8]}"
        replaced = [
            entry
            for entry in previous["replaced"]
            if previous["writes"][keep] and tuple(entry[:2]) != batch
        ]
        tokens = previous["tokens"] | ({token: name} if token else {})
        manifest = {
            "number": version,
            "writes": [*previous["writes"][keep], name],
            "replaced": [*replaced, [*batch, name]] if batch else replaced,
            "tokens": dict(list(tokens.items())[-MAX_RETAINED_TOKENS:]),
            "schema": df.schema.jsonValue(),
        }
        df.write.options(**options).parquet(f"{self.path}/{name}")
        files.write_text(self.spark, self._note_path(version), json.dumps(manifest))
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def _scan(self, manifest: dict, writes: list[str]) -> DataFrame:
        """Read `writes` in a single scan, filtering out batches that a later write replaced."""
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        df = reader.parquet(*[f"{self.path}/{name}" for name in writes])
        write_dir = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        stale = [
            F.col(column).eqNullSafe(value) & (write_dir < name)
            for column, value, name in manifest["replaced"]
        ]
        return df.filter(~F.greatest(F.lit(False), *stale)) if stale else df

    def live_paths(self) -> list[str]:
        """Return the data directories of the current table version."""
        return [f"{self.path}/{name}" for name in self._note()["writes"]]

    def exists(self) -> bool:
        return bool(self._note()["writes"])

    def read_if_exists(self) -> DataFrame | None:
        """Return the current snapshot, isolated from later writes, or None if the table does not exist."""
        manifest = self._note()
        return self._scan(manifest, manifest["writes"]) if manifest["writes"] else None

    def read(self) -> DataFrame:
        df = self.read_if_exists()
        if df is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return df

    def read_or_empty(self, schema: str) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame with `schema` if the table does not exist."""
        df = self.read_if_exists()
        return create_local_dataframe(self.spark, [], schema) if df is None else df

    def appended_with(self, token: str) -> DataFrame | None:
        """Return the rows appended with an idempotency token, or None if it is unused or was evicted."""
        manifest = self._note()
        return (
            self._scan(manifest, [manifest["tokens"][token]])
            if token in manifest["tokens"]
            else None
        )

    def append(self, df: DataFrame, token: str = "", **options: str) -> DataFrame:
        """Append `df` and return the written rows. `options` are passed to the Parquet writer.

        `token` is a micro-batch's idempotency token: reusing it appends nothing and returns the original rows.
        Streams produce many small writes, so recent ones are compacted once enough of a similar age accumulate.
        """
        if not token:
            return self._write(df, **options)
        written_df = self.appended_with(token)
        if written_df is None:
            written_df = self._write(df, token=token, **options)
        manifest = self._note()
        versions = [0, *(int(name.split("-")[1]) for name in manifest["writes"])]
        version_spans = [end - start for start, end in pairwise(versions)][
            -MERGED_AT_ONCE:
        ]
        if len(version_spans) == MERGED_AT_ONCE and version_spans[0] <= sum(
            version_spans[1:]
        ):
            self._write(
                self._scan(manifest, manifest["writes"][-MERGED_AT_ONCE:]),
                keep=slice(-MERGED_AT_ONCE),
            )
        return written_df

    def insert_if_absent(self, df: DataFrame, key: str) -> DataFrame:
        """Append rows whose key is not yet in the table and return the written rows."""
        return self.append(anti_join_rows(df, self.read_if_exists(), key))

    def append_new_batches(self, df: DataFrame, batch: str) -> DataFrame:
        """Append batches that have no rows in the table yet and return the written rows."""
        return self.append(anti_join_batches(df, self.read_if_exists(), batch))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(df, keep=slice(0))

    def replace_batch(self, df: DataFrame, column: str, value: int | str) -> DataFrame:
        """Overwrite the rows where `column` equals `value` with `df`, which may be empty."""
        return self._write(df, batch=(column, value))

    def compact(
        self,
        max_writes: int = 1,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the table into one write, applying `merge_fn`, if it has more than `max_writes` writes."""
        if len(self.live_paths()) > max_writes:
            self.replace(merge_fn(self.read()))

    def write(self, df: DataFrame, mode: WriteMode) -> None:
        """Append, replace or 'reload' (overwrite but keep the existing schema), creating the table if needed."""
        if mode not in ("append", "replace", "reload"):
            raise ValueError(f"Unknown write mode {mode!r}.")
        existing_df = None if mode == "replace" else self.read_if_exists()
        aligned_df = df if existing_df is None else df.to(existing_df.schema)
        (self.append if mode == "append" else self.replace)(aligned_df)


@dataclass
class Workspace:
    """The directory where a job persists its tables, models and streaming checkpoints between runs."""

    spark: SparkSession
    root: str
    _tables: dict[str, VersionedParquetTable] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> VersionedParquetTable:
        return self._tables.setdefault(
            name, VersionedParquetTable(self.spark, self.path(name))
        )
