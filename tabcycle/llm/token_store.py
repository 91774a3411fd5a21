"""Store a corpus as a flat array of token ids with Elias-Fano encoded document boundaries.

A store is a directory. `segments/` holds the array in binary segments of a few hundred kilobytes, in ascending
`doc_id` order. Parquet is used only as a container: it provides atomic writes on any file system and lets a
lookup skip to a single segment. Each segment has:

- `ids`: little-endian 16-bit token ids, or 32-bit for a larger vocabulary;
- `boundaries`: the start offset of each document in `ids`, plus the end offset of the last one;
- `doc_ids`: the document ids, relative to `first_doc_id`;
- `shard`: the first document id written by the segment's task;
- `offset`: the number of tokens that the task wrote before this segment.

`manifest.json` is written last. It records the token id dtype and the token count of each shard.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.llm.corpus import (
    drop_null_ids,
    map_batches,
    estimate_task_count,
    sum_text_bytes,
    select_texts_by_id,
)
from tabcycle.llm.elias_fano import EliasFano, encode_sorted
from tabcycle.llm.texts import Ragged, slice_batches
from tabcycle.llm.token_ids import BatchTokenizer
from tabcycle.runtime import collect_bounded
from tabcycle.sources import files

SHARD_TEXT_BYTES = 256 * 1024 * 1024
# Each distinct word is encoded once per slice of this size. A task needs about 12x this amount of memory.
WORD_CACHE_BYTES = 20 * 1024 * 1024
# Lookups of up to this many ids push down one predicate per id, so that Parquet can skip segments.
_MAX_PUSHDOWN_IDS = 100

_SEGMENT_SCHEMA = (
    "shard long, offset long, first_doc_id long, last_doc_id long, n_tokens long, "
    "doc_ids binary, boundaries binary, ids binary"
)
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
}


def _pack_segments(
    batches: Iterator[pa.RecordBatch],
    tokenizer: BatchTokenizer,
    end_id: int,
    id_type: str,
) -> Iterator[list]:
    shard, offset = None, 0
    for batch in slice_batches(batches, "text", WORD_CACHE_BYTES):
        for rows, tokens in tokenizer.encode(batch["text"]):
            doc_ids = batch["doc_id"][rows].to_numpy()
            shard = doc_ids[0] if shard is None else shard
            ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(id_type)
            relative_doc_ids = (doc_ids - doc_ids[0]).view(np.uint64)
            boundaries = tokens.offsets + np.arange(len(doc_ids) + 1)
            encoded = (
                encode_sorted(relative_doc_ids),
                encode_sorted(boundaries),
                ids.tobytes(),
            )
            yield [
                [value]
                for value in (
                    shard,
                    offset,
                    doc_ids[0],
                    doc_ids[-1],
                    len(ids),
                    *encoded,
                )
            ]
            offset += len(ids)


def _unpack_segments(
    batches: Iterator[pa.RecordBatch], id_type: str, shard_starts: dict[int, int]
) -> Iterator[tuple]:
    """Yield each segment's first doc id, global token offset, encoded relative doc ids and boundaries, and token ids."""
    for batch in slice_batches(batches, "ids"):
        for segment in batch.to_pylist():
            start = shard_starts[segment["shard"]] + segment["offset"]
            ids = np.frombuffer(segment["ids"], id_type)
            yield segment["first_doc_id"], start, EliasFano(
                segment["doc_ids"]
            ), EliasFano(segment["boundaries"]), ids


def _scan(
    batches: Iterator[pa.RecordBatch],
    id_type: str,
    shard_starts: dict[int, int],
    packed: bool,
) -> Iterator[tuple]:
    for first_doc_id, start, relative_doc_ids, boundaries, ids in _unpack_segments(
        batches, id_type, shard_starts
    ):
        tokens = Ragged(ids.astype("<i4"), boundaries.to_array().astype(np.int64))
        doc_ids = first_doc_id + relative_doc_ids.to_array().view(np.int64)
        yield doc_ids, start + tokens.offsets[:-1], tokens.lengths, (
            tokens.to_binary() if packed else tokens.to_lists()
        )


def _select(
    batches: Iterator[pa.RecordBatch],
    id_type: str,
    shard_starts: dict[int, int],
    wanted: list[int],
) -> Iterator[tuple]:
    for first_doc_id, start, relative_doc_ids, boundaries, ids in _unpack_segments(
        batches, id_type, shard_starts
    ):
        last_doc_id = first_doc_id + relative_doc_ids[len(relative_doc_ids) - 1]
        for doc_id in wanted[
            bisect_left(wanted, first_doc_id) : bisect_right(wanted, last_doc_id)
        ]:
            rank = bisect_left(relative_doc_ids, doc_id - first_doc_id)
            if first_doc_id + relative_doc_ids[rank] == doc_id:
                doc_start = boundaries[rank]
                doc_end = boundaries[rank + 1]
                yield [doc_id], [start + doc_start], [doc_end - doc_start], [
                    ids[doc_start:doc_end].astype(np.int32)
                ]


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing store. Rows have `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`."""

    segments: DataFrame
    id_type: str
    shard_starts: dict[int, int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        manifest = json.loads(files.read_text(spark, f"{path}/manifest.json"))
        shard_starts = dict(
            zip(
                manifest["shards"],
                accumulate(manifest["n_tokens"], initial=0),
                strict=False,
            )
        )
        return cls(
            spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments"),
            manifest["id_type"],
            shard_starts,
        )

    def read(self, packed: bool = False) -> DataFrame:
        """Read all documents. If `packed` is set, `token_ids` is a binary value of little-endian 32-bit integers."""
        schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        return map_batches(
            self.segments, _scan, schema, self.id_type, self.shard_starts, packed
        )

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Look up documents by id using Elias-Fano select queries, without decoding other documents' boundaries."""
        requested_ids = sorted(set(map(int, doc_ids)))
        segments = self.segments
        if len(requested_ids) <= _MAX_PUSHDOWN_IDS:
            predicates = [
                f"first_doc_id <= {doc_id}L AND last_doc_id >= {doc_id}L"
                for doc_id in requested_ids
            ]
            segments = segments.filter(" OR ".join(predicates) or "false")
        schema = "doc_id long, start long, n_tokens long, token_ids array<int>"
        return map_batches(
            segments, _select, schema, self.id_type, self.shard_starts, requested_ids
        )


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0
) -> TokenStore:
    """Tokenize each full `text`, append `end_id`, and write a store to `path`, which must not already contain one.

    A null text is treated as empty and stored as just `end_id`. Rows are deduplicated by id, keeping the
    lexicographically greatest text. Rows with a null id cannot be ordered and are dropped. Other columns are
    ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = BatchTokenizer(tokenizer_path)
    docs = drop_null_ids(select_texts_by_id(docs))
    id_type = "<u2" if max(tokenizer.n_ids - 1, end_id) < 2**16 else "<u4"
    n_shards = estimate_task_count(docs, sum_text_bytes(docs), SHARD_TEXT_BYTES)
    sorted_docs = docs.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    segments = map_batches(
        sorted_docs, _pack_segments, _SEGMENT_SCHEMA, tokenizer, end_id, id_type
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")

    shard_totals = (
        spark.read.schema(_SEGMENT_SCHEMA)
        .parquet(f"{path}/segments")
        .groupBy("shard")
        .agg(F.sum("n_tokens"))
    )
    shard_sizes = dict(sorted(collect_bounded(shard_totals, n_shards, "shards")))
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": list(shard_sizes),
        "n_tokens": list(shard_sizes.values()),
    }
    files.write_text(spark, f"{path}/manifest.json", json.dumps(manifest))
    return TokenStore.open(spark, path)
