"""Streaming ingestion and categorical encoding of plot feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tabcycle.operators.cleaning import stringify
from tabcycle.operators.vocabulary import apply_vocabulary
from tabcycle.plans.cover.feed import extend_vocabulary
from tabcycle.plans.cover.schema import (
    CATEGORICAL,
    CODE_COLUMNS,
    FEED_KEY,
    FIELDS,
    TEXT_WIDTH,
    extract_feed_categories,
    parse_feed_rows,
)
from tabcycle.runtime import checkpoint
from tabcycle.sources.tables import Workspace
from tabcycle.streaming.triggers import COMPACT_BEYOND, build_foreach_batch_writer

LANDED_TABLE = "plots_landed"
CODED_TABLE = "plots_coded"


def stream_ingest(replies: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Ingest each feed row exactly once, as named string columns of bounded length."""
    parsed_df = stringify(parse_feed_rows(replies), FIELDS, TEXT_WIDTH)
    landing_df = parsed_df.select(
        *FEED_KEY, "group_number", "batch_number", "fetched_at", *FIELDS
    )
    return build_foreach_batch_writer(
        landing_df, workspace.table(LANDED_TABLE).append, workspace, "ingest"
    )


def stream_encode(replies: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Encode area and soil, first extending the persisted vocabulary with each micro-batch's new values."""

    def encode_batch(df: DataFrame, token: str) -> None:
        df = checkpoint(df)
        vocabulary_table = workspace.table("vocabulary")
        vocabulary = extend_vocabulary(vocabulary_table, df, CATEGORICAL, token)
        workspace.table(CODED_TABLE).append(
            apply_vocabulary(df, vocabulary, CODE_COLUMNS).drop(*CATEGORICAL), token
        )
        vocabulary_table.compact(COMPACT_BEYOND)

    return build_foreach_batch_writer(
        extract_feed_categories(replies), encode_batch, workspace, "encode"
    )
