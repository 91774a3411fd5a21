"""Build the raw, flattened and clean listing tables from landed response files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.functions.records import json_string
from tabcycle.operators.documents import flatten_json, key_coverage, parse_object
from tabcycle.operators.gating import (
    ABSENT_KEYS,
    evaluate_batch_gates,
    count_batch_values,
    build_labelled_features,
)
from tabcycle.operators.relational import (
    anti_join_rows,
    semi_join_batches,
    union_batches,
)
from tabcycle.plans.listings.schema import (
    KEY,
    LISTING_SPEC,
    UNKNOWN_CATEGORY,
    parse_listings,
    read_listings,
    read_raw_listings,
)
from tabcycle.runtime import broadcast_if_small, stage
from tabcycle.sources.batches import LOADED
from tabcycle.sources.replies import unpack_record_envelopes
from tabcycle.sources.tables import VersionedParquetTable, Workspace, read_table

LATE_ROWS_TABLE = "listing_late_rows"

log = logging.getLogger(__name__)


def land_replies(landed: DataFrame, workspace: Workspace) -> DataFrame:
    """Append records from new response files to the raw table and return it. Track empty or unreadable files."""
    raw_table = workspace.table("listing_replies")
    unpacked_df = stage(
        unpack_record_envelopes(
            landed.select("file_id", "landed_at", "file_text"), "file_text"
        )
    )
    lineage_columns = F.col("landed_at").alias("load_timestamp"), F.lit(LOADED).alias(
        "load_status"
    )
    records_df = unpacked_df.dropna(subset="record_data").select(
        "file_id", "record_no", *lineage_columns, "record_data"
    )
    raw_table.append_new_batches(records_df, "file_id")

    failed_files_df = (
        unpacked_df.groupBy("file_id", "readable")
        .agg(F.count("record_data").alias("n_records"))
        .filter("n_records = 0")
        .select(
            "file_id",
            F.when(F.col("readable"), "empty").otherwise("unreadable").alias("cause"),
        )
    )
    workspace.table("listing_failed_replies").append_new_batches(
        failed_files_df, "file_id"
    )
    return raw_table.read()


def validate_listing_batches(listings_df: DataFrame) -> DataFrame:
    """Evaluate the schema and missing-price quality gates for each batch."""
    return evaluate_batch_gates(
        count_batch_values(listings_df, LISTING_SPEC, [ABSENT_KEYS]), LISTING_SPEC
    )


def ingest_new_records(
    incoming_df: DataFrame, table: VersionedParquetTable, workspace: Workspace
) -> DataFrame:
    """Insert rows with a new `raw_id` and return all stored rows for the batches in `incoming_df`.

    New rows for an existing batch are late-arriving and are also recorded in `LATE_ROWS_TABLE`.
    """
    existing_df = table.read_if_exists()
    if existing_df is None:
        return table.append(incoming_df)
    existing_batch_rows_df = semi_join_batches(existing_df, incoming_df, "batch_id")
    new_df = stage(anti_join_rows(incoming_df, existing_batch_rows_df, "raw_id"))
    late_df = semi_join_batches(
        new_df.select(*KEY, "batch_id"), existing_batch_rows_df, "batch_id"
    )
    log.info(
        "Found %d late rows",
        workspace.table(LATE_ROWS_TABLE).insert_if_absent(late_df, "raw_id").count(),
    )
    return existing_batch_rows_df.unionByName(table.append(new_df))


def update_clean_layer(
    listings_df: DataFrame, gate_results_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Update the clean and rejected-batch tables from complete batches, and return the clean table.

    Late-arriving rows can flip a batch's gate result, which adds or removes the entire batch in the clean table.
    """
    clean_table = workspace.table("listings_clean")
    rejected_table = workspace.table("listing_refused_batches")
    gate_results_df = broadcast_if_small(gate_results_df)
    passed_df = gate_results_df.filter("passed")
    rejected_df = gate_results_df.filter("NOT passed")
    prior_rejected_dfs = (
        [anti_join_rows(rejected_table.read(), gate_results_df, "batch_id")]
        if rejected_table.exists()
        else []
    )
    rejected_table.replace(union_batches([*prior_rejected_dfs, rejected_df]))

    features_df = build_labelled_features(
        listings_df.join(passed_df, "batch_id", "left_semi"),
        LISTING_SPEC,
        0.0,
        UNKNOWN_CATEGORY,
    )
    existing_df = clean_table.read_if_exists()
    if existing_df is not None:
        if not existing_df.join(rejected_df, "batch_id", "left_semi").isEmpty():
            existing_df = clean_table.replace(
                anti_join_rows(existing_df, rejected_df, "batch_id")
            )
        features_df = anti_join_rows(
            features_df, existing_df.join(passed_df, "batch_id", "left_semi"), "raw_id"
        )
    clean_table.append(features_df.select(*KEY, "batch_id", *LISTING_SPEC.fields))
    return clean_table.read()


def build_clean_layer(raw: DataFrame, workspace: Workspace) -> DataFrame:
    """Validate and clean raw records. Late-arriving records are validated with the rest of their batch."""
    listings_df = ingest_new_records(
        parse_listings(raw), workspace.table("listings_parsed"), workspace
    )
    return update_clean_layer(
        listings_df, validate_listing_batches(listings_df), workspace
    )


def flatten_listings(raw: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the records flattened to one column per JSON key, and return key coverage per batch."""
    records_df = raw.select(*KEY, "batch_id", "record_data")
    keys, coverage_df = key_coverage(records_df, "record_data", "batch_id")
    workspace.table("listings_flat").replace(
        flatten_json(records_df, "record_data", keys)
    )
    return coverage_df


def listing_reply_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record from the landed JSON responses with its distinct key count and city."""
    responses_df = read_table(spark, data_dir, "landed_files", heavy=True).filter(
        F.col("file_path").endswith(".json")
    )
    raw_df = land_replies(responses_df, Workspace.scratch(spark, "listings"))
    return parse_object(
        raw_df, F.col("record_data"), ["city: variant"], "record"
    ).select(
        *raw_df.columns,
        F.size(F.array_distinct(F.json_object_keys("record_data"))).alias("n_keys"),
        json_string(F.col("record.city")).alias("city"),
    )


def listing_batch_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each batch has all required keys and at most 20% missing prices."""
    gate_results_df = validate_listing_batches(read_listings(spark, data_dir))
    return gate_results_df.withColumnsRenamed(
        {"n_unlabelled": "n_unpriced", "unlabelled_share": "unpriced_share"}
    )


def listing_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced listings from batches that pass the quality gates, with typed columns and defaults for nulls."""
    return build_clean_layer(
        read_raw_listings(spark, data_dir), Workspace.scratch(spark, "listings")
    )


def listing_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per batch how often each JSON key found in the dataset is present and populated."""
    return flatten_listings(
        read_raw_listings(spark, data_dir), Workspace.scratch(spark, "listings")
    )
