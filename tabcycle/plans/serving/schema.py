"""Schemas and readers for the tables written by the prediction services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.sources.tables import read_table

REQUEST_SCHEMA = "arrival_no bigint, request_id string, received_at timestamp, service string, model_name string, body string"
LOG_SCHEMA = (
    "inference_id bigint, request_id string, inference_timestamp timestamp, input_data string, model_name string, "
    "model_version string, prediction double, score double, response_time_ms double, status string, "
    "error_message string"
)


def read_requests(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests", heavy=True).filter(
        F.col("service") == service
    )


def read_inference_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_log")


def read_metric_samples(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return read_table(spark, data_dir, "process_samples").filter(
        F.col("metric") == metric
    )
