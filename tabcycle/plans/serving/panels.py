"""Serving dashboard panels. Late-arriving rows are assigned to windows by event time."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcycle.functions.numbers import adjust_numeric
from tabcycle.functions.times import HOUR, MINUTE, floor_time
from tabcycle.operators import monitoring
from tabcycle.operators.cleaning import add_request_metadata
from tabcycle.operators.monitoring import LATENCY, SUCCESS, TIME
from tabcycle.operators.profiling import approx_quantiles
from tabcycle.operators.relational import decode_labels
from tabcycle.plans.serving.schema import read_inference_log, read_metric_samples

PERCENTILES = {
    "p50_ms": Fraction(50, 100),
    "p95_ms": Fraction(95, 100),
    "p99_ms": Fraction(99, 100),
}
# Class names for each classifier, keyed by class code.
COVER_TYPES = {
    0: "Spruce/Fir",
    1: "Lodgepole Pine",
    2: "Ponderosa Pine",
    3: "Cottonwood/Willow",
    4: "Aspen",
    5: "Douglas-fir",
    6: "Krummholz",
}
PENGUIN_SPECIES = {0: "Duskwing", 1: "Frostbill", 2: "Slatecap"}


def serving_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute request counts, running totals, request rate, error ratio and mean latency."""
    return monitoring.traffic_panel(
        read_inference_log(spark, data_dir)
    ).withColumnRenamed("window_start", "minute_start")


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, successes, failures and latency per model version, per model and overall."""
    return monitoring.request_summary(read_inference_log(spark, data_dir))


def first_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five failed requests per model, with a count of the remaining failures."""
    return monitoring.first_errors(read_inference_log(spark, data_dir))


def recent_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the last hour's predictions per classifier and class, with readable class names."""
    class_code = F.col("prediction")
    labels_by_model = {
        "readmission": F.when(class_code == 1, "at risk").otherwise("not at risk"),
        "forest_cover": decode_labels(class_code, COVER_TYPES),
        "bird_species": decode_labels(class_code, PENGUIN_SPECIES),
    }
    class_name = F.coalesce(
        *[
            F.when(F.col("model_name") == model, label)
            for model, label in labels_by_model.items()
        ]
    )
    counts_df = monitoring.count_recent_predictions(
        read_inference_log(spark, data_dir)
    ).filter(F.col("model_name").isin(*labels_by_model))
    return counts_df.select(
        "model_name", class_code, class_name.alias("class_name"), "n_requests"
    )


def request_rate_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by status over a one-minute window that slides every 15 seconds."""
    return monitoring.request_rate(
        read_inference_log(spark, data_dir).fillna("unknown", "status"),
        "status",
        MINUTE,
        slide=15,
    )


def latency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative latency histogram per model and five-minute window."""
    return monitoring.latency_buckets(
        read_inference_log(spark, data_dir), ["model_name"], 5 * MINUTE
    )


def latency_bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate latency percentiles from the histogram over a five-minute window that slides every minute."""
    return monitoring.latency_quantiles(
        read_inference_log(spark, data_dir), PERCENTILES, 5 * MINUTE, slide=MINUTE
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles per model with a quantile sketch, which is more precise than fixed buckets."""
    successful_df = read_inference_log(spark, data_dir).filter(
        F.col("status") == SUCCESS
    )
    hourly_df = successful_df.withColumn("hour_start", floor_time(F.col(TIME), HOUR))
    group_columns = ["model_name", "hour_start"]
    quantiles = {name: float(probability) for name, probability in PERCENTILES.items()}
    return approx_quantiles(
        hourly_df, [LATENCY], group_columns, quantiles, rank_error=0.0005
    ).select(
        *group_columns,
        F.col("n_values").alias("n_requests"),
        *PERCENTILES,
        F.col("max_value").alias("max_ms")
    )


def cpu_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU cores used per instance and minute from a counter that resets on process restart."""
    rates_df = monitoring.counter_rate(
        read_metric_samples(spark, data_dir, "cpu_seconds_total"), ["instance_name"]
    )
    column_renames = {
        "window_start": "minute_start",
        "increase": "cpu_seconds",
        "per_second": "cpu_cores",
    }
    return rates_df.withColumnsRenamed(column_renames)


def memory_gauge_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memory usage per instance and minute, forward-filling samples less than five minutes old."""
    resampled_df = monitoring.gauge_last(
        read_metric_samples(spark, data_dir, "resident_memory_bytes"), ["instance_name"]
    )
    return resampled_df.withColumnRenamed("sample_value", "memory_bytes")


def inference_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the log for export with ISO timestamps, latency in seconds and generated IDs replacing client request IDs."""
    latency_seconds = adjust_numeric(F.col(LATENCY), scale=0.001, digits=6).alias(
        "response_seconds"
    )
    enriched_df = add_request_metadata(
        read_inference_log(spark, data_dir), TIME, ["inference_id"]
    )
    return enriched_df.select(
        "inference_id",
        "request_id",
        "logged_at",
        "model_name",
        "status",
        latency_seconds,
    )
