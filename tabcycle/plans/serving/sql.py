"""DuckDB reference queries for the serving dashboard panels."""

from tabcycle.operators.monitoring import LATENCY_BOUNDS_MS
from tabcycle.plans.serving.panels import PENGUIN_SPECIES, COVER_TYPES
from tabcycle.plans.sql import expand_template

_REQUEST_AGGREGATES = """count(*) AS n_requests, count(*) FILTER (status = 'success') AS n_success,
    count(*) FILTER (status = 'failed') AS n_failed"""
_BUCKET_BOUNDS = list(LATENCY_BOUNDS_MS)

SERVING_DASHBOARD = f"""
SELECT minute_start, n_requests, n_success, n_failed,
       {expand_template("(sum(n_@) OVER (ORDER BY minute_start))::BIGINT AS total_@", ["requests", "success", "failed"])},
       n_requests / 60 AS requests_per_second, n_failed / n_requests AS error_ratio, mean_latency_ms
FROM (
    SELECT date_trunc('minute', inference_timestamp) AS minute_start, {_REQUEST_AGGREGATES},
           avg(response_time_ms) FILTER (status = 'success') AS mean_latency_ms
    FROM inference_log GROUP BY ALL
)"""

REQUEST_SUMMARY = f"""
SELECT summary_level, if(summary_level = 'all', '', model_name) AS model_name,
       if(summary_level = 'version', model_version, '') AS model_version, {_REQUEST_AGGREGATES},
       min(response_time_ms) AS min_ms, avg(response_time_ms) AS mean_ms, max(response_time_ms) AS max_ms
FROM inference_log, unnest(['version', 'model', 'all']) AS levels(summary_level) GROUP BY 1, 2, 3"""

FIRST_ERRORS = """
SELECT model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY inference_timestamp, inference_id))::INT AS error_no,
       inference_id, inference_timestamp, left(error_message, 200) AS error_excerpt,
       greatest(count(*) OVER (PARTITION BY model_name) - 5, 0) AS n_more
FROM inference_log WHERE status = 'failed' QUALIFY error_no <= 5"""

RECENT_PREDICTION_MIX = f"""
SELECT model_name, prediction,
       CASE WHEN model_name = 'readmission' THEN if(prediction = 1, 'at risk', 'not at risk')
            WHEN prediction = floor(prediction) THEN coalesce(
                if(model_name = 'forest_cover', MAP {COVER_TYPES}, MAP {PENGUIN_SPECIES})[prediction::BIGINT],
                prediction::BIGINT::VARCHAR) END AS class_name,
       count(*) AS n_requests
FROM inference_log
WHERE inference_timestamp > (SELECT max(inference_timestamp) FROM inference_log) - INTERVAL 1 HOUR
  AND status = 'success' AND model_name IN ('readmission', 'forest_cover', 'bird_species')
GROUP BY model_name, prediction"""

REQUEST_RATE_BY_STATUS = """
SELECT *, n_requests / 60 AS requests_per_second,
       n_requests / sum(n_requests) OVER (PARTITION BY window_start) AS status_share
FROM (
    SELECT time_bucket(INTERVAL 15 SECOND, inference_timestamp) - to_seconds(back) AS window_start,
           coalesce(status, 'unknown') AS status, count(*) AS n_requests
    FROM inference_log, range(0, 60, 15) AS offsets(back) GROUP BY 1, 2
)"""

LATENCY_BUCKETS = f"""
SELECT model_name, time_bucket(INTERVAL 5 MINUTE, inference_timestamp) AS window_start, bucket_no::INT AS bucket_no,
       bound::DOUBLE AS upper_ms, count(*) FILTER (bound IS NULL OR response_time_ms <= bound) AS n_at_most
FROM inference_log, unnest({_BUCKET_BOUNDS} || [NULL]) WITH ORDINALITY AS bounds(bound, bucket_no)
WHERE status = 'success' GROUP BY ALL"""

_INTERPOLATED_QUANTILE_TEMPLATE = """coalesce(
    arg_min(lower + (bound - lower) * (@ * n / 100 - below) / (within - below), bound) FILTER (100 * within >= @ * n),
    10000) AS p@_ms"""

LATENCY_BUCKET_QUANTILES = f"""
WITH counts AS (
    SELECT date_trunc('minute', inference_timestamp) - to_minutes(back) AS window_start, bound,
           count(*) AS n, count(*) FILTER (response_time_ms <= bound) AS within
    FROM inference_log, range(5) AS offsets(back), unnest({_BUCKET_BOUNDS}) AS bounds(bound)
    WHERE status = 'success' GROUP BY ALL
)
SELECT window_start, n AS n_requests, {expand_template(_INTERPOLATED_QUANTILE_TEMPLATE, ["50", "95", "99"])}
FROM (
    SELECT *, lag(bound, 1, 0) OVER buckets AS lower, lag(within, 1, 0) OVER buckets AS below
    FROM counts WINDOW buckets AS (PARTITION BY window_start ORDER BY bound)
) GROUP BY window_start, n"""

CPU_COUNTER_RATE = """
SELECT instance_name, date_trunc('minute', sampled_at) AS minute_start,
       sum(if(sample_value < previous, sample_value, sample_value - previous)) AS cpu_seconds,
       cpu_seconds / 60 AS cpu_cores, count(*) FILTER (sample_value < previous) AS n_restarts
FROM (
    SELECT *, lag(sample_value) OVER (PARTITION BY instance_name ORDER BY sampled_at) AS previous
    FROM (SELECT DISTINCT * FROM process_samples WHERE metric = 'cpu_seconds_total' AND isfinite(sample_value))
) WHERE previous IS NOT NULL GROUP BY 1, 2"""

MEMORY_GAUGE_LAST = """
SELECT instance_name, step_time, max(sampled_at) AS sampled_at, arg_max(sample_value, sampled_at) AS memory_bytes
FROM (
    SELECT *, date_trunc('minute', sampled_at) + to_minutes(ahead) AS step_time
    FROM process_samples, range(6) AS offsets(ahead)
    WHERE metric = 'resident_memory_bytes' AND isfinite(sample_value)
) WHERE sampled_at <= step_time AND sampled_at > step_time - INTERVAL 5 MINUTE GROUP BY ALL"""
