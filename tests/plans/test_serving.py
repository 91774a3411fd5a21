from datetime import UTC, datetime

from tabcycle.plans.serving.panels import inference_log_export
from tests.support import rows


def test_log_export_assigns_unique_deterministic_ids(spark, data_dir):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    records = [
        (key, "same caller id", timestamp, "m", None, ms)
        for key, ms in [(-1, 1234.5678), (2**63 - 1, 0.0)]
    ]
    schema = (
        "inference_id bigint, request_id string, inference_timestamp timestamp, model_name string, status string, "
        "response_time_ms double"
    )
    exported_df = inference_log_export(
        spark, data_dir("inference_log", schema, records)
    )
    iso_ts = "1969-12-31T23:59:59.999999Z"
    assert rows(exported_df.drop("request_id")) == [
        (-1, iso_ts, "m", None, 1.234568),
        (2**63 - 1, iso_ts, "m", None, 0.0),
    ]
    assert (
        len(
            {
                *rows(exported_df, "request_id"),
                *rows(exported_df.repartition(2), "request_id"),
            }
        )
        == 2
    )
