import json
from datetime import UTC, datetime

import pyarrow.csv
import pyarrow.parquet
import pytest
from tests.support import get_data_dir

REQUEST_SCHEMA = "arrival_no bigint, request_id string, received_at timestamp, model_name string, body string"


@pytest.fixture
def small():
    return get_data_dir("sf0.001")


@pytest.fixture
def requests(frame):
    """Return a factory that builds a DataFrame of synthetic requests. Non-string bodies are serialized as JSON."""

    def make_requests(bodies, ids=None, models=None):
        received_at = datetime(2026, 1, 31, 8, 5, 9, 120000, UTC)
        payloads = [
            body if isinstance(body, str) else json.dumps(body) for body in bodies
        ]
        records = [
            (i, ids[i] if ids else str(i), received_at, models and models[i], payload)
            for i, payload in enumerate(payloads)
        ]
        return frame(REQUEST_SCHEMA, records)

    return make_requests


@pytest.fixture
def data_dir(frame, tmp_path):
    """Return a helper that writes test rows as a Parquet input table and returns the data directory."""

    def write_table(name, schema, records):
        frame(schema, records).write.parquet(
            str(tmp_path / "tables" / f"{name}.parquet")
        )
        return str(tmp_path / "tables")

    return write_table
