import json
import re

from tabcycle.plans.models.inputs import model_input_schemas
from tests.support import rows, run_sql

SERVICES = {"house_price": ("price", None), "readmission": ("readmission", "features")}


def members(body, parent_key):
    try:
        value = json.loads(body)
        value = value[parent_key] if parent_key else value
    except (ValueError, TypeError, KeyError):
        return {}
    return value if isinstance(value, dict) else {}


def state(payload, name, input_type):
    if payload.get(name) is None:
        return "null" if name in payload else "absent"
    is_number = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", str(payload[name]), re.ASCII
    )
    return (
        "fits"
        if (isinstance(payload[name], str) if input_type == "string" else is_number)
        else "mistyped"
    )


def test_input_schemas_and_validation_counts_match_python_reference(spark, small):
    actual = rows(model_input_schemas(spark, small))
    numeric_types = {(row[0], row[2]) for row in actual if row[2] != "string"}
    assert numeric_types == {("house_price", "double"), ("readmission", "int")}
    assert [row[0] for row in actual] == ["house_price"] * 7 + ["readmission"] * 20
    for model, (service, parent_key) in SERVICES.items():
        bodies = run_sql(
            f"SELECT body FROM predict_requests WHERE service = '{service}'", small
        )["body"].to_pylist()
        model_rows = [row[1:] for row in actual if row[0] == model]
        states = [
            [state(members(body, parent_key), name, input_type) for body in bodies]
            for name, input_type, *_ in model_rows
        ]
        n_rejected = sum(
            not {"absent", "mistyped"}.isdisjoint(request_states)
            for request_states in zip(*states, strict=True)
        )
        expected = [
            (
                len(bodies),
                *map(field_states.count, ("absent", "null", "mistyped")),
                n_rejected,
            )
            for field_states in states
        ]
        assert [row[2:] for row in model_rows] == expected
