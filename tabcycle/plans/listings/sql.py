"""DuckDB reference queries for the listing jobs."""

from tabcycle.plans.listings.schema import (
    CATEGORICAL_COLUMNS,
    LISTING_SPEC,
    NUMERIC_COLUMNS,
)
from tabcycle.plans.sql import (
    expand_template,
    json_number,
    json_object,
    json_string,
    build_union_all,
)

_STRING_FIELD_TEMPLATE = (
    f"nullif(nullif(nullif({json_string('doc', '@')}, ''), 'None'), 'null')"
)
_LISTINGS_CTES = f"""
listings AS (
    SELECT raw_id, batch_id, doc, coalesce(json_keys(doc), []) AS keys,
           {expand_template(json_number("doc", "@") + " AS @", [*NUMERIC_COLUMNS, "price"])}, {expand_template(_STRING_FIELD_TEMPLATE + " AS @", CATEGORICAL_COLUMNS)}
    FROM (SELECT *, {json_object("record_data")} AS doc FROM listing_records)
),
gates AS (
    SELECT *, n_unpriced / n_records AS unpriced_share, missing_keys = '' AS schema_ok,
           5 * n_unpriced <= n_records AS quality_ok, schema_ok AND quality_ok AS passed
    FROM (
        SELECT batch_id, count(*) AS n_records,
               concat_ws(',', {expand_template("if(bool_or('@' IN keys), NULL, '@')", sorted(LISTING_SPEC.fields))}) AS missing_keys,
               count(*) - count(price) AS n_unpriced
        FROM listings GROUP BY batch_id
    )
),
cells AS (
    SELECT * FROM (
        {build_union_all("SELECT batch_id, price, '@' AS field_name, @ AS x, NULL::VARCHAR AS category FROM listings", NUMERIC_COLUMNS)}
        UNION ALL {build_union_all("SELECT batch_id, price, '@', NULL, @ FROM listings", CATEGORICAL_COLUMNS)}
    ) WHERE x IS NOT NULL OR category IS NOT NULL
)"""


def _build_chi_square_p_value_sql(statistic: str, dof: str) -> str:
    a, x = f"({dof}) / 2", f"({statistic}) / 2"
    term = f"exp(({a} + i) * ln({x}) - {x} - lgamma({a} + i + 1))"
    return f"""CASE WHEN {statistic} IS NULL OR {x} > 3 * {a} + 100 THEN 0 WHEN {statistic} <= 0 OR {dof} = 0 THEN 1
        ELSE 1 - list_sum([{term} FOR i IN range((2 * {x} + 200)::BIGINT)]) END"""


def _build_drift_ctes(
    baseline_predicate: str, current_predicate: str = "c.batch_id = b.batch_id"
) -> str:
    """Build drift test CTEs for each batch `b`. The predicates select its baseline and current samples from `c`."""
    return f"""{_LISTINGS_CTES},
paired AS (
    SELECT b.batch_id, field_name, x, category,
           count(*) FILTER (c.price IS NOT NULL AND {baseline_predicate}) AS a, count(*) FILTER ({current_predicate}) AS b
    FROM gates b, cells c GROUP BY ALL
),
shares AS (
    SELECT *, sum(a) OVER field AS m, sum(b) OVER field AS n, a / m AS p, b / n AS q, (a + b) / (m + n) AS pooled,
           abs(sum(a) OVER ordered / m - sum(b) OVER ordered / n) AS gap, lead(x) OVER ordered - x AS step,
           sum(a * x) OVER field / m AS mean
    FROM paired WHERE a + b > 0
    WINDOW field AS (PARTITION BY batch_id, field_name), ordered AS (PARTITION BY batch_id, field_name ORDER BY x)
),
sums AS (
    SELECT batch_id, field_name, m::BIGINT AS m, n::BIGINT AS n, count(*) AS k, count(x) > 0 AS is_numeric,
           max(gap) AS ks, coalesce(sum(gap * step), 0) AS area, sqrt(sum(p * (x - mean) ** 2)) AS spread,
           if(min(a) > 0, sum((b - p * n) ** 2 / (p * n)), NULL) AS chi,
           max(if(pooled = 1, 0, (q - p) ** 2 / (pooled * (1 - pooled) * (1 / m + 1 / n)))) AS z_squared,
           sqrt(greatest(0, sum(if(a > 0, p * ln(2 * p / (p + q)), 0) + if(b > 0, q * ln(2 * q / (p + q)), 0)) / 2))
               AS jensen_shannon
    FROM shares WHERE m > 0 AND n > 0 GROUP BY batch_id, field_name, m, n
),
tests AS (
    SELECT *, area / greatest(spread, 0.001) AS wasserstein, ks * sqrt(m * n / (m + n)) AS scaled,
           greatest(1e-9, if(scaled < 0.01, 1,
               2 * list_sum([(-1) ** (j - 1) * exp(-2 * (j * scaled) ** 2) FOR j IN range(1, 1000)]))) AS ks_p,
           greatest(1e-9, {_build_chi_square_p_value_sql("chi", "k - 1")}) AS chi_p,
           greatest(1e-9, {_build_chi_square_p_value_sql("z_squared", "1")}) AS z_p
    FROM sums
),
report AS (
    SELECT batch_id, field_name, k AS n_distinct,
           CASE WHEN m > 1000 THEN if(is_numeric AND k > 5, 'wasserstein', 'jensen_shannon')
                WHEN is_numeric AND k > 5 THEN 'ks' WHEN k > 2 THEN 'chi_square' ELSE 'proportion_z' END AS test_name,
           CASE test_name WHEN 'ks' THEN ks_p WHEN 'chi_square' THEN chi_p WHEN 'proportion_z' THEN z_p
                WHEN 'wasserstein' THEN wasserstein ELSE jensen_shannon END AS score,
           if(m > 1000, score >= 0.1, score < 0.05) AS drifted
    FROM tests
)"""


_HISTORY_DRIFT_CTES = _build_drift_ctes("c.batch_id < b.batch_id")

LISTING_BATCH_GATES = f"WITH {_LISTINGS_CTES} SELECT * FROM gates"

LISTING_CLEAN_LAYER = f"""WITH {_LISTINGS_CTES}
SELECT raw_id, batch_id, {expand_template("coalesce(@, 0) AS @", NUMERIC_COLUMNS)},
       {expand_template("coalesce(@, 'unknown') AS @", CATEGORICAL_COLUMNS)}, price
FROM listings JOIN gates USING (batch_id) WHERE passed AND price IS NOT NULL"""

LISTING_FIELD_GAP_CHECKS = f"""WITH {_LISTINGS_CTES}
SELECT batch_id, field_name, gaps / n AS observed, 0.2::DOUBLE AS threshold, 5 * gaps <= n AS passed
FROM ({build_union_all("SELECT batch_id, '@', count(*) - count(@), count(*) FROM listings GROUP BY 1", LISTING_SPEC.fields)})
    AS counts(batch_id, field_name, gaps, n)"""

LISTING_JSON_FLATTEN = f"""WITH {_LISTINGS_CTES}
SELECT batch_id, json_key, count(*) AS n_records, count(*) FILTER (json_key IN keys) AS n_present,
       count(*) FILTER (json_type(doc, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')) != 'NULL') AS n_filled
FROM listings, (SELECT DISTINCT unnest(keys) AS json_key FROM listings) GROUP BY ALL"""

LISTING_NUMERIC_SUMMARY = f"""WITH {_LISTINGS_CTES}
SELECT batch_id, field_name, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
       stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM ({build_union_all("SELECT batch_id, '@' AS field_name, @ AS x FROM listings", [*NUMERIC_COLUMNS, "price"])}) GROUP BY ALL"""

LISTING_ONE_HOT = f"""WITH {_LISTINGS_CTES},
filled AS (SELECT raw_id, batch_id, {expand_template("coalesce(@, 'unknown') AS @", CATEGORICAL_COLUMNS)} FROM listings),
training AS (SELECT * FROM filled WHERE batch_id < (SELECT max(batch_id) FROM filled)),
slots AS (
    SELECT *, (row_number() OVER (ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, name), category) - 1)::INT AS slot
    FROM ({build_union_all("SELECT DISTINCT '@' AS name, @ AS category FROM training", CATEGORICAL_COLUMNS)})
)
SELECT raw_id, (SELECT count(*)::INT FROM slots) AS n_slots,
       {expand_template("(SELECT slot FROM slots WHERE name = '@' AND category = @) AS @_slot", CATEGORICAL_COLUMNS)}
FROM filled"""

LISTING_NEW_CATEGORIES = f"""WITH {_LISTINGS_CTES}
SELECT batch_id, field_name, category, count(*) AS n_records FROM cells c
WHERE field_name IN ('city', 'state')
  AND batch_id > (SELECT min(batch_id) FROM listings WHERE price IS NOT NULL)
  AND NOT EXISTS (FROM cells h WHERE h.price IS NOT NULL AND h.batch_id < c.batch_id
                                 AND h.field_name = c.field_name AND h.category = c.category)
GROUP BY ALL"""

DRIFT_KS = f"""WITH {_HISTORY_DRIFT_CTES}
SELECT batch_id, field_name, m AS n_history, n AS n_current, ks AS statistic, ks_p AS p_value, ks_p < 0.05 AS drifted
FROM tests WHERE is_numeric"""

DRIFT_WASSERSTEIN = f"""WITH {_HISTORY_DRIFT_CTES}
SELECT batch_id, field_name, m AS n_history, n AS n_current, area AS raw_distance, wasserstein AS distance,
       wasserstein >= 0.1 AS drifted
FROM tests WHERE is_numeric"""

DRIFT_CHI_SQUARE = f"""WITH {_HISTORY_DRIFT_CTES}
SELECT batch_id, field_name, k AS n_categories, chi AS statistic, chi_p AS p_value, chi_p < 0.05 AS drifted
FROM tests WHERE NOT is_numeric"""

DRIFT_JENSEN_SHANNON = f"""WITH {_HISTORY_DRIFT_CTES}
SELECT batch_id, field_name, m AS n_history, n AS n_current, jensen_shannon AS distance, distance >= 0.1 AS drifted
FROM tests WHERE NOT is_numeric"""

DRIFT_AGAINST_OTHER_BATCHES = f"""WITH {_build_drift_ctes("c.batch_id != b.batch_id")}
SELECT batch_id, field_name, m AS n_baseline, n AS n_current, jensen_shannon AS distance, distance >= 0.1 AS drifted
FROM tests WHERE NOT is_numeric"""

DRIFT_PROPORTION_Z = f"""WITH {_HISTORY_DRIFT_CTES},
for_sale AS (
    SELECT batch_id, sum(a)::BIGINT AS m, sum(b)::BIGINT AS n,
           sum(if(category = 'ready for sale', a, 0)) AS old, sum(if(category = 'ready for sale', b, 0)) AS new
    FROM paired WHERE field_name = 'status' GROUP BY batch_id HAVING m > 0 AND n > 0
),
scores AS (
    SELECT *, (old + new) / (m + n) AS p,
           if(p IN (0, 1), 0, (new / n - old / m) / sqrt(p * (1 - p) * (1 / m + 1 / n))) AS z
    FROM for_sale
)
SELECT batch_id, m AS n_history, n AS n_current, old / m AS history_share, new / n AS current_share, z AS z_score,
       greatest(1e-9, {_build_chi_square_p_value_sql("z * z", "1")}) AS p_value, p_value < 0.05 AS drifted
FROM scores"""

LISTING_DRIFT_REPORT = f"WITH {_HISTORY_DRIFT_CTES} SELECT * FROM report"

LISTING_RETRAIN_DECISIONS = f"""
WITH {_build_drift_ctes("c.batch_id < b.batch_id AND c.batch_id IN (SELECT batch_id FROM gates WHERE passed)")},
facts AS (
    SELECT batch_id, n_records, passed,
           (SELECT count(price) FROM listings l JOIN gates h USING (batch_id)
            WHERE h.passed AND l.batch_id < g.batch_id) AS n_history,
           (SELECT count(*) FROM report r WHERE r.batch_id = g.batch_id AND drifted) AS found
    FROM gates g
)
SELECT batch_id, n_records, n_history, if(passed AND n_history >= 100, found, NULL)::INT AS n_drifted,
       CASE WHEN NOT passed THEN 'failed_gate' WHEN n_history < 100 THEN 'cold_start'
            WHEN found >= 4 THEN 'drift' ELSE 'stable' END AS reason,
       reason IN ('cold_start', 'drift') AS retrain
FROM facts"""

LISTING_LATEST_BATCH_DRIFT = f"""
WITH {_build_drift_ctes("c.batch_id != b.batch_id")},
latest AS (SELECT max(batch_id) FROM listings)
SELECT *, n_drifted >= 4 OR n_baseline < 100 AS drifted FROM (
    SELECT (SELECT count(price) FROM listings WHERE batch_id != (FROM latest)) AS n_baseline,
           count(*)::INT AS n_drifted, coalesce(string_agg(field_name, ',' ORDER BY field_name), '') AS drifted_fields
    FROM report WHERE batch_id = (FROM latest) AND drifted
)"""

SERVING_INPUT_DRIFT = f"""WITH {_LISTINGS_CTES},
inputs AS (
    SELECT date_trunc('hour', inference_timestamp) AS hour_start, {json_object("input_data")} AS doc
    FROM inference_log WHERE model_name = 'house_price'
),
sides AS (
    SELECT hour_start, field_name, x, 1 AS a, 0 AS b FROM cells, (SELECT DISTINCT hour_start FROM inputs)
    WHERE price IS NOT NULL
    UNION ALL {build_union_all(f"SELECT hour_start, '@', {json_number('doc', '@')}, 0, 1 FROM inputs", NUMERIC_COLUMNS)}
),
steps AS (
    SELECT *, sum(a) OVER field AS m, sum(b) OVER field AS n,
           abs(sum(a) OVER ordered / m - sum(b) OVER ordered / n) * (lead(x) OVER ordered - x) AS area
    FROM sides WHERE x IS NOT NULL
    WINDOW field AS (PARTITION BY hour_start, field_name), ordered AS (PARTITION BY hour_start, field_name ORDER BY x)
)
SELECT hour_start, field_name, m::BIGINT AS n_training, n::BIGINT AS n_serving,
       sum(area) / greatest(stddev_pop(x) FILTER (a = 1), 0.001) AS distance, distance >= 0.1 AS drifted
FROM steps WHERE m > 0 AND n > 0 GROUP BY hour_start, field_name, m, n"""

_NUMERIC_FIELD_TEMPLATE = json_number("doc", "@")
_NULL_OR_STRING_TEMPLATE = "json_type(doc, '@') IN ('NULL', 'VARCHAR')"
_FORM_RULES = {
    "acre_lot": f"{_NUMERIC_FIELD_TEMPLATE} BETWEEN 0.01 AND 100",
    "bath": f"{_NUMERIC_FIELD_TEMPLATE} BETWEEN 1 AND 10",
    "bed": f"{_NUMERIC_FIELD_TEMPLATE} BETWEEN 1 AND 10",
    "brokered_by": f"json_type(doc, '@') = 'NULL' OR {_NUMERIC_FIELD_TEMPLATE} >= 1 AND {_NUMERIC_FIELD_TEMPLATE} % 1 = 0",
    "city": "json_type(doc, '@') = 'VARCHAR'",
    "house_size": f"{_NUMERIC_FIELD_TEMPLATE} BETWEEN 100 AND 20000",
    "prev_sold_date": _NULL_OR_STRING_TEMPLATE,
    "state": "json_type(doc, '@') = 'VARCHAR'",
    "status": f"{json_string('doc', '@')} IN ('ready for sale', 'ready to build')",
    "street": _NULL_OR_STRING_TEMPLATE,
    "zip_code": _NULL_OR_STRING_TEMPLATE,
}
_INVALID_FIELD_EXPRS = ", ".join(
    expand_template(f"if(NOT json_exists(doc, '@') OR {rule}, NULL, '@')", [key])
    for key, rule in _FORM_RULES.items()
)

PRICE_REQUEST_VALIDATION = f"""
SELECT arrival_no, request_id, bad_fields = '' AS is_valid, bad_fields FROM (
    SELECT *, if(doc IS NULL, 'body', concat_ws(',', {_INVALID_FIELD_EXPRS})) AS bad_fields
    FROM (SELECT *, {json_object("body")} AS doc FROM predict_requests WHERE service = 'price')
)"""
