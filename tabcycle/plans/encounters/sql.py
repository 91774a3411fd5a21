"""DuckDB reference queries for the expected output of the hospital encounter jobs."""

from tabcycle.plans.encounters.schema import (
    COLUMN_TYPES,
    FEATURES,
    NUMERIC_FEATURES,
    STRING_COLUMNS,
    CATEGORICAL_FEATURES,
    UTILIZATION_COLUMNS,
)
from tabcycle.plans.sql import expand_template, build_union_all

_ENCOUNTERS_CTE = f"""stays AS (SELECT * REPLACE ({expand_template("nullif(nullif(@, ''), '?') AS @", STRING_COLUMNS)}) FROM encounters)"""
_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]+"
_TRIMMED_CTES = f"""{_ENCOUNTERS_CTE},
trimmed AS (SELECT * REPLACE ({expand_template(f"regexp_replace(@, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS @", STRING_COLUMNS)}) FROM stays)"""
_UTILIZATION_CTE = f"""usage AS ({build_union_all("SELECT line_no, '@' AS column_name, @::BIGINT AS x FROM encounters", UTILIZATION_COLUMNS)})"""

ENCOUNTER_CLEAN_LAYER = f"""WITH {_TRIMMED_CTES}
SELECT min(line_no) AS line_no, {expand_template("@", FEATURES)}, (readmitted = '<30')::INT AS target
FROM trimmed WHERE readmitted IS NOT NULL GROUP BY ALL"""

ENCOUNTER_INGEST_LEDGER = f"""
SELECT batch_id, max(line_no) AS last_line_no, count(*) AS rows_read, count(*) FILTER (copy = 1) AS rows_inserted
FROM (
    SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1) // 15000 + 1 AS batch_id,
           row_number() OVER (PARTITION BY {expand_template("@", COLUMN_TYPES)} ORDER BY line_no) AS copy
    FROM (SELECT * REPLACE ({expand_template("nullif(@, '') AS @", STRING_COLUMNS)}) FROM encounters)
) GROUP BY batch_id"""

ENCOUNTER_TABLE_SHAPE = """
SELECT CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'bigint' END AS data_type,
       count(*)::INT AS n_of_type, (sum(count(*)) OVER ())::INT AS n_columns,
       (SELECT count(*) FROM encounters) AS n_rows
FROM (DESCRIBE encounters) WHERE column_name != 'line_no' GROUP BY column_type"""

ENCOUNTER_NULL_PROFILE = f"""WITH {_ENCOUNTERS_CTE}
SELECT column_name, n_missing, n_missing / (SELECT count(*) FROM stays) AS missing_share
FROM ({build_union_all("SELECT '@' AS column_name, count(*) - count(@) AS n_missing FROM stays", COLUMN_TYPES)})
WHERE n_missing > 0"""

ENCOUNTER_VALUE_COUNTS = f"""WITH {_ENCOUNTERS_CTE}
SELECT column_name, coalesce(cell, '?') AS cell_value, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_of_all,
       nullif(count(cell), 0) / sum(count(cell)) OVER (PARTITION BY column_name) AS share_of_present
FROM ({build_union_all("SELECT '@' AS column_name, @ AS cell FROM stays", STRING_COLUMNS)}) GROUP BY column_name, cell"""

ENCOUNTER_HISTOGRAMS = f"""WITH {_UTILIZATION_CTE},
spans AS (
    SELECT column_name, 2 * min(x) - (min(x) = max(x))::INT AS low, 2 * max(x) + (min(x) = max(x))::INT AS high
    FROM usage WHERE x IS NOT NULL GROUP BY column_name
),
sixtieths AS (
    SELECT column_name, bin_no::INT AS bin_no,
           30 * low + (high - low) * (bin_no - 1) AS lower, 30 * low + (high - low) * bin_no AS upper
    FROM spans, range(1, 31) bins(bin_no)
)
SELECT column_name, bin_no, lower / 60 AS lower_edge, upper / 60 AS upper_edge,
       count(*) FILTER (60 * x >= lower AND (60 * x < upper OR bin_no = 30)) AS n_rows
FROM sixtieths JOIN usage USING (column_name) GROUP BY ALL"""

ENCOUNTER_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM encounters WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in UTILIZATION_COLUMNS
    for b in UTILIZATION_COLUMNS
)

ENCOUNTER_TARGET_RATES = f"""WITH {_ENCOUNTERS_CTE}
SELECT column_name, category, count(*) AS n_rows, count(*) FILTER (readmitted = '<30') AS n_positive,
       n_positive / n_rows AS positive_rate
FROM (
    SELECT 'all' AS column_name, 'all' AS category, readmitted FROM stays
    UNION ALL {build_union_all("SELECT '@', @, readmitted FROM stays", ["a1cresult", "insulin", "diabetesmed"])}
) WHERE readmitted IS NOT NULL AND category IS NOT NULL GROUP BY column_name, category"""

ENCOUNTER_TARGET_ENCODINGS = f"""WITH {_TRIMMED_CTES},
labels AS (
    SELECT readmitted, row_number() OVER (ORDER BY min(line_no)) - 1 AS code
    FROM trimmed WHERE readmitted IS NOT NULL GROUP BY readmitted
)
SELECT line_no, (readmitted = '<30')::INT AS early_target, (readmitted != 'NO')::INT AS any_target,
       CASE WHEN (SELECT count(*) FROM labels) <= 2 THEN (code = 0)::INT
            WHEN (SELECT count(*) FROM labels WHERE readmitted IN ('<30', '>30', 'NO')) = 3 THEN early_target
            ELSE code::INT END AS auto_target
FROM trimmed LEFT JOIN labels USING (readmitted)"""

_MODE_TEMPLATE = "(SELECT @ FROM training WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1) AS @"

ENCOUNTER_IMPUTATION = f"""WITH {_ENCOUNTERS_CTE},
training AS (FROM stays WHERE readmitted IS NOT NULL),
fills AS (SELECT {expand_template("median(@::DOUBLE) AS @", NUMERIC_FEATURES)}, {expand_template(_MODE_TEMPLATE, CATEGORICAL_FEATURES)} FROM training)
SELECT line_no, {expand_template("coalesce(s.@, f.@) AS @", [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES])},
       {expand_template("(s.@ IS NULL AND f.@ IS NOT NULL)::INT", FEATURES, " + ")} AS n_imputed
FROM stays s, fills f"""
