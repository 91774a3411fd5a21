"""DuckDB reference queries for the penguin jobs."""

from tabcycle.plans.penguins.schema import (
    CATEGORICAL_COLUMNS,
    COLUMNS,
    MEASUREMENT_COLUMNS,
    NUMERIC_COLUMNS,
)
from tabcycle.plans.sql import expand_template, number

_NULLIFY_MISSING_TEMPLATE = "nullif(nullif(@, ''), 'NA')"
_CAST_COLUMNS_CLAUSE = f"""REPLACE ({expand_template(number("@") + " AS @", NUMERIC_COLUMNS)}, {expand_template(_NULLIFY_MISSING_TEMPLATE + " AS @", ["species", *CATEGORICAL_COLUMNS])})"""
_Z_SCORE_TEMPLATE = "(@ - (SELECT avg(@) FROM training)) / (SELECT if(min(@) = max(@), 1, stddev_pop(@)) FROM training)"

TYPED_PENGUINS = f"SELECT * {_CAST_COLUMNS_CLAUSE} FROM penguin_rows"
COMPLETE_PENGUINS = f"SELECT * FROM ({TYPED_PENGUINS}) WHERE COLUMNS(*) IS NOT NULL"

_CSV_LINES_CTE = r"""
lines AS (
    SELECT file_id, generate_subscripts(all_lines, 1) - 1 AS row_no, unnest(all_lines) AS line
    FROM (
        SELECT file_id, [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line != ''] AS all_lines
        FROM landed_files WHERE suffix(file_path, '.csv')
    )
),
parsed AS (
    SELECT file_id, row_no, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields FROM lines
),
headers AS (SELECT file_id, fields AS header FROM parsed WHERE row_no = 0)"""

SOURCE_FILE_AUDIT = f"""WITH {_CSV_LINES_CTE}
SELECT file_id, file_path, strlen(file_text) AS size_bytes,
       CASE WHEN size_bytes < 1024 THEN 'too_small'
            WHEN strlen(regexp_extract(file_text, '(?is)^.*?<(!doctype )?html')) BETWEEN 1 AND 2048 THEN 'html'
            WHEN header IS NULL OR EXISTS (
                FROM parsed p WHERE p.file_id = f.file_id AND row_no <= 5 AND len(fields) > len(header)
            ) THEN 'bad_head' ELSE 'ok' END AS verdict
FROM landed_files f LEFT JOIN headers USING (file_id) WHERE suffix(file_path, '.csv')"""

CSV_TYPED_LOAD = f"""WITH {_CSV_LINES_CTE}
SELECT * {_CAST_COLUMNS_CLAUSE} FROM (
    SELECT file_id, row_no::INT AS row_no, {expand_template("fields[list_position(header, '@')] AS @", COLUMNS)}
    FROM parsed JOIN headers USING (file_id)
    WHERE row_no > 0 AND len(fields) <= 8 AND list_sort(header) = {sorted(COLUMNS)}
)"""

STORED_TABLE_RELOAD = "SELECT line_no, species, island, body_mass_g FROM penguin_rows WHERE species NOT IN ('', 'NA')"

PENGUIN_TRAINING_CHECKS = f"""WITH complete AS ({COMPLETE_PENGUINS})
SELECT check_name, observed, threshold::BIGINT AS threshold,
       if(check_name = 'blank_labels', observed = 0, observed >= threshold) AS passed
FROM (VALUES
    ('rows_loaded', (SELECT count(*) FROM penguin_rows), 1),
    ('blank_labels', (SELECT count(*) FROM penguin_rows WHERE coalesce(species, '') IN ('', 'NA')), 0),
    ('rows_without_blanks',
     (SELECT count(*) FROM penguin_rows WHERE {expand_template("@ NOT IN ('', 'NA')", COLUMNS, " AND ")}), 1),
    ('rows_to_split', (SELECT count(*) FROM complete), 11),
    ('rows_to_train', (SELECT count(*) FROM complete), 100),
    ('classes', (SELECT count(DISTINCT species) FROM complete), 2)
) AS checks(check_name, observed, threshold)"""

_ONE_HOT_TEMPLATE = "[(known = @)::INT FOR known IN (SELECT list_sort(list(DISTINCT t.@)) FROM training t)] AS @_flags"

PENGUIN_FEATURE_MATRIX = f"""
WITH measured AS (FROM ({TYPED_PENGUINS}) WHERE COLUMNS(* EXCLUDE species) IS NOT NULL),
training AS (FROM measured WHERE species IS NOT NULL)
SELECT line_no, species IS NOT NULL AS is_training, {expand_template(_Z_SCORE_TEMPLATE + " AS @", NUMERIC_COLUMNS)},
       {expand_template(_ONE_HOT_TEMPLATE, CATEGORICAL_COLUMNS)}
FROM measured WHERE EXISTS (FROM training)"""

PENGUIN_KNN_CLASSIFY = f"""
WITH measured AS (FROM ({TYPED_PENGUINS}) WHERE {expand_template("@ IS NOT NULL", MEASUREMENT_COLUMNS, " AND ")}),
training AS (FROM measured WHERE species IS NOT NULL),
birds AS (SELECT line_no, species, {expand_template(_Z_SCORE_TEMPLATE + " AS @", MEASUREMENT_COLUMNS)} FROM measured),
nearest AS (
    SELECT q.line_no, distance_kind, t.species,
           round(if(distance_kind = 'manhattan', {expand_template("abs(q.@ - t.@)", MEASUREMENT_COLUMNS, " + ")},
                    sqrt({expand_template("(q.@ - t.@) ** 2", MEASUREMENT_COLUMNS, " + ")})), 9) AS distance
    FROM birds q, birds t, unnest(['manhattan', 'euclidean']) AS kinds(distance_kind)
    WHERE q.species IS NULL AND t.species IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q.line_no, distance_kind ORDER BY distance, t.line_no) <= 5
),
votes AS (
    SELECT line_no, distance_kind, species, count(*) AS heads, max(distance) AS farthest,
           if(min(min(distance)) OVER (PARTITION BY line_no, distance_kind) = 0,
              count(*) FILTER (distance = 0), sum(1 / distance ORDER BY distance)) AS weight
    FROM nearest GROUP BY line_no, distance_kind, species
)
SELECT line_no, distance_kind, first(species ORDER BY heads DESC, species) AS uniform_vote,
       first(species ORDER BY weight DESC, species) AS weighted_vote, max(farthest) AS kth_distance
FROM votes GROUP BY ALL"""
