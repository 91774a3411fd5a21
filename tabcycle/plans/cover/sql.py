"""DuckDB reference queries for the expected output of the forest cover jobs."""

from tabcycle.plans.cover.schema import CATEGORICAL, FIELDS, MEASURES, WIDE_COLUMNS
from tabcycle.plans.sql import expand_template, number, build_union_all

FEED_ROWS = f"""
SELECT reply_id, row_no::INT AS row_no, coalesce(group_number, 1) AS group_number, batch_number, fetched_at,
       {", ".join(f"cells[{position}] AS {name}" for position, name in enumerate(FIELDS, 1))}
FROM (SELECT *, unnest(data_rows) AS cells, generate_subscripts(data_rows, 1) AS row_no FROM cover_replies)
WHERE len(cells) >= 13"""

_CELLS_CTE = f"""feed AS ({FEED_ROWS}),
cells AS ({build_union_all("SELECT reply_id, row_no, '@' AS field_name, nullif(@, '') AS cell FROM feed", FIELDS)})"""
_VALID_ROWS = f"""SELECT * FROM ({FEED_ROWS})
WHERE {expand_template("@ != ''", FIELDS, " AND ")} AND {expand_template(number("@") + " IS NOT NULL", MEASURES, " AND ")}"""

COVER_COLUMN_ROLES = f"""WITH {_CELLS_CTE}
SELECT field_no::INT AS field_no, field_name, if(count(cell) > count(x), 'categorical', 'numeric') AS field_role,
       count(reply_id) - count(cell) AS n_missing, count(x) AS n_numbers, count(cell) - count(x) AS n_other,
       min(cell) FILTER (x IS NULL) AS first_other
FROM unnest({list(FIELDS)}) WITH ORDINALITY AS fields(field_name, field_no)
LEFT JOIN (SELECT *, {number("cell")} AS x FROM cells) USING (field_name) GROUP BY field_no, field_name"""

COVER_VOCABULARY_GROWTH = f"""WITH {_CELLS_CTE}
SELECT field_name, category, (row_number() OVER (PARTITION BY field_name ORDER BY first) - 1)::INT AS code,
       first[1] AS first_reply_id, first[2]::INT AS first_row_no
FROM (
    SELECT field_name, coalesce(cell, 'Desconocido') AS category, min([reply_id, row_no]) AS first
    FROM cells WHERE field_name IN {CATEGORICAL} GROUP BY ALL
)"""

COVER_REPLY_SIZE_CHECKS = f"""
SELECT reply_id, 'rows' AS check_name, count(row_no) AS observed, 11::BIGINT AS threshold, observed >= 11 AS passed
FROM cover_replies LEFT JOIN ({FEED_ROWS}) USING (reply_id) GROUP BY reply_id"""

COVER_PROFILE_REPORT = f"""
SELECT *, if(target_corr IS NULL, NULL,
             row_number() OVER (ORDER BY round(abs(target_corr), 9) DESC NULLS LAST, column_name))::INT AS corr_rank
FROM (
    SELECT column_name, count(line_no) AS n_rows, count(line_no) - count(x) AS n_null,
           if(column_name IN {(*MEASURES, "cover_type")}, NULL, coalesce(sum(x), 0))::BIGINT AS flag_total,
           avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value,
           if(column_name IN {MEASURES} AND count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1,
              corr(x, y), NULL) AS target_corr
    FROM unnest({list(WIDE_COLUMNS)}) AS names(column_name)
    LEFT JOIN ({build_union_all("SELECT line_no, '@' AS column_name, @ AS x, cover_type AS y FROM cover_wide", WIDE_COLUMNS)})
        USING (column_name)
    GROUP BY column_name
)"""

# The next three queries omit the random split and the predictions.
ENCODED_PLOTS = f"""WITH {_CELLS_CTE},
typed AS (
    SELECT reply_id, row_no, field_name, count(cell) OVER field = count(parsed) OVER field AS is_numeric,
           if(is_numeric, parsed, NULL) AS x, if(is_numeric, NULL, cell) AS text
    FROM (SELECT *, {number("cell")} AS parsed FROM cells) WINDOW field AS (PARTITION BY field_name)
),
kept AS (
    SELECT reply_id, row_no FROM typed GROUP BY reply_id, row_no
    QUALIFY row_number() OVER (PARTITION BY list((x, text) ORDER BY field_name) ORDER BY reply_id, row_no) = 1
),
filled AS (
    SELECT *, coalesce(x, avg(x) OVER (PARTITION BY field_name)) AS amount,
           min([reply_id, row_no]) OVER (PARTITION BY field_name, coalesce(text, 'Desconocido')) AS first
    FROM typed JOIN kept USING (reply_id, row_no)
),
coded AS (
    SELECT *, if(is_numeric, amount, dense_rank() OVER (PARTITION BY field_name ORDER BY first) - 1) AS result
    FROM filled
)
SELECT reply_id, row_no, {expand_template("max(result) FILTER (field_name = '@') AS @", FIELDS)} FROM coded GROUP BY ALL"""

_Z_SCORE_TEMPLATE = "if(min(@) OVER reply < max(@) OVER reply, (@ - avg(@) OVER reply) / stddev_samp(@) OVER reply, @) AS @"

STANDARDIZED_PLOTS = f"""
SELECT reply_id, row_no, group_number, {expand_template(_Z_SCORE_TEMPLATE, MEASURES)}, {expand_template("left(@, 255) AS @", FIELDS[10:])}
FROM (
    SELECT * REPLACE ({expand_template(number("@") + " AS @", MEASURES)})
    FROM ({_VALID_ROWS} QUALIFY row_number() OVER (PARTITION BY reply_id, {expand_template("@", FIELDS)} ORDER BY row_no) = 1)
) WINDOW reply AS (PARTITION BY reply_id)"""

TRAINING_PLOTS = f"""
SELECT reply_id, row_no, (dense_rank() OVER (ORDER BY wilderness_area) - 1)::INT AS area_code,
       (dense_rank() OVER (ORDER BY soil_type) - 1)::INT AS soil_code, cover_type
FROM ({_VALID_ROWS} QUALIFY row_number() OVER (PARTITION BY {expand_template("@", FIELDS)} ORDER BY reply_id, row_no) = 1)"""
