"""DuckDB reference queries for the holdout and registry reports."""

from tabcycle.plans.sql import expand_template

_SCORED_CTE = "scored AS (SELECT DISTINCT * FROM holdout_scores WHERE isfinite(actual) AND isfinite(predicted))"
_CLASSIFICATION_CTES = f"""{_SCORED_CTE},
classified AS (FROM scored WHERE task IN ('binary', 'multiclass')),
classes AS (SELECT DISTINCT run_id, data_split, unnest([actual, predicted]) AS class_code FROM classified),
counts AS (
    SELECT run_id, data_split, class_code, count(*) FILTER (actual = class_code) AS support,
           count(*) FILTER (predicted = class_code) AS claimed,
           count(*) FILTER (actual = class_code AND predicted = class_code) AS correct
    FROM classes JOIN classified USING (run_id, data_split) GROUP BY ALL
),
per_class AS (
    SELECT *, if(claimed = 0, 0, correct / claimed) AS class_precision,
           if(support = 0, 0, correct / support) AS class_recall,
           if(correct = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1
    FROM counts
)"""
_CLASS_METRICS = ["precision", "recall", "f1"]

HOLDOUT_ACCURACY_F1 = f"""WITH {_CLASSIFICATION_CTES}
SELECT run_id, data_split, sum(support)::BIGINT AS n_examples, sum(correct) / n_examples AS accuracy,
       sum(class_f1 * support) / n_examples AS f1_weighted
FROM per_class GROUP BY run_id, data_split"""

HOLDOUT_CLASS_REPORT = f"""WITH {_CLASSIFICATION_CTES}
SELECT * EXCLUDE (claimed, correct), {expand_template("avg(class_@) OVER report AS macro_@", _CLASS_METRICS)},
       {expand_template("sum(class_@ * support) OVER report / sum(support) OVER report AS weighted_@", _CLASS_METRICS)}
FROM per_class WINDOW report AS (PARTITION BY run_id, data_split)"""

HOLDOUT_CONFUSION_MATRIX = f"""WITH {_CLASSIFICATION_CTES}
SELECT run_id, data_split, a.class_code AS actual_class, p.class_code AS predicted_class,
       count(*) FILTER (actual = a.class_code AND predicted = p.class_code) AS n_examples
FROM classes a JOIN classes p USING (run_id, data_split) JOIN classified USING (run_id, data_split) GROUP BY ALL"""

HOLDOUT_BINARY_METRICS = f"""WITH {_SCORED_CTE}
SELECT *, if(tp = 0, 0, tp / (tp + fp)) AS precision_score, if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
FROM (
    SELECT run_id, data_split,
           count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual != 1 AND predicted = 1) AS fp,
           count(*) FILTER (actual = 1 AND predicted != 1) AS fn, count(*) FILTER (actual != 1 AND predicted != 1) AS tn
    FROM scored WHERE task = 'binary' GROUP BY ALL
)"""

HOLDOUT_ROC_AUC = """
SELECT run_id, data_split, count(*) FILTER (actual = 1) AS n_positive, count(*) FILTER (actual != 1) AS n_negative,
       (sum(mid_rank) FILTER (actual = 1) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
           AS roc_auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM (SELECT DISTINCT * FROM holdout_scores WHERE task = 'binary' AND isfinite(actual) AND isfinite(score))
    WINDOW by_score AS (PARTITION BY run_id, data_split ORDER BY score)
) GROUP BY run_id, data_split"""

HOLDOUT_REGRESSION_METRICS = f"""WITH {_SCORED_CTE}
SELECT run_id, data_split, count(*) AS n_examples, avg(abs(predicted - actual)) AS mae,
       sqrt(avg((predicted - actual) ** 2)) AS rmse,
       if(min(actual) < max(actual), 1 - rmse ** 2 / var_pop(actual), NULL) AS r2
FROM scored WHERE task = 'regression' GROUP BY run_id, data_split"""

RESOLVE_SERVING_VERSION = """
SELECT model_name, model_version, run_id,
       CASE WHEN model_alias = 'champion' THEN 'alias' WHEN current_stage = 'Production' THEN 'stage' ELSE 'latest' END
           AS resolved_by
FROM model_versions
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY list_position(['alias', 'stage', 'latest'], resolved_by), model_version DESC
) = 1"""

BEST_RECALL_RUNS = """
SELECT experiment, first(run_id ORDER BY val_recall DESC, run_id) AS run_id, max(val_recall) AS val_recall,
       count(*) AS n_runs
FROM model_runs WHERE isfinite(val_recall) GROUP BY experiment"""

BEST_RUN_PER_FAMILY = """
SELECT best.*, model_name, model_version, current_stage AS previous_stage
FROM (
    SELECT experiment, model_type, first(run_id ORDER BY accuracy DESC, run_id) AS run_id,
           max(accuracy) AS accuracy, count(*) AS n_runs
    FROM model_runs WHERE model_type IS NOT NULL AND isfinite(accuracy) GROUP BY experiment, model_type
) best LEFT JOIN model_versions USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY model_version DESC, model_name) = 1"""

BEST_RUN_REGISTRATION = """
WITH best AS (
    SELECT experiment AS model_name, first(run_id ORDER BY f1_score DESC, run_id) AS best_run
    FROM model_runs WHERE isfinite(f1_score) GROUP BY experiment
),
winners AS (
    SELECT model_name, best_run, max(model_version) FILTER (run_id = best_run) AS own,
           coalesce(own, coalesce(max(model_version), 0) + 1) AS winner
    FROM best LEFT JOIN model_versions USING (model_name) GROUP BY model_name, best_run
)
SELECT model_name, model_version, run_id, current_stage,
       CASE WHEN winner IS NULL THEN model_alias WHEN model_version = winner THEN 'champion'
            ELSE nullif(model_alias, 'champion') END AS model_alias,
       false AS is_new
FROM model_versions LEFT JOIN winners USING (model_name)
UNION ALL SELECT model_name, winner, best_run, 'None', 'champion', true FROM winners WHERE own IS NULL"""

_METRIC_TEMPLATE = """if(metric = 'mae', avg(abs(@.predicted - @.actual)),
    coalesce(avg((@.predicted = 1)::INT) FILTER (@.actual = 1), 0))"""

CHAMPION_CHALLENGER = f"""WITH {_SCORED_CTE},
contests AS (
    SELECT model_name, new.model_version AS challenger_version, old.model_version AS champion_version,
           new.run_id AS new_run, old.run_id AS old_run
    FROM (FROM model_versions QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name)) new
    LEFT JOIN (FROM ({RESOLVE_SERVING_VERSION}) WHERE resolved_by != 'latest') old USING (model_name)
    WHERE new.model_version IS DISTINCT FROM old.model_version
),
judged AS (
    SELECT *, if(task = 'binary', 'recall', 'mae') AS kind FROM scored
    WHERE (task, data_split) IN (('binary', 'val'), ('regression', 'test'))
),
examples AS (
    SELECT contests.*, n.kind AS metric, n, o, o.run_id IS NOT NULL AS shared
    FROM contests JOIN judged n ON n.run_id = new_run
    LEFT JOIN judged o ON o.run_id = old_run AND o.kind = n.kind AND o.example_id = n.example_id
    QUALIFY shared = bool_or(shared) OVER (PARTITION BY model_name, metric)
)
SELECT model_name, metric, challenger_version, champion_version, count(*) AS n_examples,
       {expand_template(_METRIC_TEMPLATE, ["n"])} AS challenger_value, if(shared, {expand_template(_METRIC_TEMPLATE, ["o"])}, NULL) AS champion_value,
       NOT shared OR if(metric = 'mae', challenger_value < 0.98 * champion_value, challenger_value >= champion_value)
           AS promote
FROM examples GROUP BY model_name, metric, challenger_version, champion_version, shared"""

_OUTCOME_COUNT_TEMPLATE = "count(*) FILTER (lower(outcome) = '@')"
_OUTCOMES = ["promoted", "rejected", "skipped"]

PROMOTION_HISTORY_AUDIT = f"""
WITH RECURSIVE runs AS (
    SELECT run_id, experiment, if(isfinite(mae), mae, NULL) AS candidate_mae,
           row_number() OVER (PARTITION BY experiment ORDER BY start_time, run_id) AS turn
    FROM model_runs QUALIFY bool_or(isfinite(mae)) OVER (PARTITION BY experiment)
),
champions AS (
    SELECT experiment, turn, NULL::DOUBLE AS champion_mae FROM runs WHERE turn = 1
    UNION ALL
    SELECT experiment, turn + 1,
           if(champion_mae IS NULL OR candidate_mae < 0.98 * champion_mae, candidate_mae, champion_mae)
    FROM champions JOIN runs USING (experiment, turn)
),
history AS (
    SELECT *, CASE WHEN candidate_mae IS NULL THEN 'SKIPPED'
                   WHEN champion_mae IS NULL OR candidate_mae < 0.98 * champion_mae THEN 'PROMOTED'
                   ELSE 'REJECTED' END AS outcome
    FROM runs JOIN champions USING (experiment, turn)
)
SELECT run_id, experiment, outcome, candidate_mae, champion_mae,
       row_number() OVER (PARTITION BY experiment ORDER BY turn DESC) AS recency_rank,
       {expand_template(_OUTCOME_COUNT_TEMPLATE + " OVER (PARTITION BY experiment ORDER BY turn) AS n_@", _OUTCOMES)}
FROM history"""

PROMOTION_OUTCOME_COUNTS = f"""
SELECT experiment, count(*) AS n_entries, {expand_template(_OUTCOME_COUNT_TEMPLATE + " AS n_@", _OUTCOMES)}
FROM ({PROMOTION_HISTORY_AUDIT}) GROUP BY experiment"""
