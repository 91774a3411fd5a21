"""Selection and promotion of training runs and model versions.

`runs_df` has run_id, experiment, model_type, start_time and metric columns. `versions_df` has
model_name, model_version, run_id, current_stage, model_alias and created_at.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcycle.functions.numbers import finite, is_finite
from tabcycle.operators.ordering import (
    balanced_range_id,
    preceding_agg,
    first_rows,
    group_agg,
    with_running_aggregates,
    cumulative_agg,
)
from tabcycle.operators.relational import first_per_key, union_batches
from tabcycle.runtime import broadcast_if_small, checkpoint

CHAMPION = "champion"
PRODUCTION = "Production"
NO_STAGE = "None"
PROMOTED = "PROMOTED"
REJECTED = "REJECTED"
SKIPPED = "SKIPPED"
# To be promoted, a challenger's error must be below this fraction of the champion's.
PROMOTION_ERROR_RATIO = 0.98
# Maximum number of runs per experiment that a single task replays in one iteration.
REPLAY_STEP = 1000

VERSION_KEY = ["model_name", "model_version"]
COMPARISON_KEY = ["challenger_run", "champion_run", "metric"]


def lowers_error(candidate: float, champion: float | None) -> bool:
    """Return whether the candidate's error is strictly below the promotion threshold, or there is no champion."""
    return champion is None or candidate < PROMOTION_ERROR_RATIO * champion


def keeps_recall(candidate: float, champion: float | None) -> bool:
    """Return whether the candidate's recall is at least the champion's, or there is no champion."""
    return champion is None or candidate >= champion


def best_runs(runs_df: DataFrame, metric: str, by: Sequence[str]) -> DataFrame:
    """Return the run with the highest finite metric in each group, breaking ties by smallest run_id."""
    best_run = F.min_by(F.struct("run_id", metric), F.struct(-F.col(metric), "run_id"))
    best_df = (
        runs_df.filter(is_finite(F.col(metric)))
        .groupBy(*by)
        .agg(best_run.alias("best"), F.count("*").alias("n_runs"))
    )
    return best_df.select(*by, "best.*", "n_runs")


def best_version_per_family(
    runs_df: DataFrame, versions_df: DataFrame, metric: str
) -> DataFrame:
    """Return the best run per experiment and model family, with its highest registered version, if any."""
    best_df = best_runs(
        runs_df.dropna(subset="model_type"), metric, ["experiment", "model_type"]
    )
    registered_df = versions_df.dropna(subset="run_id").select(
        "run_id",
        *VERSION_KEY,
        "current_stage",
        F.bitwise_not("model_version").alias("age"),
    )
    latest_df = first_per_key(registered_df, ["run_id"], ["age", "model_name"])
    return best_df.join(latest_df, "run_id", "left").select(
        *best_df.columns, *VERSION_KEY, F.col("current_stage").alias("previous_stage")
    )


def move_to_stage(
    versions_df: DataFrame, selected_df: DataFrame, stage: str
) -> DataFrame:
    """Return the registry with the selected versions transitioned to `stage` and all others unchanged."""
    transitions_df = (
        selected_df.select(*VERSION_KEY)
        .dropna()
        .distinct()
        .withColumn("new_stage", F.lit(stage))
    )
    joined_df = versions_df.join(transitions_df, VERSION_KEY, "left")
    return joined_df.withColumn(
        "current_stage", F.coalesce("new_stage", "current_stage")
    ).select(*versions_df.columns)


def promote_runs(versions_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the registry with one run promoted to champion for each model in `selected_df` (model_name, run_id).

    A run is registered as the next version only if the model has no version for it, so this is idempotent.
    """
    max_versions_df = versions_df.groupBy("model_name").agg(
        F.max("model_version").alias("highest")
    )
    run_versions_df = versions_df.groupBy("model_name", "run_id").agg(
        F.max("model_version").alias("own")
    )
    champions_df = broadcast_if_small(
        selected_df.select("model_name", "run_id")
        .join(max_versions_df, "model_name", "left")
        .join(run_versions_df, ["model_name", "run_id"], "left")
        .withColumn("winner", F.coalesce("own", F.zeroifnull("highest") + 1))
    )
    alias = F.when(F.col("model_version") == F.col("winner"), CHAMPION).when(
        F.isnull("winner") | (F.col("model_alias") != CHAMPION), F.col("model_alias")
    )
    updated_df = versions_df.join(
        champions_df.select("model_name", "winner"), "model_name", "left"
    ).withColumn("model_alias", alias)
    new_versions_df = champions_df.filter(F.isnull("own")).withColumns(
        {
            "model_version": F.col("winner"),
            "current_stage": F.lit(NO_STAGE),
            "model_alias": F.lit(CHAMPION),
            "created_at": F.current_timestamp(),
        }
    )
    return updated_df.unionByName(new_versions_df, allowMissingColumns=True).select(
        *versions_df.columns
    )


def resolve_model_version(versions_df: DataFrame) -> DataFrame:
    """Resolve each model's serving version by priority: champion alias, then Production stage, then latest.

    Ties go to the highest version. The model's highest version overall is also returned
    as `latest_version` and `latest_run_id`.
    """
    priority = (
        F.when(F.col("model_alias") == CHAMPION, 3)
        .when(F.col("current_stage") == PRODUCTION, 2)
        .otherwise(1)
    )
    resolved_df = versions_df.groupBy("model_name").agg(
        F.max(F.struct(priority.alias("standing"), "model_version", "run_id")).alias(
            "serving"
        ),
        F.max(F.struct("model_version", "run_id")).alias("latest"),
    )
    return resolved_df.selectExpr(
        "model_name",
        "serving.model_version",
        "serving.run_id",
        "elt(serving.standing, 'latest', 'stage', 'alias') AS resolved_by",
        "latest.model_version AS latest_version",
        "latest.run_id AS latest_run_id",
    )


def _pair_challengers_with_champions(versions_df: DataFrame) -> DataFrame:
    """Pair each model's latest version with its champion, if any, skipping models where the two are the same."""
    has_champion = F.col("resolved_by") != "latest"
    pairs_df = resolve_model_version(versions_df).select(
        "model_name",
        F.col("latest_version").alias("challenger_version"),
        F.col("latest_run_id").alias("challenger_run"),
        F.when(has_champion, F.col("model_version")).alias("champion_version"),
        F.when(has_champion, F.col("run_id")).alias("champion_run"),
    )
    return pairs_df.filter("challenger_version IS DISTINCT FROM champion_version")


def _means_on_shared_examples(
    terms_df: DataFrame, run_pairs_df: DataFrame
) -> DataFrame:
    """Average the per-example metric terms of both runs in each pair over their shared examples.

    The join is driven by the smaller run's examples, so a large run that appears in
    many pairs is never replicated for each of them.
    """
    challenger_is_smaller = F.col("challenger_rows") <= F.col("champion_rows")
    lookup_df = run_pairs_df.select(
        *COMPARISON_KEY,
        F.when(challenger_is_smaller, F.col("challenger_run"))
        .otherwise(F.col("champion_run"))
        .alias("run_id"),
        F.when(challenger_is_smaller, F.col("champion_run"))
        .otherwise(F.col("challenger_run"))
        .alias("other_run"),
    )
    other_terms_df = terms_df.withColumnsRenamed(
        {"run_id": "other_run", "term": "other_term"}
    )
    return (
        terms_df.join(broadcast_if_small(lookup_df), ["run_id", "metric"])
        .join(other_terms_df, ["other_run", "metric", "example_id"])
        .groupBy(*COMPARISON_KEY)
        .agg(
            F.count("*").alias("n_shared"),
            F.expr(
                "zeroifnull(avg(if(run_id = challenger_run, term, other_term)))"
            ).alias("challenger_value"),
            F.expr(
                "zeroifnull(avg(if(run_id = champion_run, term, other_term)))"
            ).alias("champion_value"),
        )
    )


def compare_challengers_to_champions(
    scores: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Compare each model's latest version with its champion on the examples that both have scored.

    `scores` has run_id, example_id, actual, predicted and the `metric` to use: 'recall', where a
    tie promotes, or 'mae', which must be below the promotion threshold. Without a champion or shared
    examples, the challenger is evaluated on all its rows and promoted.
    """
    # Both metrics are means of per-example terms. Recall only counts positive examples.
    actual = F.col("actual")
    predicted = F.col("predicted")
    is_mae = F.col("metric") == "mae"
    term = F.when(is_mae, F.abs(predicted - actual)).when(
        actual == 1, (predicted == 1).cast("double")
    )
    terms_df = checkpoint(
        scores.select("run_id", "metric", "example_id", term.alias("term")).distinct()
    )
    run_metrics_df = terms_df.groupBy("run_id", "metric").agg(
        F.count("*"), F.zeroifnull(F.avg("term"))
    )

    challengers_df = run_metrics_df.toDF(
        "challenger_run", "metric", "challenger_rows", "own_value"
    )
    champions_df = run_metrics_df.toDF(
        "champion_run", "metric", "champion_rows", "own_value"
    ).drop("own_value")
    version_pairs_df = checkpoint(
        _pair_challengers_with_champions(versions_df).join(
            challengers_df, "challenger_run"
        )
    )
    run_pairs_df = (
        version_pairs_df.select(*COMPARISON_KEY, "challenger_rows")
        .distinct()
        .join(champions_df, ["champion_run", "metric"])
    )

    challenger_value = F.coalesce("challenger_value", "own_value")
    champion_value = F.col("champion_value")
    return version_pairs_df.join(
        _means_on_shared_examples(terms_df, run_pairs_df), COMPARISON_KEY, "left"
    ).select(
        "model_name",
        "metric",
        "challenger_version",
        "champion_version",
        F.coalesce("n_shared", "challenger_rows").alias("n_examples"),
        challenger_value.alias("challenger_value"),
        champion_value,
        (
            champion_value.isNull()
            | F.when(
                is_mae, challenger_value < PROMOTION_ERROR_RATIO * champion_value
            ).otherwise(challenger_value >= champion_value)
        ).alias("promote"),
    )


def _find_promoted_positions(candidates_df: DataFrame) -> DataFrame:
    """Replay candidates (experiment, position, candidate_mae) in order and return the promoted positions.

    Each promotion sets the threshold for the next, so the replay is sequential. Each iteration processes
    a bounded batch of runs per experiment, then prunes the later runs that miss the new threshold.
    """

    def append_if_promoted(promoted_runs: Column, run: Column) -> Column:
        threshold = (
            PROMOTION_ERROR_RATIO
            * F.try_element_at(promoted_runs, F.lit(-1))["candidate_mae"]
        )
        return F.when(run["candidate_mae"] >= threshold, promoted_runs).otherwise(
            F.array_append(promoted_runs, run)
        )

    sorted_runs = F.sort_array(F.collect_list(F.struct("position", "candidate_mae")))
    empty_array = F.array().cast(
        "array<struct<position: bigint, candidate_mae: double>>"
    )
    promoted_dfs = []
    while True:
        batch_df = checkpoint(
            first_rows(candidates_df, ["position"], REPLAY_STEP, ["experiment"], "turn")
            .groupBy("experiment")
            .agg(
                F.aggregate(sorted_runs, empty_array, append_if_promoted).alias(
                    "winners"
                ),
                F.max("position").alias("reached"),
                F.max("turn").alias("turns"),
            )
        )
        promoted_dfs.append(
            batch_df.select(
                "experiment", F.explode("winners.position").alias("position")
            )
        )
        unfinished_df = batch_df.filter(F.col("turns") == REPLAY_STEP)
        if unfinished_df.isEmpty():
            return union_batches(promoted_dfs, distinct=True)
        # Carry the champion over as the first run of the next batch, where it is always promoted again.
        progress_df = unfinished_df.select(
            "experiment", "reached", F.element_at("winners", -1).alias("champion")
        )
        position, threshold = F.col("position"), PROMOTION_ERROR_RATIO * F.col(
            "champion.candidate_mae"
        )
        is_eligible = (position > F.col("reached")) & (
            F.col("candidate_mae") < F.greatest(threshold, F.lit(0.0))
        )
        candidates_df = checkpoint(
            candidates_df.join(broadcast_if_small(progress_df), "experiment")
            .filter(is_eligible | (position == F.col("champion.position")))
            .select(*candidates_df.columns)
        )


def replay_promotions(runs_df: DataFrame) -> DataFrame:
    """Rebuild the audit history of every experiment that measures `mae`.

    A run without a finite MAE is skipped, one below the promotion threshold is promoted, and any
    other is rejected. Each row also includes its recency rank and the cumulative outcome counts.
    """
    mae = F.col("candidate_mae")
    position = F.col("position")
    group_cols = ["experiment"]
    order_by = ["start_time", "run_id"]
    metrics_df = runs_df.select(
        *group_cols, *order_by, finite(F.col("mae")).alias("candidate_mae")
    )
    range_id = balanced_range_id(metrics_df, [*group_cols, *order_by])
    ranked_df = checkpoint(
        with_running_aggregates(
            metrics_df,
            order_by,
            group_cols,
            range_id,
            position=cumulative_agg(F.sum, F.lit(1)),
            n_runs=group_agg(F.sum, F.lit(1)),
            lowest_before=preceding_agg(F.min, mae),
            lowest=group_agg(F.min, mae),
        ).dropna(subset="lowest")
    )
    # With non-negative errors the threshold only decreases, so only a new running minimum can be promoted.
    candidates_df = ranked_df.filter(
        (mae < F.coalesce("lowest_before", F.lit(float("inf")))) | (mae < 0)
    )
    promoted_df = _find_promoted_positions(
        candidates_df.select(*group_cols, "position", "candidate_mae")
    ).withColumn("won", F.lit(True))

    outcome = (
        F.when(F.col("won"), PROMOTED).when(mae.isNull(), SKIPPED).otherwise(REJECTED)
    )
    outcomes_df = ranked_df.join(
        promoted_df, [*group_cols, "position"], "left"
    ).withColumn("outcome", outcome)
    running_counts = {
        f"n_{name.lower()}": cumulative_agg(
            F.sum, (F.col("outcome") == name).cast("long")
        )
        for name in (PROMOTED, REJECTED, SKIPPED)
    }
    champion = preceding_agg(F.max, F.when(F.col("won"), F.struct(position, mae)))
    return with_running_aggregates(
        outcomes_df, order_by, group_cols, range_id, champion=champion, **running_counts
    ).select(
        "run_id",
        "experiment",
        "outcome",
        mae,
        F.col("champion.candidate_mae").alias("champion_mae"),
        (F.col("n_runs") - position + 1).alias("recency_rank"),
        *running_counts,
    )


def outcome_counts(history_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the total, promoted, rejected and skipped entries in an audit history."""
    counts = [
        F.count_if(F.col("outcome") == name).alias(f"n_{name.lower()}")
        for name in (PROMOTED, REJECTED, SKIPPED)
    ]
    return history_df.groupBy(*by).agg(F.count("*").alias("n_entries"), *counts)
