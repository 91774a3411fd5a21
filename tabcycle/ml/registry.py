"""Model registry that tracks training runs and model versions in two tables alongside the saved models."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcycle.errors import ModelNotFoundError
from tabcycle.functions.numbers import finite
from tabcycle.ml.model import Model
from tabcycle.operators.selection import (
    NO_STAGE,
    PRODUCTION,
    best_version_per_family,
    promote_runs,
    move_to_stage,
    resolve_model_version,
)
from tabcycle.runtime import map_concurrently, create_local_dataframe
from tabcycle.sources.tables import Workspace

RUNS_SCHEMA = (
    "run_id string, experiment string, model_type string, start_time timestamp, status string, "
    "params string, features array<string>, input_types map<string,string>, output_type string, "
    "metrics map<string,double>, model_path string"
)
VERSIONS_SCHEMA = (
    "model_name string, model_version bigint, run_id string, current_stage string, "
    "model_alias string, created_at timestamp"
)
# Accepted resolution methods for the serving version, in fallback order.
CHAMPION_ONLY = ("alias",)
CHAMPION_OR_PRODUCTION = ("alias", "stage")
ANY_VERSION = ("alias", "stage", "latest")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A completed training run. `params` supplements the learner's hyperparameters."""

    experiment: str
    model: Model
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    params: Mapping[str, object] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def settings(self) -> dict[str, object]:
        """The effective parameters, with any requested values that differ stored under `asked`."""
        fitted_params = asdict(self.model.learner)
        overridden = {
            name: value
            for name, value in self.params.items()
            if fitted_params.get(name, value) != value
        }
        return {
            **self.params,
            **fitted_params,
            **({"asked": overridden} if overridden else {}),
        }


@dataclass(frozen=True)
class Version:
    model_name: str
    number: int
    run_id: str | None


class ModelRegistry:
    """The model registry for a workspace. Like its underlying tables, it assumes a single writer."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.workspace = workspace
        self._runs = workspace.table("runs")
        self._versions = workspace.table("model_versions")

    def runs(self, *metrics: str) -> DataFrame:
        """Return all recorded runs, with the given metrics as columns."""
        runs_df = self._runs.read_or_empty(RUNS_SCHEMA)
        return runs_df.withColumns(
            {name: finite(F.try_element_at("metrics", F.lit(name))) for name in metrics}
        )

    def versions(self) -> DataFrame:
        return self._versions.read_or_empty(VERSIONS_SCHEMA)

    def import_history(self, runs_df: DataFrame, versions_df: DataFrame) -> None:
        """Overwrite both tables with another registry's export, whose runs have one double column per metric."""
        metrics = [name for name, data_type in runs_df.dtypes if data_type == "double"]
        conformed_df = runs_df.withColumns(
            {
                "features": F.lit(None).cast("array<string>"),
                "input_types": F.lit(None).cast("map<string,string>"),
                "output_type": F.lit(None).cast("string"),
                "metrics": F.map_from_arrays(F.lit(metrics), F.array(*metrics)),
                "model_path": F.lit(None).cast("string"),
            }
        )
        self._runs.replace(conformed_df.drop(*metrics))
        self._versions.replace(versions_df)

    def record(self, runs: Sequence[Run]) -> None:
        """Save each run's model, then append to the runs table. Shared model parts are stored only once."""
        paths = {
            run.run_id: self.workspace.path(f"models/{uuid.uuid4().hex}")
            for run in runs
        }
        parts_owners = {id(run.model.parts): run for run in reversed(runs)}

        def save_run(run: Run) -> tuple:
            model = run.model
            owner = parts_owners[id(run.model.parts)]
            model.save(paths[run.run_id], None if owner is run else paths[owner.run_id])
            run_info = (
                run.run_id,
                run.experiment,
                model.learner.family,
                datetime.now(UTC),
            )
            signature = list(model.input_types), model.input_types, model.label_type
            return (
                *run_info,
                "FINISHED",
                json.dumps(run.settings),
                *signature,
                dict(run.metrics),
                paths[run.run_id],
            )

        self._runs.append(
            create_local_dataframe(
                self.spark, map_concurrently(save_run, runs), RUNS_SCHEMA
            ).coalesce(1)
        )

    def register(self, names_by_run: Mapping[str, str]) -> None:
        """Register each run as the next version of its model, skipping runs already registered for that model."""
        versions_df = self.versions().filter(
            F.col("model_name").isin(*set(names_by_run.values()))
        )
        registered_ids = F.collect_set(
            F.when(F.col("run_id").isin(*names_by_run), F.col("run_id"))
        )
        summaries = (
            versions_df.groupBy("model_name")
            .agg(F.max("model_version"), registered_ids)
            .collect()
        )
        latest_versions = {name: version for name, version, _ in summaries}
        registered = {
            (run_id, name) for name, _, run_ids in summaries for run_id in run_ids
        }
        rows = []
        for run_id, name in names_by_run.items():
            if (run_id, name) not in registered:
                latest_versions[name] = latest_versions.get(name, 0) + 1
                rows.append(
                    (
                        name,
                        latest_versions[name],
                        run_id,
                        NO_STAGE,
                        None,
                        datetime.now(UTC),
                    )
                )
        self._versions.append(
            create_local_dataframe(self.spark, rows, VERSIONS_SCHEMA).coalesce(1)
        )

    def crown(self, names_by_run: Mapping[str, str]) -> None:
        """Move each model's champion alias to the given run, registering the run if needed."""
        champions_df = create_local_dataframe(
            self.spark, names_by_run.items(), "run_id string, model_name string"
        )
        self._versions.replace(promote_runs(self.versions(), champions_df))
        log.info("New champions by run: %s", dict(names_by_run))

    def publish(self, model_name: str, run: Run) -> None:
        """Record a run and promote it to champion."""
        self.record([run])
        self.crown({run.run_id: model_name})

    def promote_best_per_family(self, experiment: str, metric: str) -> list[str]:
        """Promote the version of each model family's best run to Production and return the promoted run IDs."""
        versions_df = self.versions()
        best_df = best_version_per_family(
            self.runs(metric).filter(F.col("experiment") == experiment),
            versions_df,
            metric,
        )
        self._versions.replace(move_to_stage(versions_df, best_df, PRODUCTION))
        return [
            row.run_id
            for row in best_df.dropna(subset="model_version").select("run_id").collect()
        ]

    def resolve(
        self, model_name: str, accept: Sequence[str] = ANY_VERSION
    ) -> Version | None:
        """Return the version to serve, or None if it cannot be resolved by a method in `accept`."""
        row = resolve_model_version(
            self.versions().filter(F.col("model_name") == model_name)
        ).first()
        return (
            Version(model_name, row.model_version, row.run_id)
            if row and row.resolved_by in accept
            else None
        )

    def metric(self, run_id: str | None, name: str) -> float | None:
        """Return a run's metric value, or None if the run or metric is unknown."""
        row = (
            self.runs(name)
            .filter(F.col("run_id") == F.lit(run_id))
            .select(name)
            .first()
        )
        return row[0] if row else None

    def load(self, version: Version) -> Model:
        row = (
            self.runs()
            .filter(F.col("run_id") == F.lit(version.run_id))
            .select("model_path")
            .dropna()
            .first()
        )
        if not row:
            raise ModelNotFoundError(
                f"Version {version.number} of {version.model_name} has no saved model."
            )
        return Model.load(self.spark, row.model_path)

    def serving(
        self, model_name: str, accept: Sequence[str] = ANY_VERSION
    ) -> tuple[Version, Model]:
        """Resolve and load the version to serve."""
        version = self.resolve(model_name, accept)
        if version is None:
            raise ModelNotFoundError(f"No version of {model_name} is ready to serve.")
        return version, self.load(version)
