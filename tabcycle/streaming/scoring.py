"""Streaming inference with the current champion model."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tabcycle.ml.model import Model
from tabcycle.ml.registry import CHAMPION_ONLY, ModelRegistry, Version
from tabcycle.ml.scoring import build_log_entries
from tabcycle.plans.listings.serving import LOG_TABLE, answer_price_requests
from tabcycle.plans.listings.training import MODEL_NAME
from tabcycle.sources.tables import Workspace
from tabcycle.streaming.triggers import build_foreach_batch_writer

ServingModel = tuple[Version, Model] | None

log = logging.getLogger(__name__)


class ChampionModelCache:
    """Caches the champion model and reloads it when the registry's champion changes."""

    def __init__(self, registry: ModelRegistry, model_name: str):
        self.registry = registry
        self.model_name = model_name
        self._serving: ServingModel = None

    def current(self) -> ServingModel:
        """Return the champion, falling back to the cached model if loading fails, or None if none has loaded yet."""
        try:
            champion = self.registry.resolve(self.model_name, CHAMPION_ONLY)
            if champion and (self._serving is None or champion != self._serving[0]):
                self._serving = champion, self.registry.load(champion)
        except Exception:
            log.exception(
                "Could not load the champion of %s; the model in use stays",
                self.model_name,
            )
        return self._serving


def stream_score(
    requests: DataFrame,
    model_name: str,
    predict_fn: Callable[[DataFrame, ServingModel], DataFrame],
    workspace: Workspace,
    log_table: str,
) -> DataStreamWriter:
    """Score requests with `predict_fn` and append to `log_table`, resolving the champion for each micro-batch."""
    model_cache = ChampionModelCache(ModelRegistry(workspace), model_name)

    def score_batch(batch_df: DataFrame, token: str) -> None:
        workspace.table(log_table).append(
            build_log_entries(predict_fn(batch_df, model_cache.current())), token
        )

    return build_foreach_batch_writer(requests, score_batch, workspace, log_table)


def stream_price_answers(requests: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Score and log every price request, switching to a newly promoted champion without a restart."""
    return stream_score(
        requests.filter("service = 'price'"),
        MODEL_NAME,
        answer_price_requests,
        workspace,
        LOG_TABLE,
    )
