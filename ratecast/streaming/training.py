"""Incremental boosting of the active model on a stream of ratings."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratecast.operators.features import FeatureTables
from ratecast.operators.model import BoostingSettings, RatingModel
from ratecast.operators.ratings import filter_valid_ratings
from ratecast.operators.registry import ModelRegistry
from ratecast.operators.selection import model_error
from ratecast.operators.serving import FeatureIndex
from ratecast.sources.datasets import SideTables
from ratecast.streaming.runner import first_deliveries, start_stream
from ratecast.workspace import materialize, scratch_scope

# A micro-batch is small relative to the data already trained on, so add a few shallow trees at a low learning rate.
BATCH_BOOSTING = BoostingSettings(n_trees=3, max_depth=3, learning_rate=0.1)
MAX_ADDED_TREES = 30


def start_training_stream(
    updates_df: DataFrame,
    registry: ModelRegistry,
    side_tables: SideTables,
    batch_settings: BoostingSettings = BATCH_BOOSTING,
    max_added_trees: int = MAX_ADDED_TREES,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a new model version for every micro-batch that contains new valid ratings.

    Each version extends the active model with trees fitted to its residuals on the whole batch. It is
    promoted only if it performs at least as well as the active model on the next batch, which neither has
    seen. Trees added since the last full training are distilled before they would exceed ``max_added_trees``.
    A full retraining or a rollback is picked up at the next batch.
    """
    if max_added_trees < 2 * batch_settings.n_trees:
        raise ValueError("max_added_trees must leave room for the trees of two batches")
    features_by_origin: dict[int, FeatureIndex] = {}

    def process_batch(batch_df: DataFrame, label: str) -> None:
        history = registry.notes()
        if batch_df.isEmpty() or any(
            metadata.get("batch") == label for metadata in history
        ):
            return
        active_version = registry.active_version()
        model = registry.load()
        # Versions derived from the same full training run share its location encoding and base trees.
        origin = history[active_version - 1].get(
            "origin", {"version": active_version, "n_trees": model.settings.n_trees}
        )
        if origin["version"] not in features_by_origin:
            with scratch_scope(registry.spark, keep=True):
                features_by_origin[origin["version"]] = FeatureIndex.build(
                    FeatureTables.build(side_tables, model.dictionary)
                )
        labelled_df = materialize(
            features_by_origin[origin["version"]].for_batch(batch_df).labelled(batch_df)
        )

        n_ratings, active_rmse = model_error(model, labelled_df)
        metadata: dict[str, Any] = {
            "batch": label,
            "n_ratings": n_ratings,
            "origin": origin,
        }
        if history[-1].get("parent_version") == active_version:
            challenger = registry.load(len(history))
            metadata["trial"] = {
                "rmse": model_error(challenger, labelled_df)[1],
                "parent_rmse": active_rmse,
            }
            if metadata["trial"]["rmse"] <= active_rmse:
                active_version, model = len(history), challenger

        metadata["is_condensed"] = (
            model.settings.n_trees - origin["n_trees"] + batch_settings.n_trees
            > max_added_trees
        )
        if metadata["is_condensed"]:
            model = _distill_added_trees(
                model,
                origin["n_trees"],
                labelled_df,
                replace(batch_settings, n_trees=max_added_trees // 2),
            )
        updated_model = model.continued(labelled_df, batch_settings)
        metadata |= {
            "parent_version": active_version,
            "n_trees": updated_model.settings.n_trees,
        }
        registry.save(
            updated_model, activate=False, notes=metadata, instead=active_version
        )

    return start_stream(
        first_deliveries(filter_valid_ratings(updates_df)),
        registry.path,
        process_batch,
        interval,
    )


def _distill_added_trees(
    model: RatingModel, n_base_trees: int, df: DataFrame, settings: BoostingSettings
) -> RatingModel:
    """Replace the trees after the first ``n_base_trees`` with fewer trees fitted to the model's scores on ``df``."""
    pseudo_labelled_df = model.score(df).withColumn("rating", F.col("model_score"))
    distilled_model = model.truncated(n_base_trees).continued(
        pseudo_labelled_df, replace(settings, learning_rate=1.0)
    )
    return replace(distilled_model, n_training=model.n_training)


def read_training_history(registry: ModelRegistry) -> DataFrame:
    """Return one row for each model version published by :func:`start_training_stream`.

    ``rmse`` and ``parent_rmse`` are the errors of the version and its parent on the following batch.
    Both are null if the version has not been evaluated. ``is_condensed`` is true if the parent's
    added trees were distilled into fewer trees on that version's batch.
    """
    active_version = registry.active_version()
    history = registry.notes()
    versions = [
        {
            "model_version": version,
            **metadata,
            **next_metadata.get("trial", {}),
            "is_active": version == active_version,
        }
        for version, (metadata, next_metadata) in enumerate(
            zip(history, [*history[1:], {}]), start=1
        )
        if "batch" in metadata
    ]
    schema = (
        "model_version int, parent_version int, batch string, n_ratings bigint, n_trees int, "
        "is_condensed boolean, rmse double, parent_rmse double, is_active boolean"
    )
    return registry.spark.createDataFrame(versions, schema)
