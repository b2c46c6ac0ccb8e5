"""Scoring and blending as separate jobs that exchange results through persisted tables.

A score table has one row per distinct (user, business) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecast.operators.blend import (
    CF_WEIGHT,
    ModelPredictor,
    align_predictions,
    blend,
    blend_by_branch,
)
from ratecast.operators.neighbours import NeighbourPredictor
from ratecast.operators.ratings import PAIR_COLUMNS
from ratecast.operators.registry import ModelRegistry
from ratecast.sources.csv_output import write_predictions
from ratecast.sources.datasets import SideTables
from ratecast.sources.tables import Table
from ratecast.workspace import materialize


def score_by_neighbours(
    ratings_df: DataFrame, pairs_df: DataFrame, output: str
) -> DataFrame:
    """Write the ``cf_score`` of each distinct pair in ``pairs_df`` to the table at ``output``."""
    scores_df = NeighbourPredictor.fit(ratings_df).score(
        pairs_df.select(*PAIR_COLUMNS).distinct()
    )
    return Table(pairs_df.sparkSession, output).replace(scores_df)


def score_with_saved_model(
    model_dir: str, pairs_df: DataFrame, side_tables: SideTables, output: str
) -> DataFrame:
    """Write the ``model_score`` and location codes of each distinct pair in ``pairs_df`` to the table at ``output``.

    Loads the active model and its category dictionary from ``model_dir`` without retraining.
    """
    spark = pairs_df.sparkSession
    predictor = ModelPredictor.from_model(
        ModelRegistry(spark, model_dir).load(), side_tables
    )
    scores_df = predictor.model.score(
        predictor.tables.attach(pairs_df.select(*PAIR_COLUMNS).distinct())
    )
    return Table(spark, output).replace(
        scores_df.select(*PAIR_COLUMNS, "city_code", "state_code", "model_score")
    )


def blend_tables(
    candidates_df: DataFrame,
    cf_scores_path: str,
    model_scores_path: str,
    output: str,
    cf_weight: float = CF_WEIGHT,
    fitted_weights_path: str | None = None,
) -> DataFrame:
    """Blend two score tables and write a prediction for every candidate row, without rescoring.

    ``fitted_weights_path`` points to a table of per-branch weights, which take precedence over ``cf_weight``.
    """
    spark = candidates_df.sparkSession
    aligned_df = align_predictions(
        candidates_df,
        Table(spark, cf_scores_path).read(),
        Table(spark, model_scores_path).read(),
    )
    if fitted_weights_path:
        blended_df = blend_by_branch(
            aligned_df, Table(spark, fitted_weights_path).read(), cf_weight
        )
    else:
        blended_df = blend(aligned_df, cf_weight)
    predictions_df = materialize(blended_df.drop("branch"))
    if not predictions_df.filter(predictions_df.prediction.isNull()).isEmpty():
        raise ValueError(
            f"Some candidates have no score in {cf_scores_path} or in {model_scores_path}"
        )
    write_predictions(predictions_df, output)
    return predictions_df
