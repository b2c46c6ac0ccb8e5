"""Prediction jobs that read delivered files and write to a CSV directory.

Invalid lines are skipped and written to ``quarantine``, by default ``<output>-quarantine``. With
``strict``, any invalid line fails the job before predictions are written. The output is published
atomically, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators.blend import CF_WEIGHT, blend, fit_and_score
from ratecast.operators.model import BoostingSettings
from ratecast.operators.neighbours import NeighbourPredictor, NeighbourSettings
from ratecast.operators.ratings import PAIR_COLUMNS
from ratecast.sources.csv_output import (
    check_output,
    read_predictions,
    write_predictions,
)
from ratecast.sources.delivery import (
    resolve_feed_paths,
    read_feeds,
    read_ingested,
    build_side_tables,
)
from ratecast.workspace import materialize


def predict(
    spark: SparkSession,
    input_dir: str,
    candidates_file: str,
    output: str,
    *,
    file_names: Mapping[str, str] | None = None,
    quarantine: str | None = None,
    strict: bool = False,
    cf_weight: float = CF_WEIGHT,
    boosting: BoostingSettings = BoostingSettings(),
    neighbours: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Fit both predictors on a delivery and write a blended prediction for each line of ``candidates_file``.

    ``input_dir`` contains ``ratings.csv``, ``businesses.json``, ``users.json``, ``tips.json`` and
    ``checkins.json``; ``file_names`` overrides the file name per feed. Returns the
    predictions with both component scores.
    """
    check_output(spark, output)
    feed_paths = {
        **resolve_feed_paths(input_dir, file_names),
        "candidates": candidates_file,
    }
    feeds = read_feeds(
        spark, feed_paths, quarantine or _default_quarantine_path(output), strict
    )
    return _predict_from_feeds(feeds, output, cf_weight, boosting, neighbours)


def predict_ingested(
    spark: SparkSession,
    store_dir: str,
    delivery_id: str,
    output: str,
    *,
    cf_weight: float = CF_WEIGHT,
    boosting: BoostingSettings = BoostingSettings(),
    neighbours: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Like :func:`predict`, but read an ingested delivery from the typed tables in ``store_dir``, without parsing."""
    check_output(spark, output)
    return _predict_from_feeds(
        read_ingested(spark, store_dir, delivery_id),
        output,
        cf_weight,
        boosting,
        neighbours,
    )


def predict_by_neighbours(
    spark: SparkSession,
    ratings_file: str,
    candidates_file: str,
    output: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
    neighbours: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Write the neighbour score for each line of ``candidates_file`` and return the rows read back from ``output``."""
    check_output(spark, output)
    feed_paths = {"ratings": ratings_file, "candidates": candidates_file}
    feeds = read_feeds(
        spark, feed_paths, quarantine or _default_quarantine_path(output), strict
    )
    scores_df = NeighbourPredictor.fit(feeds["ratings"], neighbours).score(
        feeds["candidates"].select(*PAIR_COLUMNS)
    )
    write_predictions(scores_df.withColumnRenamed("cf_score", "prediction"), output)
    return read_predictions(spark, output)


def _predict_from_feeds(
    feeds: Mapping[str, DataFrame],
    output: str,
    cf_weight: float,
    boosting: BoostingSettings,
    neighbours: NeighbourSettings,
) -> DataFrame:
    candidates_df = feeds["candidates"].select(*PAIR_COLUMNS)
    scores_df = fit_and_score(
        feeds["ratings"], build_side_tables(feeds), candidates_df, boosting, neighbours
    )
    predictions_df = materialize(blend(scores_df, cf_weight).drop("branch"))
    write_predictions(predictions_df, output)
    return predictions_df


def _default_quarantine_path(output: str) -> str:
    return f"{output.rstrip('/')}-quarantine"
