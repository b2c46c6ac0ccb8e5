"""Pipeline steps shared by the dataset jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ratecast.operators.blend import ModelPredictor
from ratecast.operators.features import FeatureTables
from ratecast.operators.model import BoostingSettings
from ratecast.operators.neighbours import NeighbourPredictor
from ratecast.operators.ratings import RatingMatrix
from ratecast.operators.registry import ModelRegistry
from ratecast.operators.updates import RatingStore
from ratecast.sources.datasets import load, load_side_tables


def load_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Load a dataset's ratings as a rating matrix."""
    return RatingMatrix.from_ratings(load(spark, data_dir, "ratings"))


def build_neighbour_predictor(spark: SparkSession, data_dir: str) -> NeighbourPredictor:
    """Build a neighbour predictor from a dataset's ratings."""
    return NeighbourPredictor(load_rating_matrix(spark, data_dir))


def build_feature_tables(spark: SparkSession, data_dir: str) -> FeatureTables:
    """Build the user and business feature tables for a dataset."""
    return FeatureTables.build(load_side_tables(spark, data_dir))


def train_model_predictor(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings
) -> ModelPredictor:
    """Train the rating model on all valid ratings in a dataset."""
    return ModelPredictor.fit(
        load(spark, data_dir, "ratings"), load_side_tables(spark, data_dir), boosting
    )


def get_or_create_model_registry(
    spark: SparkSession, data_dir: str, output: str, boosting: BoostingSettings
) -> ModelRegistry:
    """Return the model registry at ``<output>/model``, training and saving a model if no version is active."""
    registry = ModelRegistry(spark, f"{output}/model")
    if registry.active_version() is None:
        registry.save(train_model_predictor(spark, data_dir, boosting).model)
    return registry


def get_or_create_rating_store(
    spark: SparkSession, data_dir: str, output: str
) -> RatingStore:
    """Return the rating store at ``<output>/ratings``, initializing it with the dataset's base ratings if new."""
    store = RatingStore(spark, f"{output}/ratings")
    store.initialize(load(spark, data_dir, "ratings"))
    return store
