"""Feature attribution for a trained model: global importance and per-prediction contributions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.boosting import GRADIENT_FACTOR
from ratecast.operators.model import RatingModel
from ratecast.workspace import scratch_path


def feature_importance(model: RatingModel) -> dict[str, float]:
    """Return each feature's share of the reduction in squared training error, or all zeros if no tree splits.

    Spark's ``featureImportances`` sums raw split gains, even though the first tree fits the
    ratings at full weight and later trees fit a gradient at a small weight. A tree that removes a
    fraction ``r`` of its fitted residual realises ``r * (2 - r)`` of its gain.
    """
    splits = _load_tree_nodes(model).query("left >= 0")
    factor = np.where(splits["tree"] == 0, 1.0, GRADIENT_FACTOR)
    rate = splits["tree_weight"] * factor
    reduction = splits["gain"] * splits["n_rows"] / factor**2 * rate * (2 - rate)
    by_feature = np.bincount(
        splits["feature"], weights=reduction, minlength=len(model.features)
    )
    return dict(zip(model.features, (by_feature / (by_feature.sum() or 1.0)).tolist()))


def explain_scores(model: RatingModel, df: DataFrame) -> DataFrame:
    """Add ``model_score``, ``base_score`` and a ``<feature>_contribution`` for each feature.

    Each split on a row's decision path changes the expected score, and that change is attributed to
    the split feature. The base score (the mean training rating) and the contributions sum to the
    model score. Only the trees are shipped to executors; their size is bounded by the model settings.
    """
    nodes = _load_tree_nodes(model)
    roots = np.flatnonzero(nodes["id"] == 0)
    tree_offsets = roots[nodes["tree"]]
    is_leaf = nodes["left"].to_numpy() < 0
    node_indices = np.arange(len(nodes))
    # Leaves point to themselves so that every row can take the same number of traversal steps.
    left, right = (
        np.where(is_leaf, node_indices, tree_offsets + nodes[side])
        for side in ("left", "right")
    )
    feature = nodes["feature"].clip(lower=0).to_numpy()
    threshold = nodes["threshold"].fillna(0.0).to_numpy()
    node_values = (nodes["prediction"] * nodes["tree_weight"]).to_numpy()
    output_columns = [f"{name}_contribution" for name in model.features]

    def compute_contributions(batch: pd.DataFrame) -> pd.DataFrame:
        values = batch.to_numpy(dtype=float)
        row_indices = np.arange(len(batch))
        contributions = np.zeros(values.shape)
        for root in roots:
            node = np.full(len(batch), root)
            while not is_leaf[node].all():
                split_feature = feature[node]
                child = np.where(
                    values[row_indices, split_feature] <= threshold[node],
                    left[node],
                    right[node],
                )
                contributions[row_indices, split_feature] += (
                    node_values[child] - node_values[node]
                )
                node = child
        return pd.DataFrame(contributions, columns=output_columns)

    explain_udf = F.pandas_udf(
        compute_contributions, ", ".join(f"{name} double" for name in output_columns)
    )
    scored = model.score(df).withColumn(
        "base_score", F.lit(float(node_values[roots].sum()))
    )
    return scored.withColumn("credit", explain_udf(F.struct(*model.features))).select(
        *scored.columns, "credit.*"
    )


def _load_tree_nodes(model: RatingModel) -> pd.DataFrame:
    """Load all tree nodes in pre-order from the saved model, the only form in which PySpark can read them."""
    spark = model.dictionary.sparkSession
    model_path = scratch_path(spark, "trees")
    model.ensemble.save(model_path)
    raw_nodes = spark.read.parquet(f"{model_path}/data").select(
        F.col("treeID").alias("tree"), "nodeData.*"
    )
    nodes = raw_nodes.select(
        "tree",
        "id",
        "prediction",
        "gain",
        F.get("impurityStats", 0).alias("n_rows"),
        F.col("leftChild").alias("left"),
        F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
    ).toPandas()
    nodes["tree_weight"] = np.array(model.ensemble.treeWeights)[nodes["tree"]]
    return nodes.sort_values(["tree", "id"], ignore_index=True)
