"""Learn word weights by ridge regression on tips, using their authors' ratings as labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.text import tokenize
from ratecast.operators.ratings import PAIR_COLUMNS, average_pair_ratings
from ratecast.skew import join_dimension, add_row_numbers
from ratecast.workspace import materialize

_MAX_ITERATIONS = 1000
_WEIGHT_TOLERANCE = 0.002


def learn_lexicon(
    tips: DataFrame, ratings: DataFrame, min_tips: int = 20, penalty: float = 10.0
) -> DataFrame:
    """Return ``token``, ``n_tips`` and ``weight`` for each word found in at least ``min_tips`` rated tips.

    A tip's mean-centred rating is modelled as the sum of the weights of its distinct words.
    The weights minimise the squared error with L2 regularisation of strength ``penalty``.
    """
    tokenized = tips.select(
        *PAIR_COLUMNS, F.array_distinct(tokenize(F.col("text"))).alias("tokens")
    )
    rated_tips = join_dimension(
        tokenized, average_pair_ratings(ratings), PAIR_COLUMNS, "inner"
    )
    rated_tips = materialize(
        rated_tips.select(
            F.monotonically_increasing_id().alias("example"), "tokens", "rating"
        )
    )
    token_counts = (
        rated_tips.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n_tips"))
    )
    vocabulary = materialize(token_counts.filter(F.col("n_tips") >= min_tips))

    if vocabulary.isEmpty():
        return vocabulary.withColumn("weight", F.lit(0.0))
    mean_rating = rated_tips.agg(F.avg("rating")).first()[0]
    examples = rated_tips.select(
        "example", "tokens", (F.col("rating") - mean_rating).alias("target")
    )
    return _solve_conjugate_gradient(examples, vocabulary, penalty)


def _solve_conjugate_gradient(
    examples: DataFrame, vocabulary: DataFrame, penalty: float
) -> DataFrame:
    """Solve the normal equations by conjugate gradient, keeping only a few values of state per word.

    The examples are materialized once as arrays of word indices. Each iteration scans them in place
    and shuffles only per-task partial sums. The error in any weight is bounded by the residual
    norm divided by ``penalty``.
    """
    numbered = add_row_numbers(vocabulary.withColumn("all", F.lit(0)), "all", ["token"])
    vocabulary = materialize(
        numbered.select(
            "token", "n_tips", (F.col("position") - 1).cast("int").alias("word")
        )
    )
    tokens = examples.select("example", "target", F.explode("tokens").alias("token"))
    indexed_tokens = join_dimension(tokens, vocabulary.drop("n_tips"), "token", "inner")
    encoded_examples = materialize(
        indexed_tokens.groupBy("example", "target")
        .agg(F.collect_list("word").alias("words"))
        .drop("example")
    )

    word_stats = encoded_examples.select(
        F.explode("words").alias("word"), "target"
    ).groupBy("word")
    word_stats = (
        word_stats.agg(F.count("*").alias("n_tips"), F.sum("target").alias("residual"))
        .toArrow()
        .sort_by("word")
    )
    diagonal = word_stats["n_tips"].to_numpy() + penalty
    residual = word_stats["residual"].to_numpy()
    weights = np.zeros_like(residual)
    direction = np.zeros_like(residual)
    previous_rho = 1.0
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= _WEIGHT_TOLERANCE * penalty:
            weights_table = pa.table({"word": word_stats["word"], "weight": weights})
            return vocabulary.join(
                encoded_examples.sparkSession.createDataFrame(weights_table), "word"
            ).drop("word")
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / previous_rho * direction
        product = (
            _sum_estimates_by_word(encoded_examples, direction) + penalty * direction
        )
        step_size = rho / (direction @ product)
        weights = weights + step_size * direction
        residual = residual - step_size * product
        previous_rho = rho
    raise RuntimeError(
        f"The word weights did not converge in {_MAX_ITERATIONS} iterations"
    )


def _sum_estimates_by_word(
    encoded_examples: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """For each word, sum the predictions under ``weights`` over the examples that contain it."""
    spark = encoded_examples.sparkSession
    broadcast_weights = spark.sparkContext.broadcast(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(broadcast_weights.value)
        for batch in batches:
            word_indices = batch["words"].flatten().to_numpy()
            row_indices = batch["words"].value_parent_indices().to_numpy()
            np.add.at(
                sums,
                word_indices,
                np.bincount(row_indices, broadcast_weights.value[word_indices])[
                    row_indices
                ],
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch({"word": nonzero_indices, "total": sums[nonzero_indices]})

    partial_sums = encoded_examples.select("words").mapInArrow(
        compute_partial_sums, "word bigint, total double"
    )
    totals = partial_sums.groupBy("word").agg(F.sum("total").alias("total")).toArrow()
    broadcast_weights.destroy()
    return np.bincount(
        totals["word"].to_numpy(), totals["total"].to_numpy(), len(weights)
    )
