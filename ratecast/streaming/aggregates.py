"""Streaming jobs that maintain per-key aggregates. Each micro-batch writes only the keys it changed.

No watermarks are set, because late data must always be included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratecast.operators.neighbours import NeighbourPredictor
from ratecast.operators.ratings import filter_valid_ratings
from ratecast.operators.serving import NeighbourIndex
from ratecast.operators.updates import RatingStore
from ratecast.sources.tables import Table
from ratecast.streaming.runner import first_deliveries, start_stream
from ratecast.workspace import materialize


def start_aggregate_upsert(
    aggregate_df: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, which is keyed by the grouping columns.

    The state store holds one entry per table row.
    """
    return start_stream(aggregate_df, table.path, table.add, interval)


def start_business_means_stream(
    updates_df: DataFrame,
    store: RatingStore,
    means_table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of rating updates to ``store`` and maintain ``n_raters`` and ``mean_rating`` per business.

    An update must retract the rating it replaces, which a streaming aggregate cannot do,
    so the store serves as the state. The means are written first: if the job fails between the two
    writes, the replayed batch is skipped for the means table and applied only to the store.
    """

    def update_means(changes_df: DataFrame, label: str) -> None:
        increments_df = changes_df.groupBy("business_id").agg(
            F.count_if(F.col("old_rating").isNull()).alias("n_raters"),
            F.sum(F.col("rating") - F.coalesce("old_rating", F.lit(0.0))).alias(
                "rating_sum"
            ),
        )
        _merge_increments(
            means_table,
            increments_df,
            {"mean_rating": F.col("rating_sum") / F.col("n_raters")},
            label,
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        changes_df = store.pending(batch_df)
        update_means(changes_df, label)
        store.commit(changes_df)

    if not means_table.exists():
        update_means(
            store.table.read().withColumn("old_rating", F.lit(None).cast("double")),
            "base",
        )
    return start_stream(updates_df, means_table.path, process_batch, interval)


def start_daily_error_stream(
    updates_df: DataFrame,
    predictor: NeighbourPredictor,
    metrics_table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each incoming rating once and maintain the mean rating, mean score and ``rmse`` per ``rated_on`` date."""
    index = NeighbourIndex.build(predictor)
    n = F.col("n")
    error = F.col("cf_score") - F.col("rating")
    metrics = {
        "mean_rating": F.col("rating_sum") / n,
        "mean_score": F.col("score_sum") / n,
        "rmse": F.sqrt(F.col("squared_error_sum") / n),
    }

    def process_batch(batch_df: DataFrame, label: str) -> None:
        by_date = (
            index.for_batch(batch_df)
            .score(batch_df)
            .groupBy(F.col("rated_at").cast("date").alias("rated_on"))
        )
        increments_df = by_date.agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("rating_sum"),
            F.sum("cf_score").alias("score_sum"),
            F.sum(error * error).alias("squared_error_sum"),
        )
        _merge_increments(metrics_table, increments_df, metrics, label)

    valid_df = filter_valid_ratings(updates_df).filter(F.col("rated_at").isNotNull())
    return start_stream(
        first_deliveries(valid_df), metrics_table.path, process_batch, interval
    )


def _merge_increments(
    table: Table, increments_df: DataFrame, metrics: dict[str, Column], label: str
) -> None:
    """Idempotently add a batch's increments to the stored per-key totals and recompute ``metrics`` from them."""
    if table.has(label):
        return
    totals_df = materialize(increments_df)
    if table.exists():
        stored_df = table.read_matching(totals_df).select(*totals_df.columns)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in totals_df.columns
            if name not in table.keys
        ]
        totals_df = totals_df.union(stored_df).groupBy(*table.keys).agg(*sum_exprs)
    table.add(totals_df.withColumns(metrics), label)
