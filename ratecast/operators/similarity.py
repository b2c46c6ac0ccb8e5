"""Exact pairwise business statistics over co-raters, the users who rated both businesses.

Pairs are generated only through co-raters, so cost depends on the ratings rather than on the square
of the catalogue size. Most pairs co-occur only once or twice, so pairs are not shuffled individually.
Instead, each user's history is sorted by popularity, and each business is emitted with the suffix
starting at it as one array. This co-locates all co-ratings of a pair in the partition of its less
popular business, where they are aggregated and filtered locally.

Pairs of two very popular businesses would cause partition skew. There are few of them, so they are
pre-aggregated before a shuffle instead. Heavy raters also cause skew, which is mitigated in two ways:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A pair that needs ``m`` co-raters has
  one who is not among the ``m - 1`` most active raters of either business. Those raters are
  deferred: they generate no candidate pairs, and are looked up afterwards for the candidates found.
  A user who has rated everything thus adds no rows to the join but still counts in every sum.
* The remaining ratings use a tiled self-join, which bounds how much of one user any task receives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.numeric import pearson_similarity
from ratecast.operators.ratings import RatingMatrix
from ratecast.skew import join_dimension, tiled_self_join, top_k
from ratecast.workspace import materialize, estimate_partitions

BUSINESS_PAIR_COLUMNS = ["business_key", "neighbour_key"]

SUM_COLUMNS = ["n_common", "sum_x", "sum_y", "sum_xy", "sum_xx", "sum_yy"]

# Approximate per-pair cost of looking up deferred raters, relative to joining them directly.
_LOOKUP_COST = 3

# Pairs in which both businesses have more raters than this use the tiled join instead of lists.
POPULAR = 10_000


def compute_correlations(
    matrix: RatingMatrix, min_common: int = 3, targets: DataFrame | None = None
) -> DataFrame:
    """Compute ``n_common`` and Pearson ``weight`` for business pairs with at least ``min_common`` co-raters.

    Ratings are centred on each business's mean over all its raters, not just the co-raters, so
    this differs from ``F.corr``. Zero-variance pairs are kept with a null weight. Each pair
    appears once, lower key first, and self-pairs are included. If ``targets`` is given (a
    ``business_key`` column), only pairs that include a target are computed.
    """
    weight = pearson_similarity(F.col("sum_xy"), F.col("sum_xx"), F.col("sum_yy"))
    return co_rating_sums(matrix, min_common, targets).select(
        *BUSINESS_PAIR_COLUMNS, "n_common", weight.alias("weight")
    )


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Add the reverse of each pair, except for self-pairs."""
    business = F.col("business_key")
    neighbour = F.col("neighbour_key")
    is_reversed = F.col("mirrored")
    swapped_keys = {
        "business_key": F.when(is_reversed, neighbour).otherwise(business),
        "neighbour_key": F.when(is_reversed, business).otherwise(neighbour),
    }
    duplicated = pairs.withColumn("mirrored", F.explode(F.lit([False, True])))
    return (
        duplicated.filter(~is_reversed | (business != neighbour))
        .withColumns(swapped_keys)
        .drop("mirrored")
    )


def similarity_table(
    matrix: RatingMatrix, min_common: int = 3, targets: DataFrame | None = None
) -> DataFrame:
    """Return :func:`compute_correlations` by id, without self-pairs and with the lower id as ``business_id``."""
    ordered_keys = {
        "business_key": F.least(*BUSINESS_PAIR_COLUMNS),
        "neighbour_key": F.greatest(*BUSINESS_PAIR_COLUMNS),
    }
    pairs = (
        compute_correlations(matrix, min_common, targets)
        .filter(_is_not_self_pair())
        .withColumns(ordered_keys)
    )
    return matrix.with_ids(pairs, "business", "neighbour").select(
        "business_id", "neighbour_id", "n_common", "weight"
    )


def most_similar(correlated: DataFrame, k: int = 15) -> DataFrame:
    """Return each business's top ``k`` positively correlated neighbours, excluding itself. Expects symmetrised pairs."""
    positive_pairs = correlated.filter(_is_not_self_pair() & (F.col("weight") > 0))
    return top_k(
        positive_pairs,
        "business_key",
        [F.desc("weight"), "neighbour_key"],
        k,
        "neighbour_rank",
    )


def count_co_raters(matrix: RatingMatrix, requested_pairs: DataFrame) -> DataFrame:
    """Compute ``n_common``, including zero counts, for ``requested_pairs``, which must be distinct.

    Only ratings of the requested businesses are joined, with the left side limited to the ``business_key`` values.
    """
    requested_pairs = materialize(requested_pairs)
    business_keys = requested_pairs.select(
        F.explode(F.array(*BUSINESS_PAIR_COLUMNS)).alias("business_key")
    ).distinct()
    cells = materialize(
        join_dimension(
            _centre_ratings(matrix, min_raters=1),
            business_keys,
            "business_key",
            "left_semi",
        )
    )
    prefix_cells, long_histories = _defer_heavy_raters(matrix, cells, n_held=2)
    canonical_keys = {
        "lower_key": F.least(*BUSINESS_PAIR_COLUMNS),
        "higher_key": F.greatest(*BUSINESS_PAIR_COLUMNS),
    }
    prefix_sums = _self_join_sums(
        matrix, prefix_cells, requested_pairs
    ).withColumnsRenamed(dict(zip(BUSINESS_PAIR_COLUMNS, canonical_keys)))
    sums = (
        requested_pairs.withColumns(canonical_keys)
        .join(prefix_sums, list(canonical_keys), "left")
        .drop(*canonical_keys)
        .fillna(0, SUM_COLUMNS)
    )
    return _add_deferred_raters(sums, long_histories).select(
        *BUSINESS_PAIR_COLUMNS, "n_common"
    )


def find_audience_overlaps(
    matrix: RatingMatrix, min_common: int = 3, min_overlap: float = 0.25
) -> DataFrame:
    """Find all business pairs whose rater sets have a Jaccard similarity (``overlap``) of at least ``min_overlap``.

    Jaccard similarity cannot exceed the ratio of the set sizes, so pairs of very unequal popularity
    are pruned before any shuffle, with no false negatives.
    """
    pairs = co_rating_sums(matrix, min_common, min_size_ratio=min_overlap).filter(
        _is_not_self_pair()
    )
    rater_counts = matrix.businesses.select("business_key", "business_id", "n_raters")
    pairs = join_dimension(pairs, rater_counts, "business_key")
    pairs = join_dimension(
        pairs,
        rater_counts.toDF("neighbour_key", "neighbour_id", "neighbour_raters"),
        "neighbour_key",
    )
    union_size = F.col("n_raters") + F.col("neighbour_raters") - F.col("n_common")
    return pairs.select(
        "business_id",
        "neighbour_id",
        "n_common",
        (F.col("n_common") / union_size).alias("overlap"),
    ).filter(F.col("overlap") >= min_overlap)


def _is_not_self_pair() -> Column:
    return F.col("business_key") != F.col("neighbour_key")


def co_rating_sums(
    matrix: RatingMatrix,
    min_common: int,
    targets: DataFrame | None = None,
    min_size_ratio: float = 0.0,
) -> DataFrame:
    """Aggregate centred co-ratings into ``SUM_COLUMNS`` for the pairs described in :func:`compute_correlations`."""
    prefix_cells, long_histories = _defer_heavy_raters(
        matrix, _centre_ratings(matrix, min_common), n_held=min_common - 1
    )
    sums = _add_deferred_raters(
        _self_join_sums(matrix, prefix_cells, targets, min_size_ratio), long_histories
    )
    return sums.filter(F.col("n_common") >= min_common)


def _centre_ratings(matrix: RatingMatrix, min_raters: int) -> DataFrame:
    deviation = F.col("rating") - F.col("business_mean")
    return matrix.cells.filter(F.col("n_raters") >= min_raters).select(
        "user_key", "n_rated", "business_key", "n_raters", deviation.alias("deviation")
    )


def _defer_heavy_raters(
    matrix: RatingMatrix, cells: DataFrame, n_held: int
) -> tuple[DataFrame, DataFrame | None]:
    """Defer each business's ``n_held`` most active raters among the users with long histories.

    Returns the cells used for candidate generation, and all long-history cells with an ``is_held`` flag.
    The latter is ``None`` if the savings from deferring would not cover the cost of the extra lookups.
    """
    if not matrix.has_long_histories or n_held < 1:
        return cells, None
    is_long_history = F.col("n_rated") > matrix.long_history
    deferred = top_k(
        cells.filter(is_long_history),
        "business_key",
        [F.desc("n_rated"), "user_key"],
        n_held,
        "activity_rank",
    )
    join_keys = ["user_key", "business_key"]
    deferred_flags = deferred.select(*join_keys, F.lit(True).alias("is_held"))
    long_histories = materialize(
        cells.filter(is_long_history)
        .join(deferred_flags, join_keys, "left")
        .fillna(False, ["is_held"])
    )

    remaining_counts = materialize(
        long_histories.groupBy("user_key", "n_rated").agg(
            F.count_if(~F.col("is_held")).alias("n_remaining")
        )
    )
    join_rows_saved = (
        remaining_counts.agg(
            F.sum(F.pow("n_rated", 2) - F.pow("n_remaining", 2))
        ).first()[0]
        or 0.0
    )
    if (
        matrix.squared_histories - join_rows_saved
    ) * _LOOKUP_COST > matrix.squared_histories:
        return cells, None
    remaining_cells = join_dimension(
        long_histories.filter(~F.col("is_held")),
        remaining_counts.drop("n_rated"),
        "user_key",
    )
    remaining_cells = remaining_cells.withColumn(
        "n_rated", F.col("n_remaining")
    ).select(*cells.columns)
    return cells.filter(~is_long_history).unionByName(remaining_cells), long_histories


def terms(x: Column, y: Column) -> list[Column]:
    """Return the contribution of one co-rating ``(x, y)`` to each of the ``SUM_COLUMNS``."""
    return [
        term.alias(name)
        for term, name in zip(
            [F.lit(1).cast("long"), x, y, x * y, x * x, y * y], SUM_COLUMNS
        )
    ]


def _sum_by_pair(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*BUSINESS_PAIR_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def _self_join_sums(
    matrix: RatingMatrix,
    cells: DataFrame,
    targets: DataFrame | None,
    min_size_ratio: float = 0.0,
) -> DataFrame:
    """Aggregate the co-ratings in ``cells``. Each pair that includes a target appears once, lower key first."""
    target_flags = (
        None
        if targets is None
        else targets.select("business_key", F.lit(True).alias("is_target")).distinct()
    )

    def generate_co_ratings(
        join_fn: Callable[..., DataFrame], rows: DataFrame
    ) -> DataFrame:
        if target_flags is None:
            return join_fn(
                rows.withColumn("is_target", F.lit(True)), False, min_size_ratio
            )
        return join_fn(
            join_dimension(rows, target_flags, "business_key").fillna(
                False, ["is_target"]
            ),
            True,
            min_size_ratio,
        )

    def aggregate_co_ratings(rows: DataFrame) -> DataFrame:
        return _sum_by_pair(
            rows.select(*BUSINESS_PAIR_COLUMNS, *terms(F.col("x"), F.col("y")))
        )

    sums = aggregate_co_ratings(
        generate_co_ratings(partial(_co_ratings_from_lists, matrix), cells)
    )
    is_popular = F.col("n_raters") > POPULAR
    if matrix.n_cells > POPULAR:
        sums = sums.unionByName(
            aggregate_co_ratings(
                generate_co_ratings(_co_ratings_from_tiles, cells.filter(is_popular))
            )
        )
    is_ordered = F.col("business_key") <= F.col("neighbour_key")
    return _swap_columns_unless(
        is_ordered,
        sums,
        BUSINESS_PAIR_COLUMNS,
        ["sum_x", "sum_y"],
        ["sum_xx", "sum_yy"],
    )


def _swap_columns_unless(
    condition: Column, rows: DataFrame, *column_pairs: list[str]
) -> DataFrame:
    swaps = [*column_pairs, *(pair[::-1] for pair in column_pairs)]
    return rows.withColumns(
        {
            name: F.when(condition, F.col(name)).otherwise(F.col(other))
            for name, other in swaps
        }
    )


def _co_ratings_from_lists(
    matrix: RatingMatrix, cells: DataFrame, has_targets: bool, min_size_ratio: float
) -> DataFrame:
    """Like :func:`_co_ratings_from_tiles`, but partitioned by ``business_key`` and without pairs of two popular businesses."""
    is_long_history = F.col("n_rated") > matrix.long_history
    entry = F.struct("n_raters", "business_key", "deviation", "is_target")
    histories = (
        cells.filter(~is_long_history)
        .groupBy("user_key")
        .agg(F.sort_array(F.collect_list(entry)).alias("history"))
    )
    suffix = F.slice("history", F.col("place") + 1, F.size("history"))
    current = F.col("own")
    if has_targets:
        suffix = F.when(current["is_target"], suffix).otherwise(
            F.filter(suffix, lambda neighbour: neighbour["is_target"])
        )
    if min_size_ratio:
        suffix = F.filter(
            suffix,
            lambda neighbour: current["n_raters"] / neighbour["n_raters"]
            >= min_size_ratio,
        )
    exploded = histories.select(
        "history", F.posexplode("history").alias("place", "own")
    )
    with_suffixes = exploded.select("own.*", suffix.alias("rest"))
    # Primitive arrays take far fewer shuffle bytes than an array of structs.
    lists = with_suffixes.select(
        "business_key", "n_raters", "deviation", "rest.business_key", "rest.deviation"
    )
    lists = lists.toDF("business_key", "n_raters", "x", "keys", "ys")
    if matrix.has_long_histories:
        tiled_co_ratings = _co_ratings_from_tiles(
            cells.filter(is_long_history), has_targets, min_size_ratio
        )
        lists = lists.union(
            tiled_co_ratings.select(
                "business_key", "n_raters", "x", F.array("neighbour_key"), F.array("y")
            )
        )

    # Cap the estimate: the longest histories are mostly deferred, so their cost is far below quadratic.
    estimated_rows = (
        min(matrix.squared_histories, matrix.n_cells * matrix.long_history) / 2
    )
    n_partitions = estimate_partitions(cells.sparkSession, estimated_rows)
    partitioned = lists.filter(F.col("n_raters") <= POPULAR).repartition(
        n_partitions, "business_key"
    )
    entries = partitioned.select(
        "business_key",
        "x",
        "ys",
        F.posexplode_outer("keys").alias("place", "neighbour_key"),
    )
    entries = entries.filter(F.col("place").isNotNull())
    return entries.select(
        *BUSINESS_PAIR_COLUMNS, "x", F.col("ys")[F.col("place")].alias("y")
    )


def _co_ratings_from_tiles(
    cells: DataFrame, has_targets: bool, min_size_ratio: float
) -> DataFrame:
    """Return the centred ratings ``x`` and ``y`` per pair and co-rater, with the less popular business first."""
    with_counts = cells.withColumns(
        {"n_left": F.col("n_rated"), "n_right": F.col("n_rated")}
    ).drop("n_rated")
    neighbour_renames = {
        "business_key": "neighbour_key",
        "n_raters": "neighbour_raters",
        "deviation": "y",
        "is_target": "neighbour_is_target",
    }
    join_sides = with_counts.filter("is_target").withColumnRenamed(
        "deviation", "x"
    ), with_counts.withColumnsRenamed(neighbour_renames)
    co_ratings = tiled_self_join(
        *join_sides,
        "user_key",
        *BUSINESS_PAIR_COLUMNS,
        F.col("neighbour_is_target") if has_targets else None,
    )
    size_columns = ["n_raters", "neighbour_raters"]
    if min_size_ratio:
        co_ratings = co_ratings.filter(
            F.least(*size_columns) / F.greatest(*size_columns) >= min_size_ratio
        )
    size_diff = F.col("neighbour_raters") - F.col("n_raters")
    is_ordered = (size_diff > 0) | (
        (size_diff == 0) & (F.col("business_key") <= F.col("neighbour_key"))
    )
    return _swap_columns_unless(
        is_ordered, co_ratings, BUSINESS_PAIR_COLUMNS, size_columns, ["x", "y"]
    ).select(*BUSINESS_PAIR_COLUMNS, "n_raters", "x", "y")


def _add_deferred_raters(
    sums: DataFrame, long_histories: DataFrame | None
) -> DataFrame:
    """Update ``sums`` with the co-raters that were deferred for either business of a pair."""
    if long_histories is None:
        return sums
    sums = materialize(sums)
    business_ratings = long_histories.select(
        "user_key", "business_key", F.col("deviation").alias("x"), "is_held"
    )
    neighbour_ratings = business_ratings.toDF(
        "user_key", "neighbour_key", "y", "neighbour_is_held"
    )

    def look_up_terms(
        deferred: DataFrame, deferred_key: str, other: DataFrame, other_key: str
    ) -> DataFrame:
        raters = join_dimension(
            sums.select(*BUSINESS_PAIR_COLUMNS), deferred, deferred_key, "inner"
        )
        co_ratings = join_dimension(raters, other, ["user_key", other_key], "inner")
        return co_ratings.select(*BUSINESS_PAIR_COLUMNS, *terms(F.col("x"), F.col("y")))

    # To avoid double counting, only the first lookup matches raters deferred for both businesses.
    business_terms = look_up_terms(
        business_ratings.filter("is_held"),
        "business_key",
        neighbour_ratings,
        "neighbour_key",
    )
    neighbour_terms = look_up_terms(
        neighbour_ratings.filter("neighbour_is_held"),
        "neighbour_key",
        business_ratings.filter("not is_held"),
        "business_key",
    )
    return _sum_by_pair(sums.unionByName(business_terms).unionByName(neighbour_terms))
