"""Join candidate pairs to their users' rating histories.

The functions take distinct warm pairs (see ``neighbours.index_pairs``) and add the columns
``neighbour_key``, ``neighbour_mean`` and ``rating``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.numeric import WEIGHT_DECIMALS
from ratecast.operators.ratings import RatingMatrix
from ratecast.operators.similarity import BUSINESS_PAIR_COLUMNS, POPULAR
from ratecast.skew import fan_out_join, join_dimension, add_row_numbers
from ratecast.workspace import materialize, estimate_partitions

# Number of consecutive entries in a sorted history that share one join key.
_PAGE_SIZE = 64

# A target with more history rows than this is a hot key, so its rows are spread across tasks.
CROWDED_TARGET = 250_000


def full_history(
    matrix: RatingMatrix, pairs: DataFrame, named: bool = False
) -> DataFrame:
    """Expand each pair to one row per business that its user rated, including the target.

    If ``named`` is set, also add ``neighbour_id``, which is looked up before the fan-out join.
    """
    targets = pairs.withColumn("n_right", F.col("n_rated"))
    return fan_out_join(
        targets,
        _rated_neighbours(matrix, named),
        "user_key",
        "business_key",
        "neighbour_key",
    )


def correlated_history(
    matrix: RatingMatrix,
    pairs: DataFrame,
    correlated: DataFrame,
    expand_long: Callable[[RatingMatrix, DataFrame], DataFrame] = full_history,
) -> DataFrame:
    """Return :func:`full_history` with ``n_common`` and ``weight`` from ``correlated``, partitioned by ``part``.

    Each history is shuffled to its target's partition as one row of arrays and exploded afterwards.
    That would cause skew for long histories (expanded by ``expand_long``) and for hot targets, so these
    are joined to their correlations row by row. In both cases, all rows of a pair share one ``part``.
    """
    is_long = F.col("n_rated") > matrix.long_history
    n_rows = F.sum(F.least("n_rated", F.lit(matrix.long_history))).alias("n_rows")
    target_stats = materialize(
        pairs.groupBy("business_key", "n_raters").agg(
            n_rows, F.bool_or(is_long).alias("has_long")
        )
    )
    is_hot_key = (F.col("n_rows") > CROWDED_TARGET) | (F.col("n_raters") > POPULAR)
    total_rows, has_hot_keys, has_long = target_stats.agg(
        F.sum("n_rows"), F.bool_or(is_hot_key), F.bool_or("has_long")
    ).first()
    n_partitions = estimate_partitions(pairs.sparkSession, 2 * (total_rows or 0))
    correlated = correlated.select(*BUSINESS_PAIR_COLUMNS, "n_common", "weight")
    short_pairs, history_lists = pairs.filter(~is_long), _collect_history_lists(matrix)

    def add_partition_id(df: DataFrame, key: str) -> DataFrame:
        return df.withColumn("part", F.pmod(F.hash(key), F.lit(n_partitions)))

    def join_correlations(history: DataFrame, targets: DataFrame) -> DataFrame:
        target_correlations = join_dimension(
            correlated, targets, "business_key", "left_semi"
        )
        return add_partition_id(
            join_dimension(history, target_correlations, BUSINESS_PAIR_COLUMNS),
            "pair_key",
        )

    skewed_histories = []
    if has_long:
        history = expand_long(
            matrix.with_cells(matrix.cells.filter(is_long)), pairs.filter(is_long)
        )
        skewed_histories.append(
            join_correlations(
                history,
                materialize(target_stats.filter("has_long").select("business_key")),
            )
        )
    if has_hot_keys:
        hot_keys = materialize(target_stats.filter(is_hot_key).select("business_key"))
        history = join_dimension(
            join_dimension(short_pairs, hot_keys, "business_key", "left_semi"),
            history_lists,
            "user_key",
            "inner",
        )
        skewed_histories.append(
            join_correlations(_explode_history_lists(history), hot_keys)
        )
        short_pairs, correlated = (
            join_dimension(df, hot_keys, "business_key", "left_anti")
            for df in (short_pairs, correlated)
        )

    rows = add_partition_id(
        join_dimension(short_pairs, history_lists, "user_key", "inner"), "business_key"
    )
    for history in skewed_histories:
        rows = rows.unionByName(history, allowMissingColumns=True)
    # Repartition by id: with hash partitioning, the join would reshuffle both sides on all its keys.
    rows = _explode_history_lists(rows.repartitionById(n_partitions, "part"))
    correlation_lookup = add_partition_id(correlated, "business_key").repartitionById(
        n_partitions, "part"
    )
    correlation_lookup = correlation_lookup.withColumnsRenamed(
        {"n_common": "known_n_common", "weight": "known_weight"}
    )
    joined = rows.join(
        correlation_lookup, ["neighbour_key", "business_key", "part"], "left"
    )
    fill_values = {name: F.col(f"known_{name}") for name in ["n_common", "weight"]}
    return _fill_missing(joined, fill_values).drop("known_n_common", "known_weight")


def attach_neighbour_ids(
    matrix: RatingMatrix,
    history: DataFrame,
    pair_columns: list[str],
    entry_columns: list[str],
) -> DataFrame:
    """Add ``neighbour_id`` to :func:`correlated_history` rows, which must not include long histories.

    Ids are larger than all other columns combined, so they stay partitioned by user. Each pair is joined
    back to them as one row of arrays that retains only ``pair_columns`` and ``entry_columns``.
    """
    rated = _rated_neighbours(
        matrix, named=True, only=F.col("n_rated") <= matrix.long_history
    )
    lookup_columns = ["neighbour_id", "neighbour_mean", "rating"]
    history_lists = rated.groupBy("user_key").agg(
        _collect_sorted_entries("neighbour_key", *lookup_columns)
    )
    history_lists = history_lists.select(
        "user_key", *(F.col("entries")[name].alias(name) for name in lookup_columns)
    )
    scalar_columns = ["user_key", *pair_columns]
    array_columns = ["history_place", *entry_columns]
    packed = history.groupBy("pair_key", "part").agg(
        _collect_sorted_entries(*array_columns),
        *(F.first(name).alias(name) for name in scalar_columns),
    )
    packed = packed.select(
        *scalar_columns, *(F.col("entries")[name].alias(name) for name in array_columns)
    )
    exploded = join_dimension(packed, history_lists, "user_key").select(
        *scalar_columns, *lookup_columns, F.inline_outer(F.arrays_zip(*array_columns))
    )
    return exploded.withColumns(
        {name: F.col(name)[F.col("history_place")] for name in lookup_columns}
    )


def _collect_sorted_entries(*names: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*names))).alias("entries")


def _collect_history_lists(matrix: RatingMatrix) -> DataFrame:
    """Return each short history as one row of ``all_<name>`` arrays. Primitive arrays minimise shuffle size."""
    histories = matrix.short_histories()
    history_lists = histories.select(
        "user_key", "entries.business_key", "entries.business_mean", "entries.rating"
    )
    return history_lists.toDF(
        "user_key", "all_neighbour_key", "all_neighbour_mean", "all_rating"
    )


def _explode_history_lists(rows: DataFrame) -> DataFrame:
    """Explode :func:`_collect_history_lists` arrays and add ``history_place``. Rows without arrays pass through."""
    array_columns = [name for name in rows.columns if name.startswith("all_")]
    rows = rows.select(
        "*", F.posexplode_outer(array_columns[0]).alias("place", "first")
    )
    entry_values = {
        name.removeprefix("all_"): F.col(name)[F.col("place")] for name in array_columns
    }
    return _fill_missing(rows, {**entry_values, "history_place": F.col("place")}).drop(
        "place", "first", *array_columns
    )


def _fill_missing(rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Add missing columns and fill nulls in existing ones from ``values``."""
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {
            name: F.coalesce(name, value) if name in existing_columns else value
            for name, value in values.items()
        }
    )


def shortlist(
    matrix: RatingMatrix, pairs: DataFrame, correlated: DataFrame, k: int, scale: float
) -> DataFrame:
    """Return a subset of :func:`full_history` guaranteed to contain each pair's top ``k`` neighbours by weight.

    A full expansion costs a user's number of ratings times their number of pairs. However, a neighbour
    either appears for the target in ``correlated`` or is weighted only by how close its mean is to the
    target's. For a long history it is therefore enough to fetch the correlated neighbours and to
    search the history, sorted by mean, in both directions from the target's mean.
    """
    if not matrix.has_long_histories:
        return full_history(matrix, pairs)
    correlation_counts = correlated.groupBy("business_key").agg(
        F.count("*").alias("n_correlated")
    )
    pairs = materialize(
        join_dimension(pairs, correlation_counts, "business_key").fillna(
            0, ["n_correlated"]
        )
    )
    should_prune = F.col("n_rated") > F.greatest(
        F.lit(matrix.long_history), 2 * F.col("n_correlated")
    )
    search_pairs = pairs.filter(should_prune)
    if search_pairs.isEmpty():
        return full_history(matrix, pairs)

    neighbours = (
        _listed_neighbours(search_pairs, correlated)
        .union(_nearest_by_mean(matrix, search_pairs, k, scale))
        .distinct()
    )
    pruned_history = join_dimension(
        join_dimension(neighbours, search_pairs, "pair_key"),
        _rated_neighbours(matrix),
        ["user_key", "neighbour_key"],
        "inner",
    )
    return full_history(matrix, pairs.filter(~should_prune)).unionByName(pruned_history)


def _rated_neighbours(
    matrix: RatingMatrix, named: bool = False, only: Column | None = None
) -> DataFrame:
    cells = matrix.cells if only is None else matrix.cells.filter(only)
    cells = cells.select("user_key", "business_key", "business_mean", "rating")
    rated = cells.toDF("user_key", "neighbour_key", "neighbour_mean", "rating")
    return matrix.with_ids(rated, "neighbour") if named else rated


def _listed_neighbours(pairs: DataFrame, correlated: DataFrame) -> DataFrame:
    targets = pairs.select(
        "pair_key", "business_key", F.col("n_correlated").alias("n_right")
    )
    neighbours = fan_out_join(
        targets.filter(F.col("n_right") > 0),
        correlated,
        "business_key",
        "pair_key",
        "neighbour_key",
    )
    return neighbours.select("pair_key", "neighbour_key")


def _nearest_by_mean(
    matrix: RatingMatrix, pairs: DataFrame, k: int, scale: float
) -> DataFrame:
    """Return ``(pair_key, neighbour_key)`` for at least each pair's top ``k`` neighbours with no correlation row.

    Any ``reach`` history entries include ``k`` such neighbours, so that many are scanned in each
    direction. An entry outside this range can qualify only by tying with the boundary entry and
    having a lower id, so the lowest ids for every mean that could tie are also fetched.
    """
    entries = join_dimension(
        _rated_neighbours(matrix),
        pairs.select("user_key").distinct(),
        "user_key",
        "left_semi",
    ).select("user_key", F.col("neighbour_mean").alias("mean"), "neighbour_key")
    targets = pairs.select(
        "user_key",
        F.col("business_mean").alias("mean"),
        "pair_key",
        (F.col("n_correlated") + k).alias("reach"),
    )
    is_entry = F.col("pair_key").isNull()
    combined = entries.unionByName(targets, allowMissingColumns=True)
    numbered = materialize(
        add_row_numbers(
            combined, "user_key", ["mean", "neighbour_key"], counted=is_entry
        )
    )
    entries = numbered.filter(is_entry).select(
        "user_key", "position", "mean", "neighbour_key"
    )

    position = F.col("position")
    radius = F.col("reach")
    search_ranges = numbered.filter(~is_entry).withColumns(
        {"start": position - radius + 1, "stop": position + radius}
    )
    nearest = materialize(_fetch_history_ranges(search_ranges, entries))

    # Means that are more than one bucket apart cannot give the same rounded weight.
    bucket = F.rint(F.col("mean") / (2 * scale * 10.0**-WEIGHT_DECIMALS))
    boundary_buckets = nearest.filter(
        (position == F.col("start")) | (position == F.col("stop"))
    ).select(
        "user_key",
        "pair_key",
        "reach",
        F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("band"),
    )
    mean_ranges = entries.groupBy("user_key", "mean").agg(
        F.min(position).alias("start"), F.max(position).alias("end")
    )
    tie_ranges = join_dimension(
        boundary_buckets,
        mean_ranges.withColumn("band", bucket),
        ["user_key", "band"],
        "inner",
    )
    ties = _fetch_history_ranges(
        tie_ranges.withColumn(
            "stop", F.least(F.col("end"), F.col("start") + radius - 1)
        ),
        entries,
    )
    return nearest.unionByName(ties).select("pair_key", "neighbour_key")


def _fetch_history_ranges(ranges: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the entries of a user's sorted history from position ``start`` to ``stop``, inclusive."""

    def get_page_number(position_column: str) -> Column:
        return F.floor(F.col(position_column) / _PAGE_SIZE)

    pages = F.explode(F.sequence(get_page_number("start"), get_page_number("stop")))
    paged_ranges = ranges.select(
        "user_key", "pair_key", "reach", "start", "stop", pages.alias("page")
    )
    paged_entries = entries.withColumn("page", get_page_number("position"))
    joined = fan_out_join(
        paged_ranges.withColumn("n_right", F.lit(_PAGE_SIZE)),
        paged_entries,
        ["user_key", "page"],
        "pair_key",
        "position",
    )
    return joined.filter(F.col("position").between(F.col("start"), F.col("stop")))
