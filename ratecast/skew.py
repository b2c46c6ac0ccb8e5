"""Joins, rankings and running totals for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.workspace import materialize, get_shuffle_partitions

# Target number of rows per salted join key on each side of a many-to-many join.
TILE_SIZE = 256


def _normalize_keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``fact_df``, whose keys may be skewed, to a dimension table with one or a few rows per key.

    No broadcast is forced: Spark broadcasts the dimension if it is below the size threshold.
    Otherwise adaptive query execution (AQE) splits the skewed partitions of ``fact_df``, but only
    if both sides come directly from a shuffle and no downstream step depends on the partitioning.
    A plain join next to a ``groupBy`` on the same key does not qualify. Null-safe equality
    partitions by derived expressions, so both conditions hold. Null keys match each other.
    """
    aliases = {key: f"_lookup_{key}" for key in _normalize_keys(keys)}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return fact_df.join(dimension_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: str | Sequence[str],
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys into tiles of bounded size.

    Both inputs must have ``n_left`` and ``n_right``, the per-key row counts of each side (upper
    bounds are sufficient). Each side is hashed by its id column into salt buckets of about
    ``TILE_SIZE`` rows, and each bucket is replicated once per bucket of the other side. AQE cannot
    handle this skew: it measures the join input, and here only the output is large. For the same
    reason the partition count is set explicitly.
    """
    joined_df = _join_tiles(
        _add_tile_salts(left_df, left_id, "left", "right"),
        _add_tile_salts(right_df, right_id, "right", "left"),
        keys,
    )
    return joined_df.drop("_left", "_right")


def tiled_self_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    is_in_left: Column | None = None,
) -> DataFrame:
    """Self-join with the salting of :func:`tiled_join`, emitting each unordered pair once.

    If ``left_df`` is a subset of ``right_df``, the ``is_in_left`` predicate identifies that subset.
    Rows present on both sides are replicated only to the tiles on and above the diagonal.
    """
    above_diagonal = F.col("_left") < F.col("_right")
    on_diagonal = F.col("_left") == F.col("_right")
    is_right_only = F.lit(False) if is_in_left is None else ~is_in_left
    salted_left_df = _add_tile_salts(left_df, left_id, "left", "right").filter(
        above_diagonal | on_diagonal | F.lit(is_in_left is not None)
    )
    salted_right_df = _add_tile_salts(right_df, right_id, "right", "left").filter(
        above_diagonal | on_diagonal | is_right_only
    )
    joined_df = _join_tiles(salted_left_df, salted_right_df, key)
    return joined_df.filter(
        above_diagonal | is_right_only | (F.col(left_id) <= F.col(right_id))
    ).drop("_left", "_right")


def _add_tile_salts(
    df: DataFrame, id_col: str, this_side: str, other_side: str
) -> DataFrame:
    n_buckets, n_other_buckets = (
        F.ceil(F.col(f"n_{side}") / TILE_SIZE) for side in (this_side, other_side)
    )
    return (
        df.withColumn(f"_{this_side}", F.pmod(F.xxhash64(id_col), n_buckets))
        .withColumn(
            f"_{other_side}", F.explode(F.sequence(F.lit(0), n_other_buckets - 1))
        )
        .drop("n_left", "n_right")
    )


def _join_tiles(
    left_df: DataFrame, right_df: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    n_partitions = get_shuffle_partitions(left_df.sparkSession)
    salted_keys = [*_normalize_keys(keys), "_left", "_right"]
    return left_df.repartition(n_partitions, *salted_keys).join(
        right_df.repartition(n_partitions, *salted_keys).hint("merge"), salted_keys
    )


def fan_out_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: str | Sequence[str],
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Run :func:`tiled_join` when only ``left_df`` has ``n_right``, deriving both per-key row counts from it.

    Rows of ``right_df`` with no matching key are dropped before the salted shuffle.
    """
    key_counts_df = left_df.groupBy(*_normalize_keys(keys)).agg(
        F.count("*").alias("n_left"), F.max("n_right").alias("n_right")
    )
    left_with_counts_df, right_with_counts_df = (
        join_dimension(df, key_counts_df, keys, "inner")
        for df in (left_df.drop("n_right"), right_df)
    )
    return tiled_join(
        left_with_counts_df, right_with_counts_df, keys, left_id, right_id
    )


def top_k(
    df: DataFrame,
    group_cols: str | Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``, for ``k``
    up to 1000), so each task shuffles at most ``k`` rows of a skewed group.
    """
    window = Window.partitionBy(*_normalize_keys(group_cols)).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )


def latest_per_key(
    df: DataFrame, keys: str | Sequence[str], order_by: Column
) -> DataFrame:
    """Deduplicate by key with map-side partial aggregation, keeping the row with the highest ``order_by``."""
    keys = _normalize_keys(keys)
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(value_struct, order_by).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def add_row_numbers(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    counted: Column | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A window over the group would sort all of it in one task. Instead, rows are range-partitioned,
    numbered within each partition, and offset by the group's row count in preceding partitions.
    Rows where ``counted`` is false do not increment the count and repeat the previous position.
    """
    increment = F.lit(1) if counted is None else counted.cast("int")
    # Including the source partition id lets identical rows be split across partitions. Range bounds
    # are sampled, so materialize the result to give both consumers below the same partitioning.
    partitioned_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(group_col, *order_by, "_origin")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            increment.alias("_step"),
        )
    )
    group_window = Window.partitionBy(group_col)
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .agg(F.sum("_step").alias("_size"))
        .withColumn(
            "_shift",
            F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size"),
        )
        .withColumn("group_size", F.sum("_size").over(group_window))
    )
    cumulative_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.col("_shift") + F.sum("_step").over(cumulative_window)
    return partitioned_df.join(offsets_df, [group_col, "_range"]).select(
        *df.columns, position.alias("position"), "group_size"
    )
