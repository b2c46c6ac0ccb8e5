"""The skew helpers match the equivalent standard operations while distributing hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from ratecast import skew
from ratecast.workspace import materialize
from tests.support import executed_plan, make_df, collect_sorted_tuples


def make_skewed_df(spark, n_rows=60_000):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 5000).cast("string")
    )
    return spark.range(n_rows, numPartitions=8).select(key.alias("key"), "id")


def test_join_dimension_splits_hot_key_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = make_skewed_df(spark)
    joined_df = (
        skew.join_dimension(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("count"), F.sum("id"))
    )
    assert "skew=true" in executed_plan(joined_df)
    assert ("hot", 20_000, sum(range(0, 60_000, 3))) in collect_sorted_tuples(joined_df)


def test_join_dimension_keeps_unmatched_rows_and_is_null_safe(spark):
    fact_df = make_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    dimension_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_sorted_tuples(skew.join_dimension(fact_df, dimension_df, "key")) == [
        (None, 2),
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]


def test_tiled_join_distributes_hot_key_and_emits_each_pair_once(spark):
    key_and_size_cols = [
        F.lit("hot").alias("key"),
        F.lit(2000).alias("n_left"),
        F.lit(1100).alias("n_right"),
    ]
    left_df = spark.range(2000).toDF("a").select("a", *key_and_size_cols)
    right_df = spark.range(1100).toDF("b").select("b", *key_and_size_cols)
    joined_df = skew.tiled_join(
        materialize(left_df), materialize(right_df), "key", "a", "b"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 2000 * 1100
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("n_left", [700, 300])
def test_tiled_self_join_emits_each_unordered_pair_once(spark, n_left):
    df = spark.range(700).selectExpr(
        "id AS a", "'hot' AS key", "700 AS n_left", "700 AS n_right"
    )
    is_also_in_left = F.col("b") < n_left if n_left < 700 else None
    join_inputs = df.filter(F.col("a") < n_left), df.withColumnRenamed("a", "b")
    joined_df = skew.tiled_self_join(*join_inputs, "key", "a", "b", is_also_in_left)
    unordered_pairs_df = joined_df.select(
        F.least("a", "b"), F.greatest("a", "b")
    ).distinct()
    assert (
        joined_df.count()
        == unordered_pairs_df.count()
        == sum(700 - a for a in range(n_left))
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_df = skew.top_k(make_skewed_df(spark), "key", [F.desc("id")], 2, "place")
    assert "row_number(), 2, Partial" in executed_plan(top_df)
    assert [row for row in collect_sorted_tuples(top_df) if row[0] == "hot"] == [
        ("hot", 59_994, 2),
        ("hot", 59_997, 1),
    ]


def test_latest_per_key_does_not_fill_nulls_from_older_rows(spark):
    df = make_df(
        spark,
        "key string, at int, value int",
        [("a", 1, 5), ("a", 2, None), ("b", 1, 7)],
    )
    assert collect_sorted_tuples(skew.latest_per_key(df, "key", F.col("at"))) == [
        ("a", 2, None),
        ("b", 1, 7),
    ]


def test_row_numbers_are_consecutive_across_range_partitions_and_duplicates(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [("hot", 50)] * 300 + [
        (rng.choice(["a", "hot", "hot", "z"]), rng.randrange(100)) for _ in range(600)
    ]
    expected = []
    for key in ["a", "hot", "z"]:
        values = sorted(value for row_key, value in rows if row_key == key)
        expected += [
            (key, value, row_number, len(values))
            for row_number, value in enumerate(values, start=1)
        ]
    assert (
        collect_sorted_tuples(
            skew.add_row_numbers(
                make_df(spark, "key string, n int", rows).repartition(8), "key", ["n"]
            )
        )
        == expected
    )
