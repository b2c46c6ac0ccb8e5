"""Test that jobs shuffle arrays instead of exploded rows and release the storage used by completed steps."""

import random
import re
from pathlib import Path

import pytest

from ratecast.operators import history, lexicon, ratings, similarity
from ratecast.operators.neighbours import NeighbourPredictor
from ratecast.operators.ratings import RatingMatrix
from ratecast.plans import (
    neighbours_sql,
)
from ratecast.plans.steps import load_rating_matrix
from ratecast.sources.datasets import load
from ratecast.workspace import scratch_path
from tests.support import (
    assert_matches_sql,
    make_df,
    with_line_numbers,
    physical_plan,
    write_dataset,
    written_plans,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a synthetic ratings dataset with a few popular businesses and one highly active user."""
    rng = random.Random(3)

    def generate_ratings(n):
        pairs = [
            (f"u{rng.randrange(60)}", f"b{int(30 * rng.random() ** 2)}")
            for _ in range(n)
        ]
        return [(*pair, rng.randint(1, 5)) for pair in pairs]

    tables = {
        "ratings": [
            *generate_ratings(500),
            *(("active", f"b{n}", rng.randint(1, 5)) for n in range(28)),
        ],
        "candidates": with_line_numbers(
            [
                *(row[:2] for row in generate_ratings(150)),
                ("active", "b0"),
                ("active", "b29"),
            ]
        ),
        "validation_ratings": generate_ratings(100),
        "rating_updates": with_line_numbers(generate_ratings(40)),
    }
    return write_dataset(tmp_path_factory.mktemp("volume"), **tables)


@pytest.fixture
def shuffle_keys(spark, configure, data_dir):
    """Provide a function that runs a job with auto-broadcast disabled and returns each shuffle's key columns."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffle_keys(job):
        with written_plans() as plans:
            result = job(spark, data_dir)
        exchanges = re.findall(
            "Exchange hashpartitioning.*", "\n".join([*plans, physical_plan(result)])
        )
        return [set(re.findall(r"(\w+)#", exchange)) for exchange in exchanges]

    return get_shuffle_keys


def list_scratch_tables(spark):
    return set(Path(scratch_path(spark)).parent.glob("rows-*"))


def test_business_pairs_are_aggregated_without_being_shuffled(shuffle_keys):
    keys = shuffle_keys(
        lambda *inputs: similarity.compute_correlations(load_rating_matrix(*inputs))
    )
    assert keys and not any("neighbour_key" in key for key in keys)


def test_similarities_match_sql_when_popular_pairs_are_aggregated_separately(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "POPULAR", 20)
    matrix = RatingMatrix.from_ratings(
        load(spark, data_dir, "ratings"), long_history=20
    )
    assert_matches_sql(
        similarity.similarity_table(matrix), neighbours_sql.ITEM_PEARSON, data_dir
    )
    targets = matrix.businesses.filter("business_id IN ('b0', 'b17')")
    query = f"FROM ({neighbours_sql.ITEM_PEARSON}) WHERE list_has_any([business_id, neighbour_id], ['b0', 'b17'])"
    assert_matches_sql(
        similarity.similarity_table(matrix, targets=targets), query, data_dir
    )


def test_weights_and_scores_match_sql_with_hot_targets_and_long_histories(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(history, "CROWDED_TARGET", 50)
    predictor = NeighbourPredictor(
        RatingMatrix.from_ratings(load(spark, data_dir, "ratings"), long_history=20)
    )
    candidates = load(spark, data_dir, "candidates")
    assert_matches_sql(
        predictor.weights(candidates), neighbours_sql.NEIGHBOUR_WEIGHTS, data_dir
    )
    assert_matches_sql(predictor.score(candidates), neighbours_sql.PREDICT_CF, data_dir)


def test_lexicon_training_does_not_materialize_each_iteration(spark):
    # Generate synthetic tips.
    rng = random.Random(4)
    texts = [
        " ".join(f"w{int(40 * rng.random() ** 3)}" for _ in range(8))
        for _ in range(600)
    ]
    tips_df = make_df(
        spark, "tips", with_line_numbers(("b", text, text) for text in texts)
    )
    ratings_df = make_df(
        spark, "ratings", [(text, "b", rng.randint(1, 5)) for text in texts]
    )
    with written_plans() as plans:
        assert lexicon.learn_lexicon(tips_df, ratings_df).count() > 30
    assert len(plans) <= 5


def test_matrix_is_built_without_joining_ratings_to_aggregates(shuffle_keys):
    keys = shuffle_keys(lambda *inputs: load_rating_matrix(*inputs).cells)
    assert [key for key in keys if key & {"user_id", "business_id"}] == [
        {"user_id", "chunk"}
    ]


def test_scores_match_sql_when_hot_users_and_businesses_are_chunked(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(ratings, "MATRIX_CHUNK", 10)
    matrix = load_rating_matrix(spark, data_dir)
    assert matrix.lists.count() > matrix.users.count() == 61
    ids = [
        row.business_id for row in matrix.businesses.orderBy("business_key").collect()
    ]
    assert ids == sorted(set(ids))
    scored = NeighbourPredictor(matrix).score(load(spark, data_dir, "candidates"))
    assert_matches_sql(scored, neighbours_sql.PREDICT_CF, data_dir)


def test_filtering_matrix_cells_also_filters_histories(spark, data_dir):
    matrix = load_rating_matrix(spark, data_dir)
    user_filter = f"user_key = {matrix.users.first().user_key}"
    submatrix = matrix.with_cells(matrix.cells.filter(user_filter))
    assert (
        submatrix.short_histories().collect()
        == matrix.short_histories().filter(user_filter).collect()
    )


def test_explanations_match_sql_with_hot_targets_and_long_histories(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(history, "CROWDED_TARGET", 50)
    predictor = NeighbourPredictor(
        RatingMatrix.from_ratings(load(spark, data_dir, "ratings"), long_history=20)
    )
    assert_matches_sql(
        predictor.explain(load(spark, data_dir, "candidates")),
        neighbours_sql.TOP_NEIGHBOURS,
        data_dir,
    )
