"""Test domain posteriors and fitted sampling rates against NumPy references."""

from contextlib import nullcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.llm.domains import DomainClassifier
from ratecast.llm.mixing import MixSettings, Mixture
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    make_random_text,
)
from tests.support import make_df, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, domain string, text string"


def make_memberships_df(spark, token_counts, posteriors):
    rows = [
        (n, 1, int(n_tokens), list(probs))
        for n, (n_tokens, probs) in enumerate(zip(token_counts, posteriors))
    ]
    return make_df(
        spark, "doc bigint, n_rows bigint, n_tokens int, posteriors array<double>", rows
    )


def test_soft_memberships_reach_targets_with_non_negative_rates(spark):
    rng = np.random.default_rng(9)
    tokens = rng.integers(10, 500, 4000)
    posteriors = rng.dirichlet([0.8, 0.4, 0.4], 4000)
    weights = {"a": 1, "b": 6, "c": 3}
    mixture = Mixture.fit(
        make_memberships_df(spark, tokens, posteriors),
        "abc",
        weights,
        MixSettings(total_tokens=800_000),
    )
    rates, copies = np.array(
        collect_sorted_tuples(mixture.rates.select("doc", "rate", "copies"))
    )[:, 1:].T
    targets = [80_000, 480_000, 240_000]
    assert (rates * tokens) @ posteriors == pytest.approx(targets, abs=4000)
    assert list(mixture.expected_tokens().values()) == pytest.approx(
        (rates * tokens) @ posteriors
    )
    assert (copies * tokens) @ posteriors == pytest.approx(targets, rel=0.08)
    assert rates.min() == 0 and np.all(np.abs(copies - rates) < 1)


def test_hard_memberships_give_target_ratios_capped_at_max_rate(spark):
    memberships_df = make_memberships_df(
        spark, [600, 300, 90, 10, 0], np.eye(4)[[0, 1, 2, 3, 1]]
    )
    with pytest.warns(RuntimeWarning, match="miss their targets.*'d': -210"):
        mixture = Mixture.fit(
            memberships_df,
            "abcd",
            {"a": 0.3, "b": 0.45, "d": 0.25},
            MixSettings(max_rate=4),
        )
    assert [
        rate for _, rate in collect_sorted_tuples(mixture.rates.select("doc", "rate"))
    ] == pytest.approx([0.5, 1.5, 0, 4, 0])


def test_upsamples_small_domain_to_target_and_reports_missing_domain(spark):
    with pytest.warns(RuntimeWarning, match="{'absent': -200}"):
        mixture = Mixture.fit(
            make_memberships_df(spark, [990, 10], np.eye(2)),
            "ab",
            {"a": 0.3, "b": 0.5, "absent": 0.2},
        )
    assert [
        rate for _, rate in collect_sorted_tuples(mixture.rates.select("doc", "rate"))
    ] == pytest.approx([300 / 990, 50])
    assert mixture.gaps() == pytest.approx({"a": 0, "b": 0, "absent": -200}, abs=1e-6)


def test_soft_rates_match_reference_solver_and_are_optimal_for_infeasible_targets(
    spark,
):
    rng = np.random.default_rng(10)
    tokens = rng.integers(10, 500, 200)
    posteriors = rng.dirichlet([2, 1, 1], 200)
    domain_tokens = tokens[:, None] * posteriors
    targets = np.array([0, 0.7, 0.3]) * tokens.sum()

    def gradient(rates):
        return posteriors @ (
            (rates @ domain_tokens - targets) / domain_tokens.sum(axis=0)
        )

    settings = MixSettings()
    rates = lookahead = np.ones(200)
    for step in range(1000):
        next_rates = np.maximum(lookahead - gradient(lookahead), 0)
        if np.abs(next_rates - lookahead) @ tokens <= settings.tolerance * tokens.sum():
            break
        rates, lookahead = next_rates, next_rates + step / (step + 3) * (
            next_rates - rates
        )

    with pytest.warns(RuntimeWarning, match="miss their targets"):
        mixture = Mixture.fit(
            make_memberships_df(spark, tokens, posteriors),
            "abc",
            {"b": 0.7, "c": 0.3},
            settings,
        )
    actual = np.array(
        [rate for _, rate in collect_sorted_tuples(mixture.rates.select("doc", "rate"))]
    )
    assert actual == pytest.approx(next_rates, abs=1e-6)
    assert (
        gradient(actual).min() > -0.02
        and np.abs(gradient(actual)[actual > 0]).max() < 0.02
    )


def test_warns_on_non_convergence_and_rejects_invalid_weights(spark):
    memberships_df = make_memberships_df(spark, [10, 10], [[0.6, 0.4], [0.4, 0.6]])
    with pytest.warns(
        RuntimeWarning, match="not settled|miss their targets"
    ) as recorded_warnings:
        Mixture.fit(
            memberships_df, "ab", {"a": 0.55, "b": 0.45}, MixSettings(max_steps=1)
        )
    assert any("not settled" in str(warning.message) for warning in recorded_warnings)
    with pytest.raises(ValueError, match="Weights"):
        Mixture.fit(memberships_df, "ab", {"a": -1, "b": 2})


def test_posteriors_follow_bayes_rule_for_single_discriminative_token(spark):
    # The token appears in 45 of 50 documents in domain "a" and 10 of 100 in domain "b".
    ids_with_token = [*range(45), *range(50, 60)]
    rows = [
        (n, f"{make_random_text(n, 5)} {'Telling' * (n in ids_with_token)}")
        for n in range(150)
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, "a" if n < 50 else "b") for n in range(150)] + [(None, "c"), (1, None)],
    )
    classifier = DomainClassifier.fit(documents(spark, rows), labels)
    actual = classifier.posteriors(
        documents(spark, [(1, "telling, telling"), (2, "other"), (2, "other")])
    )

    likelihoods = (np.array([45, 10]) + 55 / 150) / [51, 101]
    present = likelihoods * [50, 100]
    absent = (1 - likelihoods) * [50, 100]
    assert classifier.domains == ("a", "b")
    assert collect_sorted_tuples(
        actual.select("doc.doc_id", "n_rows", "n_tokens", "posteriors")
    ) == [
        (1, 1, 3, pytest.approx(present / present.sum())),
        (2, 2, 1, pytest.approx(absent / absent.sum())),
    ]


def test_text_without_common_majority_language_words_is_not_classified_as_junk(spark):
    # Three fifths of the good documents share 30 common words. A third of the junk documents repeat a single word.
    def make_text(n):
        base_text = (
            f"{make_random_text(n, 10)} {make_random_text('common', 30) * (n % 5 < 3)}"
        )
        return (
            base_text
            if n < 1500
            else f"{make_random_text(n, 1)} " * 40 if n % 3 == 0 else f"{base_text} $$$"
        )

    docs = documents(spark, [(n, make_text(n)) for n in range(2100)])
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, "good" if n < 1500 else "junk") for n in range(2100) if n % 7],
    )
    actual = DomainClassifier.fit(docs, labels).posteriors(docs).collect()
    assert all((row.posteriors[0] > 0.5) == (row.doc.doc_id < 1500) for row in actual)


def test_samples_unlabelled_and_edge_case_rows_by_predicted_domain(spark):
    rows = [
        (
            n,
            f"{make_random_text(n, 8)} {'$$$ buy now' if n % 2 else 'dear fellow reader'}",
        )
        for n in range(300)
    ]
    long_text = f"{make_random_text('long', 100_000)} dear fellow reader"
    edge_case_rows = [
        (400, None),
        (401, ""),
        (402, long_text),
        (None, rows[0][1]),
        rows[2],
        (4, "$$$ buy now"),
    ]
    docs = documents(spark, rows + edge_case_rows)
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, "spam" if n % 2 else "letters") for n in range(100, 300)],
    )
    classifier = DomainClassifier.fit(docs, labels, max_examples=100)
    mixture = Mixture.fit(
        classifier.posteriors(docs), classifier.domains, {"letters": 1}
    )
    sampled = mixture.sample(docs.withColumn("copy", F.lit("old"))).collect()
    assert sorted(row.doc_id or 0 for row in sampled if row.copy == 1) == sorted(
        [*range(0, 300, 2), 0, 2, 402]
    )
    assert_clashing_columns_preserved(sampled)


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_rates_default_to_one_without_labels(spark, rows):
    docs = documents(spark, rows)
    classifier = DomainClassifier.fit(docs, make_df(spark, LABELS_SCHEMA, []))
    with (
        pytest.warns(RuntimeWarning, match="miss their targets")
        if rows
        else nullcontext()
    ):
        mixture = Mixture.fit(classifier.posteriors(docs), classifier.domains, {"a": 1})
    assert collect_sorted_tuples(mixture.rates.select("rate", "copies")) == [
        (1.0, 1)
    ] * len(rows)
