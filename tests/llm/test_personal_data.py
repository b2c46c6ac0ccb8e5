"""Test PII format validation and pattern bootstrapping against reference code. All identifiers are synthetic."""

import random
import re
from collections import defaultdict
from contextlib import nullcontext

import pytest

from ratecast.llm.personal_data import BootstrapSettings, find_personal_data
from tests.llm.support import documents, make_random_words, make_random_text


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def plain_spans(text):
    """Return ``(kind, start, end)`` for each valid regex match, sorted by start with ties in format order."""
    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def get_span_tuples(row, is_learned):
    return [
        (span.kind, span.start, span.end)
        for span in row.spans
        if span.is_learned == is_learned
    ]


def test_formats_match_reference_regexes(spark):
    rng = random.Random(6)
    fragments = [
        *(
            "a@b.c",
            "_x@example.org",
            "@",
            ".",
            "-",
            " ",
            " ",
            "+",
            "é😀",
            "\n",
            "7",
            "256",
            "0000000000001",
        ),
        *(
            "192.0.2.1",
            "4111 1111 1111 1111",
            "4111111111111112",
            "+1 (202) 555-0100",
            "+378282246310005",
        ),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(400)]
    result = find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    assert {row.doc_id: get_span_tuples(row, False) for row in result} == dict(
        enumerate(map(plain_spans, texts))
    )
    assert {span.kind for row in result for span in row.spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


@pytest.mark.parametrize("iterations", [1, None])
def test_bootstrap_learns_new_patterns_from_discovered_identifiers(spark, iterations):
    local_numbers = [f"(202) 555-01{n:02}" for n in range(20, 40)]
    texts = [
        *(f"Please ring +1 303 555 01{n:02} today" for n in range(60)),
        *(f"Please ring {number} today" for number in local_numbers),
        *(f"Our hotline: {number}." for number in local_numbers),
        "Our hotline: 555.0199",
        f"It says {local_numbers[0]} here",
        "Please ring room12345 today",
        *["The serial +1 404 555 0100 again"] * 50,
        "The serial 99887766 again",
        *(
            f"See the {value} there"
            for n in range(9)
            for value in (f"192.0.2.{n}", f"u{n}@example.org")
        ),
        "See the 12345678 there",
    ]
    with (
        pytest.warns(RuntimeWarning, match="still turned up")
        if iterations
        else nullcontext()
    ):
        result = find_personal_data(
            documents(spark, list(enumerate(texts))), BootstrapSettings(iterations)
        ).collect()
    learned = [
        (kind, texts[row.doc_id][start:end])
        for row in result
        for kind, start, end in get_span_tuples(row, True)
    ]
    expected = [
        *local_numbers,
        *local_numbers,
        local_numbers[0],
        *["555.0199"] * (iterations is None),
    ]
    assert sorted(learned) == sorted(("phone", number) for number in expected)
    assert all(
        get_span_tuples(row, False) == plain_spans(texts[row.doc_id]) for row in result
    )


def test_punctuation_patterns_learned_from_high_entropy_keys_detect_low_entropy_keys(
    spark,
):
    # These keys are synthetic test data.
    rng = random.Random(7)
    high_entropy_keys = [
        "".join(rng.sample("0123456789abcdef" * 3, 48)) for _ in range(12)
    ]
    low_entropy_keys = ["c0ffee00c0ffee00", "hunter2hunter2"]
    texts = [
        *(
            f'{make_random_text(key, 2)} Passkey = "{key}" {make_random_text(key, 1)}'
            for key in high_entropy_keys + low_entropy_keys
        ),
        *(f"The passkey version{year} is new" for year in range(2000, 2030)),
        'So title = "chapter12" here',
        f"A long name, {'abcdefghijklmnopqrstuvwxyz' * 2}2024, and {'a1' * 30}",
        "".join(rng.sample("0123456789abcdef" * 3, 48)),
    ]
    result = find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    for is_learned, keys in (
        (False, [*high_entropy_keys, texts[-1]]),
        (True, low_entropy_keys),
    ):
        spans = [
            (kind, texts[row.doc_id][start:end])
            for row in result
            for kind, start, end in get_span_tuples(row, is_learned)
        ]
        assert sorted(spans) == sorted(("secret", key) for key in keys)


def reference_bootstrap(mentions, settings):
    """Return each discovered value's kind and confidence, and the number of iterations until convergence.

    Each mention is a ``(word, word, value, word)`` tuple.
    """
    values_by_pattern = defaultdict(set)
    for second_prev_word, prev_word, value, next_word in mentions:
        for pattern in (
            (None, prev_word, None),
            (second_prev_word, prev_word, None),
            (None, prev_word, next_word),
        ):
            values_by_pattern[pattern].add(value)
    seeds = {
        value: (plain_spans(value)[0][0], 1.0)
        for _, _, value, _ in mentions
        if plain_spans(value)
    }
    known, n_iterations = dict(seeds), 0
    while True:
        candidates = defaultdict(list)
        for values in values_by_pattern.values():
            weight = 1 + sum(
                1 if value in known else settings.unknown_weight for value in values
            )
            for kind in ("phone", "ip"):
                confidences = [
                    known[value][1]
                    for value in values & known.keys()
                    if known[value][0] == kind
                ]
                if (
                    len(confidences) >= settings.min_support
                    and sum(confidences) / weight >= settings.min_confidence
                ):
                    for value in values - known.keys():
                        candidates[value].append((sum(confidences) / weight, kind))
        if not candidates:
            return {
                value: known[value] for value in known.keys() - seeds.keys()
            }, n_iterations
        known, n_iterations = (
            known | {value: max(scores)[::-1] for value, scores in candidates.items()},
            n_iterations + 1,
        )


def test_scores_match_reference_fixed_point_iteration(spark):
    rng = random.Random(8)
    words = make_random_words("contexts", 30)
    # Each group of numbers shares a context word with the next. Numbers and words exceed any likely window size.
    groups = [[f"+1 303 555 0{n:03}" for n in range(100)]]
    groups += [[f"{group}{n:060}" for n in range(100 >> group)] for group in range(5)]
    groups += [[f"192.0.2.{n}" for n in range(30)], [f"7-{n:05}" for n in range(5)]]
    mentions = [
        (rng.choice(words), words[step] * 12, value, rng.choice(words))
        for step in (0, 1, 2, 3, 4, 6)
        for value in groups[step] + groups[step + 1]
    ]
    settings = BootstrapSettings(min_confidence=0.4)
    texts = [" ".join(mention) for mention in mentions]
    expected, n_iterations = reference_bootstrap(mentions, settings)
    result = find_personal_data(
        documents(spark, list(enumerate(texts))), settings
    ).collect()
    learned = {
        texts[row.doc_id][s.start : s.end]: s
        for row in result
        for s in row.spans
        if s.is_learned
    }
    assert n_iterations > 3 and {kind for kind, _ in expected.values()} == {
        "phone",
        "ip",
    }
    assert {
        value: (span.kind, pytest.approx(span.confidence))
        for value, span in learned.items()
    } == expected


def test_handles_edge_case_rows(spark):
    long_text = f"{'a' * 300_000} {'1' * 300_000} {'1 ' * 100_000}x a@{'b.' * 100_000}c"
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (3, "no"),
        (4, long_text),
    ]
    result = find_personal_data(
        documents(spark, [*rows, (5, "é 192.0.2.1, " * 20_000)])
    ).collect()
    spans = sorted((row.doc_id or 0, get_span_tuples(row, False)) for row in result)
    email_spans = [("email", 0, 5)]
    assert spans[:6] == [
        (0, email_spans),
        (1, []),
        (2, []),
        (3, []),
        (3, email_spans),
        (3, email_spans),
    ]
    assert spans[6] == (4, [("email", long_text.index("a@"), len(long_text))])
    assert spans[7] == (5, [("ip", 13 * n + 2, 13 * n + 11) for n in range(20_000)])
    assert find_personal_data(documents(spark, [])).collect() == []
