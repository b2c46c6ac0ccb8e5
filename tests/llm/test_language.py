"""Test hyperdimensional language profiles against a NumPy reference. The languages are synthetic."""

import random
import re

import numpy as np
import pytest

from corpus_pipeline import keep_known_languages
from ratecast.llm import language
from ratecast.llm.language import LanguageModel, ProfileSpace
from tests.llm.support import assert_clashing_columns_preserved, documents

SPACE = ProfileSpace()
SYLLABLES = {
    "soft": ["la", "mi", "no", "lé", "ra"],
    "hard": ["krt", "zag", "tok", "pf", "ra"],
}


def make_language_text(lang, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def reference_profile(text, letter_vectors):
    def encode(letter, rotations):
        signs = 1 - 2 * np.unpackbits(
            letter_vectors[ord(letter)].view(np.uint8)
        ).astype(int)
        return np.roll(signs, 64 * rotations)

    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return sum(
        encode(a, 2) * encode(b, 1) * encode(c, 0)
        for a, b, c in zip(letters, letters[1:], letters[2:])
    )


TRAINING_ROWS = [
    (n, make_language_text(lang, n), lang) for lang in SYLLABLES for n in range(4)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (20, None, "soft"),
        (21, "123 !", "digits"),
        (22, "unlabelled", None),
    ]
    return LanguageModel.fit(documents(spark, TRAINING_ROWS + invalid_rows))


@pytest.mark.parametrize(
    "text",
    ["a" * 514, "Ab “ΓΔ” жук…", "漢字、かな ☃ ab", make_language_text("soft", 1, 3000)],
    ids=len,
)
def test_profile_equals_sum_of_trigram_vectors_in_any_script(text):
    letter_vectors = SPACE.letter_vectors()
    assert (
        SPACE.bundle(SPACE.ngrams(text.encode()), letter_vectors)
        == reference_profile(text, letter_vectors)
    ).all()


@pytest.mark.parametrize("n", [1, 2, 3, 4])
@pytest.mark.parametrize(
    ("text", "letters"),
    [("A", " a "), ("1 Ab, ж!", " ab ж "), ("漢字☃☃ab", " 漢字 ab ")],
)
def test_ngrams_of_any_size_span_slice_boundaries(monkeypatch, n, text, letters):
    monkeypatch.setattr(language, "SLICE_BYTES", 2)
    ngrams = np.concatenate(list(ProfileSpace(n=n).ngrams(text.encode())))
    decoded = [ngram.tobytes().decode("utf-16-le").rstrip("\0") for ngram in ngrams]
    padded = letters.ljust(n)
    assert decoded == [
        padded[start : start + n] for start in range(len(padded) - n + 1)
    ]


def test_score_is_cosine_similarity_of_trigram_profiles(spark, model):
    letter_vectors = SPACE.letter_vectors()
    text = "Lami-NO, 12 lé!\nra"
    prototype = sum(
        reference_profile(example, letter_vectors)
        for _, example, lang in TRAINING_ROWS
        if lang == "soft"
    )
    profile = reference_profile(text, letter_vectors)
    (row,) = model.predict(documents(spark, [(1, text, "hard")])).collect()
    assert model.languages == ("hard", "soft") and row.lang_pred == "soft"
    assert row.score == pytest.approx(
        profile @ prototype / np.linalg.norm(profile) / np.linalg.norm(prototype)
    )


def test_handles_edge_case_rows(spark, model):
    mostly_hard = (
        make_language_text("soft", 1, 20_000)
        + " "
        + make_language_text("hard", 2, 300_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 😀"),
        (4, mostly_hard),
        (None, "lami"),
        (5, "krt"),
        (5, "krt"),
        (6, "Я"),
    ]
    actual = model.predict(
        documents(spark, rows).selectExpr("*", "'old' AS score")
    ).collect()
    predicted = {row.doc_id: row.lang_pred for row in actual}
    assert predicted.pop(6) in SYLLABLES
    assert predicted == {
        1: "und",
        2: "und",
        3: "und",
        4: "hard",
        None: "soft",
        5: "hard",
    }
    assert len(actual) == 8 and all(
        0 <= row.score <= (row.lang_pred != "und") for row in actual
    )
    assert_clashing_columns_preserved(actual)


def test_filters_out_unknown_languages(spark, model):
    rows = [
        (1, make_language_text("soft", 9, 2)),
        (2, make_language_text("hard", 9)),
        (3, "совсем другой язык " * 9),
        (4, None),
        (5, "42"),
    ]
    assert sorted(
        row.doc_id for row in model.keep_recognised(documents(spark, rows)).collect()
    ) == [1, 2]


def test_filters_out_unknown_language_in_same_script_and_keeps_short_texts(spark):
    rng = random.Random(7)
    syllables = ["la", "no", "tok", "shu", "vei", "dor", "bu"]
    labelled = [
        (0, make_language_text(lang, n, 5 + 3 * n), lang)
        for lang in SYLLABLES
        for n in range(40)
    ]
    known = [
        (1, make_language_text(lang, 100 + n, size))
        for lang in SYLLABLES
        for n in range(5)
        for size in (2, 5, 3000)
    ]
    unknown = [
        (2, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n)))
        for n in (30, 100, 3000)
    ]
    actual = keep_known_languages(
        spark, documents(spark, labelled + known + unknown), ""
    ).collect()
    assert sorted(row.doc_id for row in actual) == [0] * len(labelled) + [1] * len(
        known
    )


def test_handles_empty_training_set(spark):
    model = LanguageModel.fit(documents(spark, []))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert {(row.lang_pred, row.score) for row in model.predict(docs).collect()} == {
        ("und", 0.0)
    }
    assert [row.doc_id for row in model.keep_recognised(docs).collect()] == [1]
    assert model.predict(documents(spark, [])).collect() == []
