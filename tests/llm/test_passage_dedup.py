"""Passage deduplication removes only repeated passages and reports their offsets in the original text."""

import random
import re
from itertools import pairwise

import pytest

from ratecast.llm.passage_dedup import PassageSettings, remove_repeated_passages
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    make_random_text,
)

LINE = make_random_text("line", 40)
STOCK_PHRASE = make_random_text("stock", 12)
LONG = make_random_text("long", 200_000)
SHORT_LINES = "\n".join(make_random_text(f"short {n}", 6) for n in range(7))
EMBEDDED_PASSAGES = [make_random_text(f"passage {n}", 50 + n) for n in range(30)]

ROWS = [
    (0, f"{LINE}\n{STOCK_PHRASE}\n{make_random_text(0, 5)}"),
    (
        1,
        f"é😀 {make_random_text(1, 5)}\n{LINE.upper().replace(' ', ',  ')}!\n{make_random_text(2, 5)}\n{STOCK_PHRASE}",
    ),
    (2, SHORT_LINES),
    (3, f"  {SHORT_LINES}."),
    (4, f"{make_random_text(4, 36)}\nbetween\n{make_random_text(4, 36)}"),
    (5, None),
    (6, ""),
    (7, make_random_text(7, 60)),
    (7, make_random_text(7, 60)),
    (8, f"{make_random_text(8, 40)}\none"),
    (8, f"{make_random_text(8, 40)}\ntwo"),
    (None, LINE),
    (9, LONG),
    (10, LONG),
    *(
        (
            100 + n,
            f"{make_random_text(f'a{n}', 20)} {passage} {make_random_text(f'b{n}', 20)}",
        )
        for n, passage in enumerate(EMBEDDED_PASSAGES)
    ),
    *(
        (
            200 + n,
            f"{make_random_text(f'c{n}', n)} {passage} {make_random_text(f'd{n}', 30)}",
        )
        for n, passage in enumerate(EMBEDDED_PASSAGES)
    ),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_repeated_passages(documents(spark, ROWS)).collect()


def get_doc_texts(rows, doc_id):
    return sorted(row.text for row in rows if row.doc_id == doc_id)


def test_removes_duplicate_lines_regardless_of_case_punctuation_and_length(cleaned):
    assert get_doc_texts(cleaned, 0) == [ROWS[0][1]]
    (row,) = [row for row in cleaned if row.doc_id == 1]
    assert row.text == f"é😀 {make_random_text(1, 5)}\n{make_random_text(2, 5)}\n"
    assert ([span.n_words for span in row.removed_spans], row.passage_chars) == (
        [40, 12],
        0,
    )


def test_min_words_preserves_short_stock_phrase(spark):
    result = remove_repeated_passages(
        documents(spark, ROWS[:4]), PassageSettings(min_words=35)
    ).collect()
    assert get_doc_texts(result, 1) == [
        f"é😀 {make_random_text(1, 5)}\n{make_random_text(2, 5)}\n{STOCK_PHRASE}"
    ]
    assert get_doc_texts(result, 3) == [""]


def reference_duplicate_spans(texts, window_size):
    """Yield, for each text in order, the spans covered by previously seen lines and word windows."""
    seen = set()
    for text in texts:
        matches = list(re.finditer(r"[^\x00-/:-@\[-`{-\x7f]+", text))
        words = [match[0].casefold() for match in matches]
        line_breaks = [
            i
            for i in range(1, len(words))
            if "\n" in text[matches[i - 1].end() : matches[i].start()]
        ]
        lines = [("line", *span) for span in pairwise([0, *line_breaks, len(words)])]
        is_duplicate = [False] * len(words)
        for kind, start, end in lines + [
            ("window", i, i + window_size) for i in range(len(words) - window_size + 1)
        ]:
            if (kind, *words[start:end]) in seen:
                is_duplicate[start:end] = [True] * (end - start)
            seen.add((kind, *words[start:end]))
        offsets = [0, *(match.start() for match in matches[1:]), len(text)]
        runs = (match.span() for match in re.finditer(b"\x01+", bytes(is_duplicate)))
        yield [(offsets[start], offsets[end], end - start) for start, end in runs]


@pytest.mark.parametrize("settings", [PassageSettings(), PassageSettings(sure_words=5)])
def test_spans_match_brute_force_reference(spark, settings):
    rng = random.Random(8)
    pool = ["é", "😀", *make_random_text("pool", 300).split(), *["la", "LA", "di"] * 40]
    corpus = []
    for doc_id in range(120):
        starts = rng.choices(range(len(pool)), k=rng.randint(0, 4))
        words = [
            word
            for start in starts
            for word in [
                *pool[start : start + rng.randint(1, 90)],
                f"x{doc_id}y{start}",
            ]
        ]
        corpus.append(
            "".join(
                rng.choices([" ", ", ", "\n", ".\n\n"], [30, 3, 2, 1])[0] + word
                for word in words
            )
        )
    result = (
        remove_repeated_passages(documents(spark, list(enumerate(corpus))), settings)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.removed_spans)) for row in result] == list(
        reference_duplicate_spans(corpus, settings.sure_words)
    )
    for row in result:
        passages = [
            span for span in row.removed_spans if span.n_words >= settings.sure_words
        ]
        assert row.passage_chars == sum(span.end - span.start for span in passages)


def test_removes_consecutive_short_lines_and_duplicates_within_a_document(cleaned):
    assert (get_doc_texts(cleaned, 2), get_doc_texts(cleaned, 3)) == (
        [SHORT_LINES],
        [""],
    )
    assert get_doc_texts(cleaned, 4) == [f"{make_random_text(4, 36)}\nbetween\n"]


def test_detects_inline_passages_of_at_least_fifty_words(cleaned):
    spans = {row.doc_id: row.removed_spans for row in cleaned}
    originals = dict(ROWS)
    for n, passage in enumerate(EMBEDDED_PASSAGES):
        assert spans[100 + n] == []
        (span,) = spans[200 + n]
        removed = originals[200 + n][span.start : span.end].strip()
        assert removed in passage and len(removed.split()) >= max(
            35, len(passage.split()) - 30
        )


def test_removes_entire_inline_passage(cleaned):
    for n in range(len(EMBEDDED_PASSAGES)):
        assert (
            get_doc_texts(cleaned, 200 + n)[0].split()
            == f"{make_random_text(f'c{n}', n)} {make_random_text(f'd{n}', 30)}".split()
        )


def test_removes_entire_passage_when_earliest_match_is_partial(spark):
    rows = []
    for n, passage in enumerate(EMBEDDED_PASSAGES):
        rows += [
            (n, " ".join(passage.split()[2:-2]) + f" {make_random_text(f'e{n}', 20)}")
        ]
        rows += [(100 + n, f"one {passage} two"), (200 + n, f"thrée {passage} four")]
    result = (
        remove_repeated_passages(documents(spark, rows))
        .filter("doc_id >= 200")
        .collect()
    )
    assert [row.text for row in result] == ["thrée four"] * len(EMBEDDED_PASSAGES)


def test_offsets_refer_to_the_original_text(cleaned):
    originals = dict(ROWS)
    for row in cleaned:
        if row.doc_id not in (5, 8):
            text = originals[row.doc_id]
            for span in reversed(row.removed_spans):
                text = text[: span.start] + text[span.end :]
            assert (row.text, row.n_chars) == (text, len(text))
            assert row.removed_chars == len(originals[row.doc_id]) - len(text)


def test_handles_edge_case_rows(cleaned):
    assert (
        get_doc_texts(cleaned, 5),
        get_doc_texts(cleaned, 6),
        get_doc_texts(cleaned, None),
    ) == ([None], [""], [""])
    assert get_doc_texts(cleaned, 7) == [make_random_text(7, 60)]
    assert sorted(len(text.split()) for text in get_doc_texts(cleaned, 8)) == [1, 41]
    assert (get_doc_texts(cleaned, 9), get_doc_texts(cleaned, 10)) == ([LONG], [""])
    assert_clashing_columns_preserved(cleaned)


@pytest.mark.parametrize(
    ("unit", "separator"), [("line", r"\n"), ("paragraph", r"\n\n")]
)
def test_line_and_paragraph_dedup_match_sequential_scan(spark, unit, separator):
    rng = random.Random(4)
    fragments = ["a b", "A, b", "c", "ü d", "Ü d", "e", "\n", "\n", "\n\n"]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=12)).replace("\n ", "\n"))
        for doc_id in range(60)
    ]
    seen, expected = set(), {}
    for doc_id, text in rows:
        expected[doc_id] = []
        for words in (
            re.findall(r"\w+", part.lower()) for part in re.split(separator, text)
        ):
            if tuple(words) not in seen:
                expected[doc_id] += words
            seen.add(tuple(words))
    result_df = remove_repeated_passages(
        documents(spark, rows), PassageSettings(unit, min_words=1, sure_words=None)
    )
    assert {
        row.doc_id: re.findall(r"\w+", row.text.lower()) for row in result_df.collect()
    } == expected


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
