"""Each pipeline stage affects only the test rows that target it and leaves the rest unchanged."""

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from ratecast.workspace import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    make_random_words,
    make_random_text,
)
from tests.support import make_df

ITEM = make_random_text("item", 20)
FOOTER = make_random_text("footer", 15)
ESSAY = make_random_words("essay", 200)

CLEAN_ROWS = [
    (n, f"{make_random_text(n, 40)} dear fellow reader", "made-up") for n in range(60)
]
TOXIC_ROWS = [
    (n, f"{make_random_text(n, 40)} grr hiss boo", "made-up") for n in range(60, 120)
]
EDGE_CASE_ROWS = [
    (200, None),
    (201, ""),
    (202, "12345 ..."),
    (210, f"{make_random_text(210, 30)}\n{FOOTER}"),
    (211, f"{FOOTER}s\n{make_random_text(211, 30)}"),
    (212, CLEAN_ROWS[0][1]),
    CLEAN_ROWS[1],
    (220, " ".join(ESSAY)),
    (
        221,
        "\n".join(" ".join(ESSAY[start : start + 10]) for start in range(0, 190, 10)),
    ),
    (230, f"{make_random_text(230, 30)} {ITEM} {make_random_text(231, 30)}"),
    (None, f"{make_random_text('no id', 40)} dear fellow reader"),
    (2, f"{make_random_text('tied', 50_000)} dear fellow reader"),
]


def write_corpus(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    labels = [(n, 1, int(n >= 60)) for n in range(10, 110)]
    make_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's input and output rows, keyed by stage name."""
    folder = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + TOXIC_ROWS + EDGE_CASE_ROWS,
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_rows = docs_df.collect()
        docs_df = materialize(stage(spark, docs_df, folder))
        rows_by_stage[name] = input_rows, docs_df.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [200, 201, 202]),
        ("line_dedup", [1, 212]),
        ("near_dedup", [221]),
        ("decontamination", [230]),
    ],
)
def test_filter_stage_drops_only_expected_rows(stages, name, dropped):
    input_rows, output_rows = stages[name]
    assert Counter(row.doc_id for row in input_rows) == Counter(
        row.doc_id for row in output_rows
    ) + Counter(dropped)
    assert output_rows[0].__fields__ == input_rows[0].__fields__
    assert [row.doc_id for row in set(output_rows) - set(input_rows)] == (
        [211] if name == "line_dedup" else []
    )


def test_line_dedup_removes_second_footer_occurrence(stages):
    (row,) = [row for row in stages["line_dedup"][1] if row.doc_id == 211]
    assert (row.text, row.n_chars) == (
        make_random_text(211, 30),
        len(make_random_text(211, 30)),
    )


def test_mixing_keeps_clean_documents_and_excludes_toxic_ones(stages):
    _, mixed_rows = stages["mixing"]
    sampled_ids = {row.doc_id for row in mixed_rows}
    assert not sampled_ids & {doc_id for doc_id, *_ in TOXIC_ROWS}
    assert len(sampled_ids & {doc_id for doc_id, *_ in CLEAN_ROWS}) >= 57
    assert_clashing_columns_preserved(mixed_rows)


def test_mixing_output_contains_no_benchmark_ngrams(stages):
    words = ITEM.split()
    ngrams = [" ".join(words[start : start + 10]) for start in range(len(words) - 9)]
    assert not any(ngram in row.text for row in stages["mixing"][1] for ngram in ngrams)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, 4, None]),
        ("line_dedup", [1, 2, 3, 4, 4, None]),
        ("near_dedup", [1, 2, 3, 4, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, 4, None]),
        ("mixing", [3, 3, 4, 4, None]),
    ],
)
@pytest.mark.filterwarnings("ignore:Domains miss their targets")
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    duplicate_row = (3, make_random_text(3, 40), "made-up")
    same_id_rows = [
        (4, make_random_text(4, 40), "made-up"),
        (4, make_random_text(5, 30_000), "made-up"),
    ]
    rows = [
        (1, None),
        (2, ""),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, make_random_text(6, 400)),
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(
        spark, documents(spark, rows), write_corpus(spark, tmp_path, [])
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(kept)
    assert {(row.doc_id, row.text) for row in result} <= {row[:2] for row in rows}
    assert_clashing_columns_preserved(result)


# Only the driver gets the package on its sys.path.
UNINSTALLED_PACKAGE_SCRIPT = """
import sys
from importlib.util import find_spec

project, folder = sys.argv[1:]
sys.path.append(project)
from corpus_pipeline import drop_benchmark_quotes, drop_near_copies, keep_known_languages
from ratecast.session import build_session

spark = build_session({"spark.master": "local[1]", "spark.sql.shuffle.partitions": "1", "spark.checkpoint.dir": folder})
assert not spark.sparkContext.parallelize(["ratecast"], 1).map(lambda name: bool(find_spec(name))).first()
docs = spark.read.parquet(f"{folder}/documents.parquet")
for stage in (keep_known_languages, drop_near_copies, drop_benchmark_quotes):
    print(stage(spark, docs, folder).count())
"""


def test_stages_with_python_tasks_run_without_package_installed_on_workers(
    spark, tmp_path
):
    args = Path(corpus_pipeline.__file__).parent, write_corpus(
        spark, tmp_path, CLEAN_ROWS
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", UNINSTALLED_PACKAGE_SCRIPT, *args]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.stdout.split() == [str(len(CLEAN_ROWS))] * 3, result.stderr[-2000:]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
