"""Test the corpus jobs on a supplied dataset: parity with SQL or Python references, accuracy and physical plans."""

import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from ratecast.llm import jobs, jobs_sql
from ratecast.llm.chat import format_conversations
from ratecast.llm.corpus import load
from tests.llm.support import assert_matches_corpus_sql
from tests.llm.test_personal_data import plain_spans
from tests.support import physical_plan, written_plans


@pytest.fixture(scope="module")
def docs(dataset):
    return (
        pq.read_table(f"{dataset}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


def format_chats(spark, data_dir):
    return format_conversations(load(spark, data_dir, "conversations"))


SQL_BY_JOB = {
    jobs.near_duplicate_components: jobs_sql.NEAR_DUPLICATE_COMPONENTS,
    jobs.contamination_report: jobs_sql.BENCHMARK_OVERLAP,
    jobs.archive_pages: jobs_sql.ARCHIVED_PAGES,
    jobs.collocations: jobs_sql.COLLOCATIONS,
}
JVM_ONLY_JOBS = [
    jobs.deduplicate_lines,
    jobs.personal_data_report,
    jobs.mixing_rates,
    format_chats,
]
ALL_JOBS = [
    *SQL_BY_JOB,
    *JVM_ONLY_JOBS,
    jobs.identify_languages,
    jobs.deduplicate_passages,
    jobs.score_quality,
]


@pytest.fixture(scope="module")
def runs(spark, dataset):
    """Map jobs to futures of their results and plans. Jobs run concurrently as one small job leaves most cores idle."""

    def run_job(job):
        with written_plans() as plans:
            result = job(spark, dataset)
        return SimpleNamespace(
            rows=result, plans="".join([*plans, physical_plan(result)])
        )

    with ThreadPoolExecutor(5) as pool:
        yield {job: pool.submit(run_job, job) for job in ALL_JOBS}


def collect_by_doc_id(future):
    return future.result().rows.toPandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(runs, dataset, job):
    assert_matches_corpus_sql(runs[job].result().rows, SQL_BY_JOB[job], dataset)


@pytest.mark.parametrize("job", ALL_JOBS)
def test_job_avoids_cross_joins_and_uses_python_only_where_expected(runs, job):
    plans = runs[job].result().plans
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plans)
    assert bool(re.search("Python|Arrow|Pandas", plans)) == (job not in JVM_ONLY_JOBS)


def test_line_dedup_removes_duplicates_and_preserves_unrelated_lines(runs, docs):
    def count_lines(texts):
        return Counter(
            tuple(re.findall(r"[^\W_]+", line.lower()))
            for text in texts
            for line in text.split("\n")
        )

    before = count_lines(docs.text)
    after = count_lines(collect_by_doc_id(runs[jobs.deduplicate_lines]).text)
    assert all(n == 1 for words, n in after.items() if words)
    for removed in before.keys() - after.keys() - {()}:
        assert any(
            len(set(removed) & set(other)) >= len(set(removed)) / 2
            for other in before
            if other != removed
        )


def test_passage_dedup_trims_documents_iff_they_repeat_a_line_or_50_gram(runs, docs):
    seen = set()
    duplicate_doc_ids = {1: set(), 50: set()}
    for doc_id, text in docs.text.items():
        lines = [re.findall(r"[^\W_]+", line) for line in text.casefold().split("\n")]
        words = [word for line in lines for word in line]
        passages = [(1, " ".join(line)) for line in lines if line]
        passages += [(50, " ".join(words[i : i + 50])) for i in range(len(words) - 49)]
        for n, passage in passages:
            if (n, hash(passage)) in seen:
                duplicate_doc_ids[n].add(doc_id)
            seen.add((n, hash(passage)))
    trimmed_doc_ids = set(
        collect_by_doc_id(runs[jobs.deduplicate_passages])
        .query("removed_chars > 0")
        .index
    )
    assert (
        duplicate_doc_ids[50]
        and trimmed_doc_ids == duplicate_doc_ids[50] | duplicate_doc_ids[1]
    )


def test_personal_data_report_matches_reference_regexes(runs, docs):
    report = collect_by_doc_id(runs[jobs.personal_data_report])
    expected = [
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text))
        for text in docs.text
    ]
    assert list(report.base_sha256) == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]
    for kind in ("email", "ip", "card", "phone"):
        assert list(report[f"n_{kind}"]) == [spans.count(kind) for spans in expected]
    assert all(
        set(base.split(",")) - {""} <= set(spans.split(","))
        for base, spans in zip(expected, report.spans)
    )


def test_detects_secret_assignments_including_via_learned_patterns(spark, dataset):
    data_dir = Path(dataset).with_name("sf0.1")
    report = (
        jobs.personal_data_report(spark, str(data_dir)).toPandas().set_index("doc_id")
    )
    texts = (
        pq.read_table(data_dir / "documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text
    )
    secrets = [
        (doc_id, match)
        for doc_id, text in texts.items()
        for match in re.finditer('token = "([^"]+)"', text)
    ]
    detected = [
        f"secret:{m.start(1)}:{m.end(1)}" in report.spans[doc_id].split(",")
        for doc_id, m in secrets
    ]
    assert len(detected) > 100 and sum(detected) >= 0.9 * len(detected)
    assert report.n_learned[[doc_id for doc_id, _ in secrets]].sum() > 0
    assert not report.n_spans[texts[~texts.str.contains("[0-9@]")].index].any()


def test_quality_accuracy_on_held_out_documents(runs, docs, dataset):
    actual = collect_by_doc_id(runs[jobs.score_quality])
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.index
    ]
    assert list(actual.predicted) == list(actual.score >= jobs.QUALITY_THRESHOLD)
    labels = (
        pq.read_table(f"{dataset}/labels.parquet")
        .to_pandas()
        .join(actual[actual.held_out], "doc_id", how="inner")
    )
    assert (labels.predicted == labels.quality).mean() >= 0.9


def test_language_accuracy_on_held_out_documents(runs, docs):
    actual = collect_by_doc_id(runs[jobs.identify_languages])
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.index
    ]
    assert (actual.lang_pred == docs.lang)[actual.held_out].mean() >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, docs, tmp_path):
    relabelled = docs.reset_index()
    relabelled.loc[
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.index], "lang"
    ] = "leaked"
    relabelled.to_parquet(tmp_path / "documents.parquet")
    assert (
        jobs.identify_languages(spark, str(tmp_path))
        .where("lang_pred = 'leaked'")
        .isEmpty()
    )


def test_mixture_token_shares_match_domain_weights(runs, docs):
    rates = collect_by_doc_id(runs[jobs.mixing_rates])
    assert list(rates.source) == list(docs.source)
    for domain, weight in jobs.DOMAIN_WEIGHTS.items():
        share = (
            rates.rate * rates.n_tokens * rates[f"p_{domain}"]
        ).sum() / rates.n_tokens.sum()
        assert share == pytest.approx(weight, abs=0.01)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_domain_accuracy_on_held_out_documents(spark, dataset, scale):
    data_dir = str(Path(dataset).with_name(scale))
    labels = load(spark, data_dir, "labels")
    mixture = jobs.fit_quality_mixture(
        load(spark, data_dir, "documents"), labels.where("doc_id % 4 != 0")
    )
    held_out = mixture.rates.select("doc.doc_id", "posteriors").join(
        labels.where("doc_id % 4 = 0"), "doc_id"
    )
    clean_index = mixture.domains.index("clean")
    correct = [
        (row.posteriors[clean_index] > 0.5) == (row.quality > row.toxic)
        for row in held_out.collect()
    ]
    assert sum(correct) / len(correct) >= 0.9
