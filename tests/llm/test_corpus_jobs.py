"""Tests for the corpus jobs and pipeline on the sample corpus, against plain Python reference implementations."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pledgebook.llm import jobs
from pledgebook.llm.bpe import decode_ids
from pledgebook.llm.corpus import read_vocabulary
from pledgebook.llm.pii_patterns import pattern_spans
from tests.llm.corpus_rows import (
    CONFLICTING_COLUMN_NAMES,
    count_rows,
    edge_case_documents,
)
from tests.llm.test_near_duplicates import brute_force_duplicates
from tests.llm.test_personal_data import reference_pii_spans
from tests.llm.test_repeated_passages import reference_repeated_passages


def read_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def documents(sample_dir):
    return list(
        read_table(sample_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )


def test_repeated_passage_removal(spark, sample_dir, documents):
    assert count_rows(jobs.repeated_passage_removal(spark, sample_dir)) == Counter(
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in reference_repeated_passages(
            documents, 400
        )
    )


def test_near_duplicate_groups(spark, sample_dir, documents):
    assert count_rows(
        jobs.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_duplicates(documents)


def test_personal_data_spans(spark, sample_dir, documents):
    results_by_id = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in documents:
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_pii_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert results_by_id[doc_id][1:6] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(results_by_id[doc_id].spans.split(","))


def test_page_texts(spark, sample_dir):
    expected = Counter()
    for page_id, url, markup in read_table(sample_dir, "pages").itertuples(index=False):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert count_rows(jobs.page_texts(spark, sample_dir)) == expected


def test_bpe_round_trip(spark, sample_dir, documents):
    digests = count_rows(
        jobs.bpe_round_trip(spark, sample_dir).select("doc_id", "decoded_sha256")
    )
    assert digests == Counter(
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in documents
    )


def test_benchmark_contamination(spark, sample_dir, documents):
    benchmark_texts = read_table(sample_dir, "benchmark").text
    expected_ids = {
        doc_id
        for doc_id, text in documents
        if any(item in text for item in benchmark_texts)
    }
    results = jobs.benchmark_contamination(spark, sample_dir).collect()
    assert {row.doc_id for row in results if row.contaminated} == expected_ids


@pytest.mark.parametrize(
    ("job", "label", "folds", "held_out_fold"),
    [(jobs.quality_scores, "quality", 3, 1), (jobs.toxicity_scores, "toxic", 5, 0)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, label, folds, held_out_fold
):
    labels = read_table(sample_dir, "labels")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == held_out_fold
    )
    scores = job(spark, sample_dir).toPandas()
    held_out_scores = labels[is_held_out].merge(scores)
    assert (
        held_out_scores.held_out.all()
        and (held_out_scores.predicted == held_out_scores[label]).mean() > 0.95
    )

    labels.assign(**{label: labels[label] ^ is_held_out}).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    assert job(spark, str(tmp_path)).toPandas().equals(scores)


def test_pipeline_applies_every_stage_and_handles_edge_cases(
    spark, sample_dir, tmp_path
):
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    edge_cases = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in edge_case_documents()],
        sample.schema,
    )
    corpus = pa.concat_tables([sample, edge_cases])
    for name in CONFLICTING_COLUMN_NAMES:
        corpus = corpus.append_column(name, pa.repeat("extra", len(corpus)))
    pq.write_table(corpus, tmp_path / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(Path(sample_dir, name))

    tokens = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).toArrow()
    stages = [
        pd.read_parquet(next(tmp_path.glob(f"corpus-*/{name}")))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic, deduplicated, decontaminated, masked = (
        stage.fillna({"text": "", "doc_id": -1}) for stage in stages
    )
    assert all(list(stage.columns) == corpus.column_names for stage in stages)

    labels = read_table(sample_dir, "labels")
    retention_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] > 0.98 and retention_rate[1] < 0.25
    groups = brute_force_duplicates(list(zip(non_toxic.doc_id, non_toxic.text)))
    assert (
        set(deduplicated.doc_id)
        == {doc_id for doc_id, _, _, is_kept in groups if is_kept}
        != set(non_toxic.doc_id)
    )
    assert not deduplicated.duplicated(["doc_id", "text"]).any()
    benchmark_texts = list(read_table(sample_dir, "benchmark").text)
    assert sorted(decontaminated.text) == sorted(
        text
        for text in deduplicated.text
        if not any(item in text for item in benchmark_texts)
    )
    has_pii = decontaminated.text.map(pattern_spans).map(bool)
    assert (
        set(decontaminated.text) - set(masked.text)
        == set(decontaminated.text[has_pii])
        != set()
    )
    assert sorted(
        decode_ids(tokens["ids"].combine_chunks(), read_vocabulary())
    ) == sorted(masked.text)
    assert all(tokens["round_trip"].to_pylist())


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
