"""Jobs that run each operator on a full table of a corpus directory, with production settings.

When an operator returns text or token ids, its job reports their sizes and digests so that runs can be compared. Spans
are serialized as a comma-separated list, with colons between the fields of each span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.llm import (
    bpe,
    decontamination,
    language_model,
    main_text,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    toxicity,
    vector_search,
)
from pledgebook.llm.corpus import (
    QUALITY_SPLIT,
    TOXICITY_SPLIT,
    HoldoutSplit,
    read_table,
    read_vocabulary,
)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and report each document's bytes removed and a digest of the remainder."""
    return repeated_passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(remaining) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model trained on all the other documents."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern match counts and digest, plus all detected PII `spans`."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents"), personal_data.fit_tagger()
    )
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in personal_data.PATTERN_KINDS
        ),
        f"sha2({_serialize_spans('pattern_spans', 'kind', 'start', 'end')}, 256) AS base_sha256",
        f"{_serialize_spans('spans', 'kind', 'start', 'end')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and report its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.fit_block_classifier(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return vector_search.find_top_matches(
        embeddings.filter("vec_id % 100 = 0"), embeddings
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, from a model trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(
        documents, QUALITY_SPLIT.training_labels(spark, data_dir)
    )
    return _with_predictions(quality.score_quality(documents, model), QUALITY_SPLIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and spans, from a model trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        documents, TOXICITY_SPLIT.training_labels(spark, data_dir)
    )
    spans_expr = f"{_serialize_spans('spans', 'start', 'end')} AS spans"
    return _with_predictions(
        toxicity.score_toxicity(documents, model), TOXICITY_SPLIT, spans_expr
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of the token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = read_vocabulary(tokenizer_file)
    return bpe.encode_documents(
        documents, vocabulary, packed=True, with_decoded=True
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, reporting the best-matching item, its coverage and its spans."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    results = decontamination.find_contamination(documents, benchmark)
    return results.withColumn(
        "spans", F.expr(_serialize_spans("spans", "start", "end"))
    )


def _serialize_spans(spans_col: str, *fields: str) -> str:
    field_exprs = ", ".join(f"string(span.{field})" for field in fields)
    return f"array_join(transform({spans_col}, span -> concat_ws(':', {field_exprs})), ',')"


def _with_predictions(
    scored: DataFrame, split: HoldoutSplit, *extra_exprs: str
) -> DataFrame:
    return scored.withColumn("held_out", split.is_held_out()).selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted", *extra_exprs
    )
