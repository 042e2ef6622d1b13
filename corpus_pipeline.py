"""Pipeline that converts the documents in a corpus directory into token IDs for training.

The stages filter toxic documents, remove near-duplicates, drop documents that contain a benchmark item, mask personal
data, and tokenize the remainder. Each stage reads the full output of the previous stage.

Null and empty texts pass through every stage and produce no tokens. Duplicate rows count as near-duplicates unless
they contain no words. Null IDs and extra columns are passed through until the final stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.llm import (
    bpe,
    decontamination,
    near_duplicates,
    personal_data,
    toxicity,
)
from pledgebook.llm.corpus import TOXICITY_SPLIT, read_table, read_vocabulary
from pledgebook.session import new_work_folder_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5, using a model trained on the labelled documents in `sf_dir`."""
    model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"),
        TOXICITY_SPLIT.training_labels(spark, sf_dir),
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in every document and recompute `n_chars`."""
    masked_df = personal_data.mask_personal_data(docs, personal_data.fit_tagger())
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and whether the tokens decode back to the original text."""
    encoded_df = bpe.encode_documents(
        docs, read_vocabulary(), keep=["doc_id", "text"], with_decoded=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trip",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each result as Parquet to a new directory under `output_dir` or the shared directory."""
    work_dir = new_work_folder_path(spark, "corpus", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
