"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = "score spans ids row row_key document kept label node block count content start masked a.b".split()


def words(num_words: int, seed: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmt")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, vocabulary: int = 10**6) -> str:
    return " ".join(words(num_words, seed, vocabulary))


def edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return null, empty, blank and very long texts, a duplicate row, two texts sharing an ID, and null IDs."""
    texts = [None, "", " \t\n", "ß😀 İ\x00", generate_text(90_000, seed=9001)]
    duplicate_row = (first_id + len(texts), generate_text(80, seed=9002))
    same_id_rows = [
        (first_id + len(texts) + 1, generate_text(70, seed)) for seed in (9003, 9004)
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text(60, seed=9005)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def count_rows(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))
