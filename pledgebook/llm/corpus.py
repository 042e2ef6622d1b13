"""Readers for the tables in a corpus directory, and train/holdout splits of its labels."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.llm.bpe import Vocabulary


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The tokenizer at `path`, or else `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names."""
    return Vocabulary.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@dataclass(frozen=True)
class HoldoutSplit:
    """A train/holdout split for one column of the `labels` table, reserving one fold of documents for evaluation."""

    label: str
    folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        """Return whether each document is in the holdout fold. False when `doc_id` is null."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels")
        return labels.filter(~self.is_held_out()).select(
            "doc_id", F.col(self.label).alias("label")
        )


QUALITY_SPLIT = HoldoutSplit("quality", folds=3, held_out_fold=1)
TOXICITY_SPLIT = HoldoutSplit("toxic", folds=5, held_out_fold=0)
