"""Publish a set of sheets as one dated report with the following layout::

    <output>/commitment-report-<start>-<end>/run-<id>/<sheet>/part-*
    <output>/commitment-report-<start>-<end>/manifests/00000001.json

A report is ready once it has a manifest, and the latest manifest lists its tables. The manifest is committed only
after every sheet has been written and its rows counted, so a failed or interrupted run publishes nothing, and a
rerun replaces the report atomically.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgebook.dates import DateRange
from pledgebook.session import new_work_folder_path, run_concurrently
from pledgebook.sinks.csv_files import read_csv, write_csv
from pledgebook.sinks.files import CommitLog

FORMATS = ("parquet", "csv")
MANIFEST_SCHEMA = "sheet_no INT, sheet_name STRING, window_start DATE, window_end DATE, row_count BIGINT, location STRING"


class Report:
    """The report for one date window, stored under `output_dir`. `file_format` is used only when publishing."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window: DateRange,
        file_format: str = "parquet",
    ) -> None:
        if file_format not in FORMATS:
            raise ValueError(
                f"Unknown report format {file_format!r}; choose one of {', '.join(FORMATS)}"
            )
        self.file_format = file_format
        self.spark = spark
        self.window = window
        self.path = (
            f"{output_dir.rstrip('/')}/commitment-report-{window.start}-{window.end}"
        )
        self._manifests = CommitLog(spark, f"{self.path}/manifests")

    def is_ready(self) -> bool:
        return self._manifests.latest() > 0

    def publish(self, sheets: Mapping[str, DataFrame]) -> DataFrame:
        """Write all sheets concurrently, then commit and return the manifest."""
        run_path = new_work_folder_path(self.spark, "run", self.path)

        def write_sheet(sheet_no: int, name: str) -> dict:
            location = f"{run_path}/{name}"
            if self.file_format == "csv":
                write_csv(sheets[name], location)
            else:
                sheets[name].write.parquet(location)
            entry = {
                "sheet_no": sheet_no,
                "sheet_name": name,
                "window_start": str(self.window.start),
                "window_end": str(self.window.end),
                "location": location,
                "format": self.file_format,
                "schema": sheets[name].schema.jsonValue(),
            }
            return entry | {"row_count": self._read_sheet(entry).count()}

        write_actions = (
            partial(write_sheet, sheet_no, name)
            for sheet_no, name in enumerate(sheets, start=1)
        )
        manifest_jsonl = "".join(
            json.dumps(entry) + "\n"
            for entry in run_concurrently(self.spark, *write_actions)
        )
        self._manifests.add(self._manifests.latest() + 1, manifest_jsonl)
        return self.manifest()

    def manifest(self) -> DataFrame:
        """Return the latest manifest: one row per sheet, with its row count and location."""
        return self.spark.read.schema(MANIFEST_SCHEMA).json(
            self._manifests.path(self._edition())
        )

    def sheets(self) -> dict[str, DataFrame]:
        """Return the published DataFrames keyed by sheet name, in report order."""
        entries = map(json.loads, self._manifests.read(self._edition()).splitlines())
        return {entry["sheet_name"]: self._read_sheet(entry) for entry in entries}

    def _edition(self) -> int:
        if not self.is_ready():
            raise FileNotFoundError(f"No report is ready at {self.path}")
        return self._manifests.latest()

    def _read_sheet(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if entry["format"] == "csv":
            return read_csv(self.spark, entry["location"], schema)
        return self.spark.read.schema(schema).parquet(entry["location"])
