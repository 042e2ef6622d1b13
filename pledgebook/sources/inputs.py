"""Input locations and lazy input loading for the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pledgebook.sources.billing import conform, read_lines
from pledgebook.sources.offers import (
    RATES_SCHEMA,
    STANDARD_TERMS,
    Offer,
    Terms,
    get_valid_offers,
)
from pledgebook.sources.responses import (
    ResponseKind,
    filter_by_fetch_date,
    read_response_files,
)
from pledgebook.sources.roster import (
    LINES_SCHEMA,
    read_roster_csv,
    build_roster,
    build_roster_from_ids,
)


@dataclass(frozen=True)
class Locations:
    """A data directory with one `<table>.parquet` per input, plus optional overrides for individual inputs.

    `accounts` overrides the roster: those IDs are reported on in the given order, without account names.
    """

    data_dir: str
    catalog_table: str | None = None
    roster_csv: str | None = None
    responses_dir: str | None = None
    accounts: Sequence[str] | None = None


# A plain path is shorthand for a data directory that contains every input.
Source = str | Locations


class Inputs:
    """The input datasets of a source, each loaded lazily on access."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.locations = (
            source if isinstance(source, Locations) else Locations(str(source))
        )

    @property
    def export_path(self) -> str | None:
        """The Parquet path of the billing lines, or None if they are read from a catalog table."""
        return None if self.locations.catalog_table else self._path("billing_lines")

    def responses_path(self, kind: ResponseKind) -> str | None:
        """Return the Parquet path of the responses, or None if they are read from JSON files."""
        return None if self.locations.responses_dir else self._path(kind.table)

    @cached_property
    def lines(self) -> DataFrame:
        if self.export_path is None:
            return conform(self.spark.table(self.locations.catalog_table))
        return read_lines(self.spark, self.export_path)

    @cached_property
    def roster_lines(self) -> DataFrame:
        return self.spark.read.schema(LINES_SCHEMA).parquet(
            self._path("account_roster")
        )

    @cached_property
    def roster(self) -> DataFrame:
        if self.locations.accounts is not None:
            return build_roster_from_ids(self.spark, self.locations.accounts)
        if self.locations.roster_csv:
            return read_roster_csv(self.spark, self.locations.roster_csv)
        return build_roster(self.roster_lines)

    def responses(
        self, kind: ResponseKind, fetch_date: date | None = None
    ) -> DataFrame:
        """Read the saved responses of one kind, optionally filtered by `fetch_date`."""
        if path := self.responses_path(kind):
            responses_df = self.spark.read.schema(kind.schema).parquet(path)
        else:
            responses_df = read_response_files(
                self.spark, f"{self.locations.responses_dir}/{kind.table}", kind
            )
        return (
            responses_df
            if fetch_date is None
            else filter_by_fetch_date(responses_df, fetch_date)
        )

    @cached_property
    def offers(self) -> list[Offer]:
        return get_valid_offers(
            self.spark.read.schema(RATES_SCHEMA).parquet(self._path("discount_rates"))
        )

    def offer(self, plan_type: str, terms: Terms = STANDARD_TERMS) -> Offer | None:
        """Return the offer for `plan_type` and `terms`, or None if none is available."""
        offers_by_key = {
            (offer.plan_type, Terms(offer.term_years, offer.payment_option)): offer
            for offer in self.offers
        }
        return offers_by_key.get((plan_type, terms))

    def _path(self, table: str) -> str:
        return f"{self.locations.data_dir.rstrip('/')}/{table}.parquet"
