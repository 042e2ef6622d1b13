"""Cloud commitment analytics on Spark: coverage, utilization, inventory and purchase recommendations."""

from pledgebook.dates import DateRange
from pledgebook.sources.inputs import Inputs, Locations

__all__ = ["DateRange", "Inputs", "Locations"]
