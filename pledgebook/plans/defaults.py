"""Default job parameters."""

from datetime import date

from pledgebook.dates import DateRange

LOOKBACK_DAYS = 60

# Jobs never read the system clock, so runs are reproducible. The CLI passes a window based on today's date instead.
REPORT_DATE = date(2024, 1, 31)
WINDOW = DateRange.before(REPORT_DATE, LOOKBACK_DAYS)

# Responses are fetched weekly. The month's first fetch has the plan list closest to the first of the month.
FIRST_FETCH_OF_MONTH = date(2024, 1, 3)

# Cutoff dates that split billing deliveries into incremental loads.
LOAD_CUTOFFS = (date(2023, 12, 1), date(2024, 1, 15))
