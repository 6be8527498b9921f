"""Default dates for reports and models. Upload timestamps and freshness checks use the system clock instead."""

from datetime import date, datetime

# The reporting period. Single-month reports use its last month.
START_DATE = date(2021, 1, 1)
REPORTING_MONTH = date(2024, 12, 31)

# The last day for which exchange rates are expected.
LAST_RATE_DATE = date(2025, 5, 31)

# Cutover from the exchange rate backfill to routine loads.
CUTOVER_TIME = datetime(2025, 1, 1)

# Dates for the two point-in-time reports.
AS_OF_DATE = date(2023, 6, 15)
KNOWLEDGE_DATE = date(2024, 1, 31)

# The origin month of the twelve-month forecasts.
FORECAST_MONTH = date(2023, 12, 31)
