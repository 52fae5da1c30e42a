"""Reporting period for the predefined queries: the year 2024 and the January 2025 deliveries."""

from datetime import date, datetime

YEAR = 2024
FIRST_DAY = date(YEAR, 1, 1)
MID_YEAR = date(YEAR, 7, 1)
LAST_DAY = date(YEAR, 12, 31)

REPORTING_DAY = date(2025, 1, 1)
REPORTING_TIMESTAMP = datetime(2025, 1, 1, 1)

FIRST_DELIVERY_DAY = date(2025, 1, 1)
LAST_DELIVERY_DAY = date(2025, 1, 31)
DAY_AFTER_DELIVERIES = date(2025, 2, 1)
