"""Default business dates for jobs.

The dates are fixed rather than read from the system clock so that runs are reproducible.
Schedulers should pass their own dates.
"""

from datetime import date

from tillhouse.functions.dates import Period

RUN_DATE = date(2025, 1, 15)
REPORTING_YEAR = 2024
CALENDAR_PERIOD = Period.year(REPORTING_YEAR)
FIRST_QUARTER = Period(date(REPORTING_YEAR, 1, 1), date(REPORTING_YEAR, 3, 31))
SECOND_QUARTER = Period(date(REPORTING_YEAR, 4, 1), date(REPORTING_YEAR, 6, 30))
