"""Default dates and date ranges for the predefined reports."""

from datetime import date

DAY = date(2024, 6, 15)
HOUR = 10
MONTH = (date(2024, 1, 1), date(2024, 1, 31))
YEAR = (date(2024, 1, 1), date(2024, 12, 31))
HOLIDAY_SEASON = (date(2023, 12, 20), date(2024, 2, 10))

Period = tuple[date, date]

# Default dashboard requests as (day, hour, sales period). If the period is None, the sales period ends on that day.
DASHBOARDS = (
    (DAY, HOUR, YEAR),
    (date(2024, 6, 12), 20, None),
    (date(2024, 6, 19), 9, None),
)
