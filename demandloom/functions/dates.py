"""Date arithmetic for data at monthly granularity."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

from demandloom.settings import Calendar

# Mean lengths in days, used for ages and activity spans.
DAYS_PER_MONTH = 30.44
DAYS_PER_YEAR = 365.25


def month_start(date_column: Column | str) -> Column:
    return trunc(date_column, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from `start` to `end`, ignoring the day of month. Negative if `end` is earlier."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def calendar_parts(date_column: str) -> dict[str, Column]:
    """Extract the year, month, quarter, month start, weekday (Monday is 0) and ISO week."""
    return {
        "year": year(date_column),
        "month": month(date_column),
        "quarter": quarter(date_column),
        "year_month": month_start(date_column),
        "day_of_week": weekday(date_column),
        "week_of_year": weekofyear(date_column),
    }


def horizon_step(date_column: str, calendar: Calendar) -> Column:
    """Return the zero-based forecast step, or null if the date is not a month start within the horizon."""
    step = calendar_months_between(lit(calendar.forecast_start), date_column)
    return when(
        (dayofmonth(date_column) == 1) & step.between(0, calendar.horizon - 1), step
    )
