"""Time features derived from an offset in seconds since an unknown origin.

The offset is never converted to a timestamp, so results are independent of calendar and time zone.
Floor division keeps the cyclic features consistent for negative offsets.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod

from paykiln.layout import OFFSET

SECONDS_PER_HOUR = 60 * 60
HOURS_PER_DAY = 24
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR
DAYS_PER_WEEK = 7


def elapsed_periods(offset_col: str, period_seconds: int) -> Column:
    """Return the number of whole periods between the origin and the offset."""
    return floor(col(offset_col) / period_seconds)


def hour_slot(offset_col: str = OFFSET) -> Column:
    """Return the position in the daily cycle (0 to 23). This is not a wall-clock hour."""
    return pmod(elapsed_periods(offset_col, SECONDS_PER_HOUR), lit(HOURS_PER_DAY)).cast(
        "tinyint"
    )


def day_index(offset_col: str = OFFSET) -> Column:
    """Return the number of whole days since the origin."""
    return elapsed_periods(offset_col, SECONDS_PER_DAY).cast("smallint")


def week_slot(offset_col: str = OFFSET) -> Column:
    """Return the position in the weekly cycle (0 to 6). This is not a calendar weekday."""
    return pmod(elapsed_periods(offset_col, SECONDS_PER_DAY), lit(DAYS_PER_WEEK)).cast(
        "tinyint"
    )


def week_index(offset_col: str = OFFSET) -> Column:
    """Return the number of whole weeks since the origin."""
    return elapsed_periods(offset_col, DAYS_PER_WEEK * SECONDS_PER_DAY).cast("smallint")
