"""Opening hours as written on contact pages, turned into times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_atlas.schemas import WEEKDAYS

# A time such as 8am or 6:30 pm, in three groups: hour, minutes, half of the day.
TIME = r"(?<![0-9:])(1[0-2]|[1-9])(?::([0-5][0-9]))?\s*([ap])m"
PERIOD = rf"(?i){TIME}\s+to\s+{TIME}"

DAY = 24 * 60


def _minutes(period: Column, group: int) -> Column:
    """Minutes after midnight of the time whose hour is ``group`` of a period."""
    hour, minutes, half = (F.regexp_extract(period, PERIOD, group + i) for i in range(3))
    return (
        hour.cast("bigint") % 12 * 60
        + F.when(minutes == "", 0).otherwise(minutes.try_cast("bigint"))
        + F.when(F.lower(half) == "p", DAY // 2).otherwise(0)
    )


def periods(hours: Column) -> Column:
    """The distinct periods in a text as ``opens, closes`` in minutes after the
    day's midnight; one that ends on the next day closes after 1440."""

    def times(period: Column) -> Column:
        opens, closes = _minutes(period, 1), _minutes(period, 4)
        return F.struct(opens.alias("opens"), F.when(closes > opens, closes).otherwise(closes + DAY).alias("closes"))

    return F.array_distinct(F.transform(F.regexp_extract_all(hours, F.lit(PERIOD), F.lit(0)), times))


def opening_periods(opening_hours: DataFrame) -> DataFrame:
    """One row per period of each page and weekday; text without a period,
    such as 'Closed', gives none."""
    weekdays = opening_hours.where(F.col("day").isin(*WEEKDAYS))
    return weekdays.select("nhs_url", "day", F.inline(periods(F.col("hours"))))
