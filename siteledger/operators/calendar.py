"""The calendar dimension: weeks, half-months, two-week blocks and business days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.operators.intervals import lit_date
from siteledger.operators.reservations import business_calendar

#: The Monday on which two-week block 1 starts.
FIRST_BIWEEK = "2019-12-30"


def calendar_days(holidays: DataFrame, start, end, first_biweek=FIRST_BIWEEK) -> DataFrame:
    """One row per day from ``start`` to ``end``.

    Weeks run from Monday to Sunday and are numbered by ISO 8601.  Halves are days 1 to 15 and the
    rest of a month.  Two-week blocks are counted without a break from ``first_biweek``.  A
    business day is a weekday without national holiday; holidays of states and cities don't count.
    """
    nowhere = holidays.sparkSession.range(1).select(F.lit(None).cast("string").alias("state_key"), F.lit(None).cast("string").alias("city_key"))
    days = business_calendar(holidays, nowhere, lit_date(start), lit_date(end)).select("day", F.col("is_business").alias("business_day"))
    weekday = F.weekday("day") + 1
    week_start = F.date_sub("day", F.weekday("day"))
    first_half = F.dayofmonth("day") <= 15
    month = F.trunc("day", "month")
    block = F.floor(F.datediff("day", lit_date(first_biweek)) / 14).cast("int")
    block_start = F.date_add(lit_date(first_biweek), block * 14)
    return days.select(
        "day", F.year("day").alias("year"), F.month("day").alias("month"), F.dayofmonth("day").alias("day_of_month"),
        (F.year("day") * 100 + F.month("day")).alias("year_month"), F.quarter("day").alias("quarter"),
        weekday.alias("iso_weekday"), (weekday > 5).alias("weekend"), F.weekofyear("day").alias("iso_week"),
        week_start.alias("week_start"), F.date_add(week_start, 6).alias("week_end"),
        F.when(first_half, 1).otherwise(2).alias("half"),
        F.when(first_half, month).otherwise(F.date_add(month, 15)).alias("half_start"),
        F.when(first_half, F.date_add(month, 14)).otherwise(F.last_day("day")).alias("half_end"),
        (block + 1).alias("biweek"), block_start.alias("biweek_start"), F.date_add(block_start, 13).alias("biweek_end"), "business_day",
    )
