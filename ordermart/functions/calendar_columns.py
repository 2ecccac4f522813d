"""The calendar dimension's columns, derived from one date.

``calendar_columns`` gives the 29 columns of the live calendar. With
``compat=True`` it reproduces the historic table instead: a constant
day-of-quarter, a week-of-month taken from the load date ``as_of`` and
blank-padded names, as older reports built on that table expect.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _week_of_month(d: Column) -> Column:
    weeks = F.datediff(F.trunc(d, "week"), F.trunc(F.trunc(d, "month"), "week"))
    return (F.floor(weeks / 7) + 1).cast("int")


def calendar_columns(
    key: str, d: str, compat: bool = False, as_of: _dt.date | str | None = None
) -> list[Column]:
    """The 29 calendar columns for key column ``key`` and date column ``d``."""
    day = F.col(d)
    dom = F.dayofmonth(day)
    suffix = (
        F.when(dom.isin(1, 21, 31), "st")
        .when(dom.isin(2, 22), "nd")
        .when(dom.isin(3, 23), "rd")
        .otherwise("th")
    )
    day_name = F.date_format(day, "EEEE")
    month_name = F.date_format(day, "MMMM")
    iso_week = F.weekofyear(day).cast("string")
    mmddyyyy = F.date_format(day, "MMddyyyy")
    day_of_quarter = (F.datediff(day, F.trunc(day, "quarter")) + 1).cast("int")
    week_of_month = _week_of_month(day)
    if compat:
        load_day = F.lit(str(as_of or _dt.date.today())).cast("date")
        day_of_quarter = F.lit(1).cast("int")
        week_of_month = _week_of_month(load_day)
        day_name = F.rpad(day_name, 9, " ")
        month_name = F.rpad(month_name, 9, " ")
        iso_week = F.rpad(iso_week, 10, " ")
        mmddyyyy = F.rpad(mmddyyyy, 10, " ")
    first_of_quarter = F.trunc(day, "quarter")
    return [
        F.col(key).cast("bigint").alias("date_id"),
        day.alias("date_actual"),
        F.col(key).cast("bigint").alias("epoch"),
        F.concat(F.lpad(dom.cast("string"), 2, "0"), suffix).alias("day_suffix"),
        day_name.alias("day_name"),
        (F.weekday(day) + 1).cast("int").alias("day_of_week"),
        dom.cast("int").alias("day_of_month"),
        day_of_quarter.alias("day_of_quarter"),
        F.dayofyear(day).cast("int").alias("day_of_year"),
        week_of_month.alias("week_of_month"),
        (F.floor((F.dayofyear(day) - 1) / 7) + 1).cast("int").alias("week_of_year"),
        iso_week.alias("week_of_year_iso"),
        F.month(day).cast("int").alias("month_actual"),
        month_name.alias("month_name"),
        F.upper(F.date_format(day, "MMM")).alias("month_name_abbreviated"),
        F.quarter(day).cast("int").alias("quarter_actual"),
        F.element_at(
            F.array(*[F.lit(q) for q in ("First", "Second", "Third", "Fourth")]), F.quarter(day)
        ).alias("quarter_name"),
        F.year(day).cast("int").alias("year_actual"),
        F.trunc(day, "week").alias("first_day_of_week"),
        F.date_add(F.trunc(day, "week"), 6).alias("last_day_of_week"),
        F.trunc(day, "month").alias("first_day_of_month"),
        F.last_day(day).alias("last_day_of_month"),
        first_of_quarter.alias("first_day_of_quarter"),
        F.last_day(F.add_months(first_of_quarter, 2)).alias("last_day_of_quarter"),
        F.trunc(day, "year").alias("first_day_of_year"),
        F.make_date(F.year(day), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(day, "MMyyyy").alias("mmyyyy"),
        mmddyyyy.alias("mmddyyyy"),
        (F.weekday(day) >= 5).alias("weekend_indr"),
    ]


def compact_calendar_columns(key: str, d: str) -> list[Column]:
    """The five columns of the legacy compact calendar; month names are unpadded."""
    day = F.col(d)
    return [
        F.col(key).cast("bigint").alias("date_id"),
        F.dayofmonth(day).cast("smallint").alias("day_num"),
        F.month(day).cast("smallint").alias("month_num"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.year(day).cast("smallint").alias("year_num"),
    ]
