"""Time keys and calendar fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordermart.functions import calendar_columns, date_id, period_id


def _keys(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "s string").select(F.col("s").cast("timestamp_ntz").alias("ts"))
    return [r[0] for r in df.select(date_id("ts")).collect()]


def test_date_id_rounds_half_to_even(spark):
    base = 1655078400
    got = _keys(spark, ["2022-06-13 00:00:00.5", "2022-06-13 00:00:00.7", "2022-06-13 00:00:01.5"])
    assert got == [base, base + 1, base + 2]


def test_keys_ignore_the_session_time_zone(spark):
    # The second time does not exist in New York (clocks jump from 2:00 to 3:00).
    stamps = ["2022-06-13 00:00:00", "2022-03-13 02:30:00", "2202-06-13 00:00:01.5"]
    utc = _keys(spark, stamps)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _keys(spark, stamps) == utc
        week = spark.range(1).select(period_id(F.lit(utc[0])).alias("p")).first()[0]
        assert week == dt.date(2022, 6, 13)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc[1] == 1647138600
    assert utc[2] > 2**32


def test_calendar_row_for_new_years_day(spark):
    df = spark.createDataFrame([(1609459200, dt.date(2021, 1, 1))], "k long, d date")
    row = df.select(calendar_columns("k", "d")).first().asDict()
    assert row["week_of_year"] == 1
    assert row["week_of_year_iso"] == "53"
    assert row["year_actual"] == 2021
    assert row["day_suffix"] == "01st"
    assert row["day_name"] == "Friday"
    assert row["first_day_of_week"] == dt.date(2020, 12, 28)
    assert row["last_day_of_quarter"] == dt.date(2021, 3, 31)
    compat = df.select(calendar_columns("k", "d", compat=True, as_of=dt.date(2022, 6, 15))).first().asDict()
    assert compat["day_name"] == "Friday   "
    assert compat["mmddyyyy"] == "01012021  "
    assert compat["week_of_month"] == 3
    assert compat["day_of_quarter"] == 1
