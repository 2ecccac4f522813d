"""Calendar jobs: the live 29-column calendar and the legacy compact one."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.inputs import date_id_sql, new_warehouse, staged_snapshot, valid_sql
from ordermart.operators import calendar
from ordermart.operators.quality import valid_rows
from ordermart.plans import legacy
from ordermart.plans.warehouse import LEGACY, Warehouse
from ordermart.schemas import LEGACY_NAME_LIMIT, ORDER_REQUIRED
from ordermart.sources import tables

# The load day the historic calendar took its week-of-month from.
DEFAULT_AS_OF = _dt.date(2022, 6, 15)

LEGACY_ORDER_LIMITS = {c: LEGACY_NAME_LIMIT for c in ("city_name", "first_name", "last_name", "item_name")}


def extend_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored calendar after appending every key of the snapshot's valid rows that it lacks."""
    wh = new_warehouse(spark, "calendar")
    wh.create("mart", "d_calendar")
    stored = wh.read("mart", "d_calendar")
    wh.append("mart", "d_calendar", calendar.new_calendar_rows(stored, staged_snapshot(spark, tables_dir)))
    return wh.read("mart", "d_calendar")


def calendar_compat(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The calendar rows as the historic table holds them."""
    return calendar.calendar_rows(staged_snapshot(spark, tables_dir), compat=True, as_of=as_of)


def legacy_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timestamp of the four legacy feeds, as ``ts``, distinct."""
    orders = valid_rows(tables.order_snapshot(spark, tables_dir), ORDER_REQUIRED, LEGACY_ORDER_LIMITS)
    return calendar.observed_timestamps(
        (orders, "date_time"),
        (tables.activity_log(spark, tables_dir), "date_time"),
        (tables.price_log(spark, tables_dir), "date_time"),
        (tables.customer_research(spark, tables_dir), "date_id"),
    )


def observed_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy_timestamps(spark, tables_dir)


def _compact_calendar(spark: SparkSession, tables_dir: str) -> Warehouse:
    wh = new_warehouse(spark, "compact-calendar", LEGACY)
    wh.create("mart", "d_calendar")
    legacy.extend_calendar(wh, legacy_timestamps(spark, tables_dir))
    return wh


def extend_compact_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored compact calendar after appending every key seen in the legacy feeds."""
    return _compact_calendar(spark, tables_dir).read("mart", "d_calendar")


def append_compact_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled compact calendar after newly arrived order files; ``is_new`` marks the rows that they added."""
    wh = _compact_calendar(spark, tables_dir)
    before = wh.read("mart", "d_calendar").select("date_id", F.lit(False).alias("_new")).checkpoint()
    orders = valid_rows(tables.order_increments(spark, tables_dir), ORDER_REQUIRED, LEGACY_ORDER_LIMITS)
    stamps = orders.select(F.col("date_time").alias("ts"))
    legacy.extend_calendar(wh, stamps)
    legacy.extend_calendar(wh, stamps)  # the same files again add nothing
    stored = wh.read("mart", "d_calendar").join(before, "date_id", "left")
    return stored.select("date_id", "day_num", "month_num", "month_name", "year_num", F.col("_new").isNull().alias("is_new"))


def _calendar_sql(compat: bool) -> str:
    pad9 = (lambda e: f"rpad({e}, 9, ' ')") if compat else (lambda e: e)
    pad10 = (lambda e: f"rpad({e}, 10, ' ')") if compat else (lambda e: e)
    dq = "1" if compat else "CAST(d - CAST(date_trunc('quarter', d) AS DATE) AS INTEGER) + 1"
    wd = "DATE '2022-06-15'" if compat else "d"
    wom = (
        f"CAST((CAST(date_trunc('week', {wd}) AS DATE) - "
        f"CAST(date_trunc('week', date_trunc('month', {wd})) AS DATE)) // 7 + 1 AS INTEGER)"
    )
    return f"""
WITH keys AS (
    SELECT {date_id_sql('date_time')} AS date_id, CAST(min(date_time) AS DATE) AS d
    FROM (SELECT DISTINCT * FROM order_snapshot WHERE {valid_sql()}) s
    GROUP BY 1
)
SELECT date_id, d AS date_actual, date_id AS epoch,
       strftime(d, '%d') || CASE WHEN day(d) IN (1, 21, 31) THEN 'st' WHEN day(d) IN (2, 22) THEN 'nd'
                                 WHEN day(d) IN (3, 23) THEN 'rd' ELSE 'th' END AS day_suffix,
       {pad9('dayname(d)')} AS day_name,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST({dq} AS INTEGER) AS day_of_quarter,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       {wom} AS week_of_month,
       CAST((dayofyear(d) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       {pad10('CAST(week(d) AS VARCHAR)')} AS week_of_year_iso,
       CAST(month(d) AS INTEGER) AS month_actual,
       {pad9('monthname(d)')} AS month_name,
       upper(strftime(d, '%b')) AS month_name_abbreviated,
       CAST(quarter(d) AS INTEGER) AS quarter_actual,
       ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
       CAST(year(d) AS INTEGER) AS year_actual,
       CAST(date_trunc('week', d) AS DATE) AS first_day_of_week,
       CAST(date_trunc('week', d) AS DATE) + 6 AS last_day_of_week,
       CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
       last_day(d) AS last_day_of_month,
       CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
       last_day(CAST(date_trunc('quarter', d) AS DATE) + INTERVAL 2 MONTH) AS last_day_of_quarter,
       CAST(date_trunc('year', d) AS DATE) AS first_day_of_year,
       make_date(year(d), 12, 31) AS last_day_of_year,
       strftime(d, '%m%Y') AS mmyyyy,
       {pad10("strftime(d, '%m%d%Y')")} AS mmddyyyy,
       isodow(d) >= 6 AS weekend_indr
FROM keys"""


EXTEND_CALENDAR_SQL = _calendar_sql(compat=False)
CALENDAR_COMPAT_SQL = _calendar_sql(compat=True)

_LEGACY_TIMESTAMPS_SQL = f"""
WITH stamps AS (
    SELECT date_time AS ts FROM order_snapshot WHERE {valid_sql(LEGACY_NAME_LIMIT)}
    UNION SELECT date_time FROM activity_log
    UNION SELECT date_time FROM price_log
    UNION SELECT date_id FROM customer_research
)"""

OBSERVED_TIMESTAMPS_SQL = _LEGACY_TIMESTAMPS_SQL + "\nSELECT ts FROM stamps"

APPEND_COMPACT_CALENDAR_SQL = _LEGACY_TIMESTAMPS_SQL + f""",
held AS (SELECT {date_id_sql('ts')} AS date_id, CAST(min(ts) AS DATE) AS d, false AS is_new FROM stamps GROUP BY 1),
arrived AS (
    SELECT {date_id_sql('date_time')} AS date_id, CAST(min(date_time) AS DATE) AS d, true AS is_new
    FROM order_increments WHERE {valid_sql(LEGACY_NAME_LIMIT)} GROUP BY 1
)
SELECT date_id, CAST(day(d) AS SMALLINT) AS day_num, CAST(month(d) AS SMALLINT) AS month_num,
       monthname(d) AS month_name, CAST(year(d) AS SMALLINT) AS year_num, is_new
FROM (SELECT * FROM held UNION ALL SELECT * FROM arrived WHERE date_id NOT IN (SELECT date_id FROM held)) k"""

EXTEND_COMPACT_CALENDAR_SQL = _LEGACY_TIMESTAMPS_SQL + f"""
SELECT date_id, CAST(day(d) AS SMALLINT) AS day_num, CAST(month(d) AS SMALLINT) AS month_num,
       monthname(d) AS month_name, CAST(year(d) AS SMALLINT) AS year_num
FROM (SELECT {date_id_sql('ts')} AS date_id, CAST(min(ts) AS DATE) AS d FROM stamps GROUP BY 1) k"""
