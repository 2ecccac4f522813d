"""Inputs shared by the jobs: staged batches and the facts they produce."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import business_date
from ordermart.operators import facts
from ordermart.operators.staging import stage_orders
from ordermart.plans.warehouse import LIVE, Warehouse
from ordermart.session import checkpoint_dir
from ordermart.sources import tables

# The snapshot extract covers business days up to this date; increments
# after it are pending for the catch-up.
SNAPSHOT_DATE = "20220614"
FIRST_INCREMENT_DATE = "20220615"


def new_warehouse(spark: SparkSession, purpose: str, layout: str = LIVE) -> Warehouse:
    """A new, empty warehouse folder under the shared checkpoint folder."""
    root = f"{checkpoint_dir(spark)}/ordermart/{purpose}-{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, root, layout)


def staged_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot's loadable rows: valid, copies once, status 'shipped'."""
    return stage_orders(tables.order_snapshot(spark, tables_dir))


def next_day(date: str) -> str:
    """The ``YYYYMMDD`` day after ``date``."""
    day = _dt.datetime.strptime(date, "%Y%m%d").date() + _dt.timedelta(days=1)
    return day.strftime("%Y%m%d")


def pending_increments(spark: SparkSession, tables_dir: str, after: str = SNAPSHOT_DATE) -> DataFrame:
    """Increment rows of every file dated after ``after`` (``YYYYMMDD``).

    File names start with their date, so the plain name comparison is pushed
    into the Parquet scan; the business-date test then holds exactly.
    """
    rows = tables.order_increments(spark, tables_dir).filter(F.col("file_name") >= F.lit(next_day(after)))
    rows = rows.withColumn("business_date", business_date("file_name"))
    return rows.filter(F.col("business_date") > F.to_date(F.lit(after), "yyyyMMdd"))


def staged_increments(spark: SparkSession, tables_dir: str, after: str = SNAPSHOT_DATE) -> DataFrame:
    """Loadable rows of every pending increment file, each file de-duplicated on its own."""
    return stage_orders(pending_increments(spark, tables_dir, after))


def staged_increment_file(spark: SparkSession, tables_dir: str, date: str) -> DataFrame:
    rows = tables.increment_file(spark, tables_dir, date).withColumn("business_date", business_date("file_name"))
    return stage_orders(rows)


def backfill_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact the snapshot backfill loads: one unsigned row per line."""
    return facts.sales_lines(staged_snapshot(spark, tables_dir))


def caught_up_fact(spark: SparkSession, tables_dir: str, after: str = SNAPSHOT_DATE) -> DataFrame:
    """The sales fact after the backfill and every pending increment, in one plan.

    Equal to replaying the increments one by one in business-date order
    (see ``facts.fact_after_batches``); the warehouse's streaming catch-up
    produces the same rows by actually loading them.
    """
    staged = staged_increments(spark, tables_dir, after)
    net = facts.net_sales(staged, batch=["business_date"])
    keys = facts.batch_date_keys(staged, batch=["business_date"])
    return facts.fact_after_batches(backfill_fact(spark, tables_dir), net, keys, "business_date")


# Independent SQL (DuckDB dialect) over the feed tables registered as views
# under their names. The tests compare each job with the SQL built
# from these fragments.


def date_id_sql(ts: str) -> str:
    """Whole epoch seconds of a zoneless timestamp, rounded half to even."""
    us = f"epoch_us({ts})"
    return (
        f"({us} // 1000000 + CASE WHEN {us} % 1000000 > 500000 OR "
        f"({us} % 1000000 = 500000 AND ({us} // 1000000) % 2 = 1) THEN 1 ELSE 0 END)"
    )


def period_sql(key: str) -> str:
    """The Monday of a date_id's day."""
    return f"CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor({key} / 86400) AS INTEGER)) AS DATE)"


def valid_sql(name_limit: int = 100, with_status: bool = False) -> str:
    cond = (
        "id IS NOT NULL AND date_time IS NOT NULL AND city_id IS NOT NULL "
        "AND customer_id IS NOT NULL AND item_id IS NOT NULL"
    )
    for c in ("city_name", "first_name", "last_name", "item_name"):
        cond += f" AND coalesce(length({c}), 0) <= {name_limit}"
    if with_status:
        cond += " AND coalesce(length(status), 0) <= 20"
    return cond


STAGED_SNAPSHOT_SQL = f"""
staged_snapshot AS (
    SELECT DISTINCT id, date_time, city_id, city_name, customer_id, first_name, last_name,
           item_id, item_name, quantity, payment_amount
    FROM order_snapshot WHERE {valid_sql()}
)"""

def staged_increments_sql(where: str = "business_date > DATE '2022-06-14'") -> str:
    return f"""
staged_increments AS (
    SELECT *, {date_id_sql('date_time')} AS date_id,
           CASE WHEN status = 'refunded' THEN -quantity ELSE quantity END AS quantity_signed,
           CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS payment_amount_signed
    FROM (
        SELECT DISTINCT *, CAST(strptime(left(file_name, 8), '%Y%m%d') AS DATE) AS business_date
        FROM order_increments WHERE {valid_sql(with_status=True)}
    ) d
    WHERE {where}
)"""


STAGED_INCREMENTS_SQL = staged_increments_sql()

BACKFILL_FACT_SQL = f"""
backfill_fact AS (
    SELECT {date_id_sql('date_time')} AS date_id, item_id, customer_id, city_id, quantity, payment_amount
    FROM staged_snapshot
)"""

CAUGHT_UP_FACT_SQL = f"""
net_rows AS (
    SELECT business_date, date_id, item_id, customer_id, max(city_id) AS city_id,
           sum(quantity_signed) AS quantity,
           CAST(sum(payment_amount_signed) AS DECIMAL(10,2)) AS payment_amount
    FROM staged_increments
    GROUP BY business_date, date_time, date_id, item_id, customer_id
),
key_owner AS (
    SELECT date_id, max(business_date) AS business_date FROM staged_increments GROUP BY date_id
),
fact AS (
    SELECT * FROM backfill_fact WHERE date_id NOT IN (SELECT date_id FROM key_owner)
    UNION ALL
    SELECT n.date_id, n.item_id, n.customer_id, n.city_id, n.quantity, n.payment_amount
    FROM net_rows n JOIN key_owner o ON n.date_id = o.date_id AND n.business_date = o.business_date
)"""

def fact_ctes_sql(where: str = "business_date > DATE '2022-06-14'") -> str:
    """CTEs ending in ``fact``: the backfill fact after loading the increments matching ``where``."""
    return "WITH " + ",".join(
        [STAGED_SNAPSHOT_SQL, staged_increments_sql(where), BACKFILL_FACT_SQL, CAUGHT_UP_FACT_SQL]
    )


FACT_CTES_SQL = fact_ctes_sql()
BACKFILL_CTES_SQL = "WITH " + ",".join(
    [STAGED_SNAPSHOT_SQL, BACKFILL_FACT_SQL, "\nfact AS (SELECT * FROM backfill_fact)"]
)
