"""Time keys, increment facts and the rows reloads replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions import date_id, period_id
from ordermart.jobs.inputs import (
    BACKFILL_FACT_SQL,
    STAGED_INCREMENTS_SQL,
    STAGED_SNAPSHOT_SQL,
    backfill_fact,
    date_id_sql,
    period_sql,
    staged_increments,
    valid_sql,
)
from ordermart.operators import facts
from ordermart.operators.staging import stage_orders
from ordermart.sources import tables


def date_id_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order timestamp with its whole-second key."""
    stamps = tables.order_snapshot(spark, tables_dir).select("date_time").distinct()
    return stamps.select("date_time", date_id("date_time").alias("date_id"))


def week_of_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct key with the Monday that starts its week."""
    keys = tables.order_snapshot(spark, tables_dir).select(date_id("date_time").alias("date_id")).distinct()
    return keys.select("date_id", period_id("date_id").alias("period_id"))


def _staged_all_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tables.order_increments(spark, tables_dir)
    return stage_orders(rows)


def batch_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct keys each increment file carries."""
    return facts.batch_date_keys(_staged_all_files(spark, tables_dir), batch=["file_name"])


def net_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One signed net row per file, timestamp, item and customer."""
    return facts.net_sales(_staged_all_files(spark, tables_dir), batch=["file_name"])


def reloaded_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled fact rows that some pending increment replaces."""
    keys = facts.batch_date_keys(staged_increments(spark, tables_dir))
    return facts.reloaded_rows(backfill_fact(spark, tables_dir), keys)


DATE_ID_KEYS_SQL = f"SELECT DISTINCT date_time, {date_id_sql('date_time')} AS date_id FROM order_snapshot"

WEEK_OF_SALES_SQL = f"""
SELECT DISTINCT date_id, {period_sql('date_id')} AS period_id
FROM (SELECT {date_id_sql('date_time')} AS date_id FROM order_snapshot) k"""

_ALL_FILES_SQL = f"""
WITH staged AS (
    SELECT *, {date_id_sql('date_time')} AS date_id,
           CASE WHEN status = 'refunded' THEN -quantity ELSE quantity END AS quantity_signed,
           CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS payment_amount_signed
    FROM (SELECT DISTINCT * FROM order_increments WHERE {valid_sql(with_status=True)}) d
)"""

BATCH_DATE_KEYS_SQL = _ALL_FILES_SQL + "\nSELECT DISTINCT file_name, date_id FROM staged"

NET_SALES_SQL = _ALL_FILES_SQL + """
SELECT file_name, date_time, date_id, item_id, customer_id, max(city_id) AS city_id,
       CAST(sum(quantity_signed) AS BIGINT) AS quantity,
       CAST(sum(payment_amount_signed) AS DECIMAL(10,2)) AS payment_amount
FROM staged GROUP BY file_name, date_time, date_id, item_id, customer_id"""

RELOADED_FACT_ROWS_SQL = "WITH " + ",".join([STAGED_SNAPSHOT_SQL, STAGED_INCREMENTS_SQL, BACKFILL_FACT_SQL]) + """
SELECT * FROM backfill_fact WHERE date_id IN (SELECT date_id FROM staged_increments)"""
