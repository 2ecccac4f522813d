"""Legacy facts built from the order and site-activity feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.calendar import LEGACY_ORDER_LIMITS
from ordermart.jobs.inputs import date_id_sql, new_warehouse, valid_sql
from ordermart.operators import facts
from ordermart.operators.quality import valid_rows
from ordermart.operators.staging import stage_orders
from ordermart.plans import legacy as plans_legacy
from ordermart.plans.warehouse import LEGACY, LoadInterrupted
from ordermart.schemas import ACTIVITY_REQUIRED, LEGACY_NAME_LIMIT
from ordermart.sources import tables


def staged_legacy_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows the legacy staging accepts (63-character names), copies once."""
    return stage_orders(tables.order_snapshot(spark, tables_dir), LEGACY_ORDER_LIMITS)


def staged_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_rows(tables.activity_log(spark, tables_dir), ACTIVITY_REQUIRED, {}).dropDuplicates()


def activity_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity fact after loading the site activity feed: total clicks per action and timestamp."""
    return _loaded_fact(spark, "f_activity", facts.activity_clicks(staged_activity(spark, tables_dir)))


def research_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The research fact after loading the order feed: unsigned sums per timestamp, item and customer."""
    return _loaded_fact(spark, "f_research", facts.research_sales(daily_sales(spark, tables_dir)))


def _loaded_fact(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    wh = new_warehouse(spark, table, LEGACY)
    wh.create("mart", table)
    plans_legacy.load_fact(wh, table, rows)
    return wh.read("mart", table).drop("part_key")


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.daily_sales(staged_legacy_orders(spark, tables_dir))


ACTIVITY_CLICKS_SQL = f"""
SELECT action_id AS activity_id, {date_id_sql('date_time')} AS date_id,
       CAST(sum(quantity) AS BIGINT) AS click_number
FROM (SELECT DISTINCT * FROM activity_log) a
GROUP BY action_id, date_time"""

_LEGACY_DAILY_SQL = f"""
SELECT {date_id_sql('date_time')} AS date_id, item_id, customer_id, {{price}}
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(payment_amount) AS DECIMAL(10,2)) AS {{amount}}
FROM (SELECT DISTINCT * FROM {{orders}} WHERE {valid_sql(LEGACY_NAME_LIMIT)}) o
GROUP BY date_time, item_id, customer_id"""

RESEARCH_SALES_SQL = _LEGACY_DAILY_SQL.format(price="", amount="amount", orders="order_snapshot")
DAILY_SALES_SQL = _LEGACY_DAILY_SQL.format(
    price="CAST(NULL AS DECIMAL(10,2)) AS price,", amount="payment_amount", orders="order_snapshot"
)


def _legacy_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "order": tables.order_snapshot(spark, tables_dir),
        "activity": tables.activity_log(spark, tables_dir),
        "research": tables.customer_research(spark, tables_dir),
    }


def stage_legacy_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages the order, activity and research feeds; counts what was loaded and rejected."""
    wh = new_warehouse(spark, "legacy-staging", LEGACY)
    return plans_legacy.stage_feeds(wh, _legacy_feeds(spark, tables_dir), "snapshot")


def legacy_multi_feed_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy daily sales fact after rebuilding the legacy mart from three feeds."""
    wh = new_warehouse(spark, "legacy", LEGACY)
    feeds = _legacy_feeds(spark, tables_dir)
    return plans_legacy.backfill(wh, feeds, tables.price_log(spark, tables_dir), "snapshot")


def legacy_mart_after_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three legacy facts after a backfill that failed half way and was run again."""
    wh = new_warehouse(spark, "legacy-rerun", LEGACY)
    feeds = _legacy_feeds(spark, tables_dir)
    try:
        plans_legacy.backfill(wh, feeds, None, "snapshot", stop_after="f_daily_sales")
    except LoadInterrupted:
        plans_legacy.backfill(wh, feeds, None, "snapshot")
    return plans_legacy.fact_rows(wh)


def legacy_facts_after_new_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three legacy facts after newly arrived order files replaced the sales at their timestamps."""
    wh = new_warehouse(spark, "legacy-orders", LEGACY)
    plans_legacy.backfill(wh, _legacy_feeds(spark, tables_dir), None, "snapshot")
    plans_legacy.load_new_orders(wh, tables.order_increments(spark, tables_dir), "increments")
    return plans_legacy.fact_rows(wh)


def retype_legacy_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy research staging table after its day key moves from an integer to a timestamp.

    The feed's timestamp day is first written as the integer key the old
    schema used (``yyyyMMdd``), then migrated back through its text, and the
    staging table is rewritten under the new types.
    """
    wh = new_warehouse(spark, "retype", LEGACY)
    research = tables.customer_research(spark, tables_dir)
    old = research.withColumn("date_id", F.date_format("date_id", "yyyyMMdd").cast("int")).withColumn(
        "city_id", F.col("city_id").cast("int")
    )
    migrated = plans_legacy.retype_columns(old, {"date_id": "timestamp_ntz", "city_id": "bigint"})
    wh.ensure()
    wh.overwrite("staging", "customer_research", migrated)
    return wh.read("staging", "customer_research")


STAGE_LEGACY_FEEDS_SQL = f"""
SELECT 'order' AS feed,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_snapshot WHERE {valid_sql(LEGACY_NAME_LIMIT)})) AS staged_rows,
       (SELECT count(*) FROM order_snapshot WHERE NOT ({valid_sql(LEGACY_NAME_LIMIT)})) AS quarantined_rows
UNION ALL
SELECT 'activity',
       (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_log
                              WHERE id IS NOT NULL AND date_time IS NOT NULL AND action_id IS NOT NULL
                                AND customer_id IS NOT NULL)),
       (SELECT count(*) FROM activity_log
        WHERE id IS NULL OR date_time IS NULL OR action_id IS NULL OR customer_id IS NULL)
UNION ALL
SELECT 'research',
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_research
                              WHERE id IS NOT NULL AND date_id IS NOT NULL AND category_id IS NOT NULL
                                AND geo_id IS NOT NULL)),
       (SELECT count(*) FROM customer_research
        WHERE id IS NULL OR date_id IS NULL OR category_id IS NULL OR geo_id IS NULL)"""

LEGACY_MULTI_FEED_BACKFILL_SQL = DAILY_SALES_SQL

_FACT_ROWS_SQL = f"""
SELECT t.table_name, date_id, item_id, customer_id, CAST(NULL AS BIGINT) AS activity_id, quantity, amount
FROM ({{sales}}) s, (VALUES ('f_daily_sales'), ('f_research')) t(table_name)
UNION ALL
SELECT 'f_activity', date_id, NULL, NULL, activity_id, click_number, NULL FROM ({ACTIVITY_CLICKS_SQL}) a"""

LEGACY_MART_AFTER_RERUN_SQL = _FACT_ROWS_SQL.format(sales=RESEARCH_SALES_SQL)

_NEW_SALES_SQL = _LEGACY_DAILY_SQL.format(price="", amount="amount", orders="order_increments")

LEGACY_FACTS_AFTER_NEW_ORDERS_SQL = _FACT_ROWS_SQL.format(
    sales=f"""
    SELECT * FROM ({RESEARCH_SALES_SQL}) held
    WHERE date_id NOT IN (SELECT date_id FROM ({_NEW_SALES_SQL}) arrived)
    UNION ALL {_NEW_SALES_SQL}"""
)

# The migration restores the feed: research days are at midnight, so the
# day key round trip loses nothing.
RETYPE_LEGACY_COLUMNS_SQL = """
SELECT id, date_id, city_id, category_id, geo_id, sales_qty, sales_amt FROM customer_research"""
