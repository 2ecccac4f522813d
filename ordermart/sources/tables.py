"""Feed tables stored as Parquet, one file or folder per feed under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import (
    ACTIVITY_FEED,
    DEFAULT_STATUS,
    INCREMENT_FEED,
    ORDER_FEED,
    PRICE_FEED,
    RESEARCH_FEED,
)
from ordermart.sources.conform import conform

SNAPSHOT = "order_snapshot"
INCREMENTS = "order_increments"
ACTIVITY = "activity_log"
RESEARCH = "customer_research"
PRICES = "price_log"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def order_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot extract's eleven order columns, bound by name."""
    return conform(read_table(spark, root, SNAPSHOT), ORDER_FEED)


def order_increments(spark: SparkSession, root: str) -> DataFrame:
    """Every increment row: the twelve feed columns plus ``file_name`` and ``landed_at``."""
    df = read_table(spark, root, INCREMENTS)
    return conform(
        df, INCREMENT_FEED, optional={"status": DEFAULT_STATUS}, passthrough=("file_name", "landed_at")
    )


def increment_file(spark: SparkSession, root: str, business_date: str) -> DataFrame:
    """The rows of the increment file whose name starts with ``YYYYMMDD``.

    The prefix test is pushed into the Parquet scan.
    """
    return order_increments(spark, root).filter(F.col("file_name").startswith(business_date))


def activity_log(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, ACTIVITY), ACTIVITY_FEED)


def customer_research(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, RESEARCH), RESEARCH_FEED)


def price_log(spark: SparkSession, root: str) -> DataFrame:
    return conform(read_table(spark, root, PRICES), PRICE_FEED)
