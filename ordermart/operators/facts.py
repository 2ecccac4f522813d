"""Sales, activity and research facts, and the replacement of reloaded rows.

Facts refer to dimensions by natural key. A batch owns the exact ``date_id``
values it carries: loading it removes every fact row at those keys and adds
the batch's rows, which makes a reload of the same batch idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import date_id
from ordermart.schemas import SALES_COLUMNS

GRAIN = ["date_time", "item_id", "customer_id"]


def sales_lines(staged: DataFrame) -> DataFrame:
    """The backfill fact: one unsigned row per staged order line."""
    return staged.select(
        date_id("date_time").alias("date_id"),
        "item_id",
        "customer_id",
        "city_id",
        "quantity",
        "payment_amount",
    )


def net_sales(staged: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """The increment fact: one signed net row per timestamp, item and customer.

    Takes the largest city and the sums of the signed measures; a refund and
    its purchase at one grain net to zero. The amount is cast back to
    ``decimal(10,2)``, which fails loudly rather than wrapping on overflow.
    """
    agg = staged.groupBy(*batch, *GRAIN).agg(
        F.max("city_id").alias("city_id"),
        F.sum("quantity_signed").cast("bigint").alias("quantity"),
        F.sum("payment_amount_signed").cast("decimal(10,2)").alias("payment_amount"),
    )
    return agg.select(
        *batch,
        "date_time",
        date_id("date_time").alias("date_id"),
        "item_id",
        "customer_id",
        "city_id",
        "quantity",
        "payment_amount",
    )


def batch_date_keys(staged: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """The distinct ``date_id`` values each batch carries."""
    return staged.select(*batch, date_id("date_time").alias("date_id")).distinct()


def surviving_rows(fact: DataFrame, keys: DataFrame) -> DataFrame:
    """Fact rows whose ``date_id`` the batch keys do not replace."""
    return fact.join(keys.select("date_id").distinct(), on="date_id", how="left_anti")


def reloaded_rows(fact: DataFrame, keys: DataFrame) -> DataFrame:
    """Fact rows a batch replaces: those at one of its exact ``date_id`` values."""
    return fact.join(keys.select("date_id").distinct(), on="date_id", how="left_semi")


def fact_after_batches(base: DataFrame, net_rows: DataFrame, keys: DataFrame, order: str) -> DataFrame:
    """The sales fact after loading batches one by one in ``order``, in one plan.

    ``net_rows`` and ``keys`` carry the batch ``order`` column. Loading in
    order leaves, for each ``date_id``, the rows of the last batch that
    carries it, or the base rows when no batch does. Computing that owner per
    key turns the sequential replay into one anti join and one semi join,
    both of which adaptive execution can broadcast or split when skewed.
    """
    owner = keys.groupBy("date_id").agg(F.max(order).alias(order))
    kept = base.join(owner.select("date_id"), on="date_id", how="left_anti")
    added = net_rows.join(owner, on=["date_id", order], how="left_semi")
    return kept.select(SALES_COLUMNS).unionByName(added.select(SALES_COLUMNS))


def daily_sales(staged: DataFrame) -> DataFrame:
    """Legacy daily sales: unsigned sums per timestamp, item and customer; no price."""
    agg = staged.groupBy(*GRAIN).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("payment_amount").cast("decimal(10,2)").alias("payment_amount"),
    )
    return agg.select(
        date_id("date_time").alias("date_id"),
        "item_id",
        "customer_id",
        F.lit(None).cast("decimal(10,2)").alias("price"),
        "quantity",
        "payment_amount",
    )


def research_sales(sales: DataFrame) -> DataFrame:
    """Legacy research fact: the sums of ``daily_sales``, computed or stored, with the amount named ``amount``."""
    return sales.select(
        "date_id", "item_id", "customer_id", "quantity", F.col("payment_amount").alias("amount")
    )


def activity_clicks(activity: DataFrame) -> DataFrame:
    """Legacy activity fact: the sum of clicks (``quantity``) per action and timestamp."""
    agg = activity.groupBy("action_id", "date_time").agg(
        F.sum("quantity").cast("bigint").alias("click_number")
    )
    return agg.select(
        F.col("action_id").alias("activity_id"),
        date_id("date_time").alias("date_id"),
        "click_number",
    )
