"""Staging of order batches: defaults, validation, de-duplication and signs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import business_date, signed
from ordermart.operators.quality import valid_rows
from ordermart.schemas import DEFAULT_STATUS, ORDER_REQUIRED, ORDER_TEXT_LIMITS
from ordermart.session import checkpoint_dir

# Contents with copies that are sent to every task, 8 bytes each; with more, all rows are shuffled.
MOST_COPIED = 2_000_000


def with_default_status(df: DataFrame) -> DataFrame:
    """Adds ``status = 'shipped'`` to a feed that lacks the column.

    An explicit status, null and the empty string included, is kept as given.
    """
    if "status" in df.columns:
        return df
    return df.withColumn("status", F.lit(DEFAULT_STATUS))


def with_signed_measures(df: DataFrame) -> DataFrame:
    """Adds ``quantity_signed`` and ``payment_amount_signed`` (negated for refunds)."""
    return df.withColumns(
        {
            "quantity_signed": signed("quantity"),
            "payment_amount_signed": signed("payment_amount"),
        }
    )


def with_business_date(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    return df.withColumn("business_date", business_date(file_col))


def without_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with exact copies once, like ``dropDuplicates``, but most rows stay where they are.

    Only a hash of each row is shuffled, to find those that occur more than
    once; the few rows with such a hash are then compared whole. One small job
    runs at once to find the hashes. A batch with very many copies is shuffled whole.
    """
    checkpoint_dir(rows.sparkSession)
    content = F.xxhash64(*rows.columns).alias("_content")
    copied = rows.select(content).groupBy("_content").count().where("count > 1").select("_content").checkpoint()
    if copied.count() > MOST_COPIED:
        return rows.dropDuplicates()
    hashed, copied = rows.select(content, "*"), F.broadcast(copied)
    compared = hashed.join(copied, "_content", "left_semi").dropDuplicates()
    return hashed.join(copied, "_content", "left_anti").unionByName(compared).drop("_content")


def stage_orders(
    df: DataFrame,
    text_limits: Mapping[str, int] = ORDER_TEXT_LIMITS,
) -> DataFrame:
    """The loadable rows of an order batch, ready for the staging table.

    Keeps the valid rows, drops exact copies, fills the default status and
    derives the signed measures. Text is never trimmed or normalised.
    De-duplication goes by the content of whole rows, which differ in their
    line id, so even a customer, item and time holding a large share of the
    batch is spread over all tasks; later aggregates then start with a partial step.
    """
    rows = valid_rows(df, ORDER_REQUIRED, text_limits)
    rows = without_copies(rows)
    return with_signed_measures(with_default_status(rows))
