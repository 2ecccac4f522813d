"""Data-quality checks: the table constraints of the warehouse as operators.

Parquet tables enforce no keys, ``NOT NULL`` or lengths, so each constraint is
an operator that returns the offending rows or a per-column summary. Loads
split every batch into loadable rows and quarantined rows with the first rule
each breaks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.schemas import DIMENSION_TEXT_LIMITS, ORDER_REQUIRED, ORDER_TEXT_LIMITS
from ordermart.session import checkpoint_dir

# Absent keys that are sent to every task; with more, the fact's rows are shuffled to them.
MOST_ABSENT = 1_000_000


def rejection_reason(
    columns: Sequence[str],
    required: Sequence[str] = ORDER_REQUIRED,
    text_limits: Mapping[str, int] = ORDER_TEXT_LIMITS,
) -> Column:
    """The first rule a row breaks (``null_<col>`` then ``too_long_<col>``), or null.

    Lengths count Unicode code points as stored, without trimming. Limits on
    columns the frame lacks are skipped.
    """
    reason = F.lit(None).cast("string")
    checks: list[tuple[Column, str]] = [(F.col(c).isNull(), f"null_{c}") for c in required]
    checks += [
        (F.length(F.col(c)) > F.lit(limit), f"too_long_{c}")
        for c, limit in text_limits.items()
        if c in columns
    ]
    for condition, label in reversed(checks):
        reason = F.when(condition, F.lit(label)).otherwise(reason)
    return reason


def with_rejection_reason(
    df: DataFrame,
    required: Sequence[str] = ORDER_REQUIRED,
    text_limits: Mapping[str, int] = ORDER_TEXT_LIMITS,
) -> DataFrame:
    return df.withColumn("reason", rejection_reason(df.columns, required, text_limits))


def valid_rows(
    df: DataFrame,
    required: Sequence[str] = ORDER_REQUIRED,
    text_limits: Mapping[str, int] = ORDER_TEXT_LIMITS,
) -> DataFrame:
    """The rows that break no rule, with their columns unchanged."""
    return df.filter(rejection_reason(df.columns, required, text_limits).isNull())


def quarantined_rows(
    df: DataFrame,
    required: Sequence[str] = ORDER_REQUIRED,
    text_limits: Mapping[str, int] = ORDER_TEXT_LIMITS,
) -> DataFrame:
    """Every rejected row, copies included, with a ``reason`` column."""
    tagged = with_rejection_reason(df, required, text_limits)
    return tagged.filter(F.col("reason").isNotNull())


def _unpivot_counts(summary: DataFrame, id_cols: Sequence[str], value_name: str) -> DataFrame:
    value_cols = [c for c in summary.columns if c not in id_cols]
    return summary.unpivot(list(id_cols), value_cols, "column_name", value_name)


def null_violations(
    tables: Mapping[str, DataFrame], required: Sequence[str] = ORDER_REQUIRED
) -> DataFrame:
    """Per table and required column, the number of rows lacking a value.

    Each table is scanned once; the result has one row per table and column,
    zero counts included.
    """
    parts = []
    for name, df in tables.items():
        summary = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        summary = summary.select(F.lit(name).alias("table_name"), *required)
        parts.append(_unpivot_counts(summary, ["table_name"], "null_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name", F.col("null_rows").cast("bigint"))


def domain_violations(
    tables: Mapping[str, DataFrame], text_limits: Mapping[str, int] = DIMENSION_TEXT_LIMITS
) -> DataFrame:
    """Per table and limited column, the rows whose text is longer than the limit."""
    limits = F.create_map(*[x for c, n in text_limits.items() for x in (F.lit(c), F.lit(n))])
    parts = []
    for name, df in tables.items():
        summary = df.agg(
            *[F.count_if(F.length(F.col(c)) > F.lit(n)).alias(c) for c, n in text_limits.items()]
        )
        summary = summary.select(F.lit(name).alias("table_name"), *text_limits)
        parts.append(_unpivot_counts(summary, ["table_name"], "violating_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name",
        "column_name",
        limits[F.col("column_name")].cast("int").alias("max_length"),
        F.col("violating_rows").cast("bigint"),
    )


def duplicate_keys(df: DataFrame, key: str = "id", batch: Sequence[str] = ()) -> DataFrame:
    """Keys that occur on more than one row of a batch.

    ``rows`` counts the rows with the key and ``distinct_rows`` the different
    rows among them, comparing every column with nulls equal. The first
    aggregation groups whole rows, which spreads even a hot key over all
    tasks; the second works on the much smaller set of distinct rows.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*batch, key).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per_key.filter(F.col("rows") > 1)


def orphan_rows(
    fact: DataFrame,
    references: Sequence[tuple[str, DataFrame, str]],
) -> DataFrame:
    """Fact rows whose foreign keys have no dimension row.

    ``references`` lists ``(label, dimension, key)`` in check order; the
    ``missing`` column names the first absent member. Only the distinct keys
    of the fact are shuffled and looked up, which runs at once; its rows are
    then joined with the absent keys alone, of which a sound mart has none.
    """
    checkpoint_dir(fact.sparkSession)
    out = fact
    missing = F.lit(None).cast("string")
    for i, (label, dim, key) in reversed(list(enumerate(references))):
        absent = fact.select(key).distinct().join(dim.select(key), on=key, how="left_anti").checkpoint()
        n_absent = absent.count()
        if not n_absent:
            continue
        absent = absent.select(F.col(key).alias(f"_key_{i}"), F.lit(True).alias(f"_absent_{i}"))
        if n_absent <= MOST_ABSENT:
            absent = F.broadcast(absent)
        out = out.join(absent, F.col(key).eqNullSafe(F.col(f"_key_{i}")), "left")
        missing = F.when(F.col(f"_absent_{i}"), F.lit(label)).otherwise(missing)
    return out.select(*fact.columns, missing.alias("missing")).filter(F.col("missing").isNotNull())
