"""Calendar dimensions: one row per distinct ``date_id`` key, insert-only."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import calendar_columns, compact_calendar_columns, date_id


def date_keys(rows: DataFrame, ts: str = "date_time") -> DataFrame:
    """Distinct ``date_id`` keys with the day of their earliest timestamp."""
    keyed = rows.select(date_id(ts).alias("date_id"), F.col(ts).alias("_ts"))
    first = keyed.groupBy("date_id").agg(F.min("_ts").alias("_ts"))
    return first.select("date_id", F.to_date("_ts").alias("_day"))


def calendar_rows(
    rows: DataFrame,
    ts: str = "date_time",
    compat: bool = False,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """The 29-column calendar rows for the timestamps of a batch."""
    return date_keys(rows, ts).select(calendar_columns("date_id", "_day", compat, as_of))


def new_calendar_rows(
    calendar: DataFrame,
    rows: DataFrame,
    ts: str = "date_time",
    compat: bool = False,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """Calendar rows for the batch's keys the calendar lacks; existing rows never change."""
    fresh = date_keys(rows, ts).join(calendar.select("date_id"), on="date_id", how="left_anti")
    return fresh.select(calendar_columns("date_id", "_day", compat, as_of))


def calendar_rows_by_batch(calendar: DataFrame, rows: DataFrame, batch: str, ts: str = "date_time") -> DataFrame:
    """The calendar rows that each of several batches adds, with its ``batch``, when loaded in that order."""
    keyed = rows.select(date_id(ts).alias("date_id"), F.struct(F.col(batch), F.col(ts).alias("ts")).alias("_first"))
    first = keyed.groupBy("date_id").agg(F.min("_first").alias("_first"))
    fresh = first.join(calendar.select("date_id"), on="date_id", how="left_anti")
    days = fresh.select("date_id", F.to_date("_first.ts").alias("_day"), F.col(f"_first.{batch}").alias(batch))
    return days.select(batch, *calendar_columns("date_id", "_day"))


def observed_timestamps(*columns: tuple[DataFrame, str | Column]) -> DataFrame:
    """The distinct union of the timestamps of several feeds, as ``ts``."""
    parts = [df.select((F.col(c) if isinstance(c, str) else c).alias("ts")) for df, c in columns]
    return reduce(DataFrame.unionByName, parts).distinct()


def compact_calendar_rows(timestamps: DataFrame) -> DataFrame:
    """Legacy compact calendar rows for the keys of ``timestamps`` (column ``ts``)."""
    return date_keys(timestamps, "ts").select(compact_calendar_columns("date_id", "_day"))


def new_compact_calendar_rows(calendar: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Legacy compact calendar rows for keys of ``timestamps`` (column ``ts``) not yet held."""
    fresh = date_keys(timestamps, "ts").join(calendar.select("date_id"), on="date_id", how="left_anti")
    return fresh.select(compact_calendar_columns("date_id", "_day"))
