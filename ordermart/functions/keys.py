"""Integer time keys of the mart.

``date_id`` is the calendar and fact key: whole seconds since
1970-01-01 00:00:00 with the fraction rounded half to even. It is computed
from a zoneless timestamp with exact decimal arithmetic, so the session time
zone never shifts it and far-future values keep all their digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_id(ts: str | Column) -> Column:
    """Whole epoch seconds of a ``timestamp_ntz``, fraction rounded half to even.

    Built from the timestamp's own fields (day number, hour, minute and the
    exact seconds with their fraction), so no time zone is ever applied,
    not even for local times that a daylight-saving change skips.
    """
    t = _col(ts)
    whole = (
        F.unix_date(F.to_date(t)).cast("bigint") * SECONDS_PER_DAY
        + F.hour(t).cast("bigint") * 3600
        + F.minute(t).cast("bigint") * 60
    )
    seconds = whole.cast("decimal(20,0)") + F.extract(F.lit("SECOND"), t)
    return F.bround(seconds, 0).cast("bigint")


def day_key(key: str | Column) -> Column:
    """Day number (days since 1970-01-01) of a ``date_id``."""
    return F.floor(_col(key) / SECONDS_PER_DAY).cast("bigint")


def partition_key(key: str | Column) -> Column:
    """The fact partition of a ``date_id``: the day number of its week's Monday."""
    return F.unix_date(period_id(key)).cast("bigint")


def date_of_key(key: str | Column) -> Column:
    """The calendar day of a ``date_id``, without any time zone."""
    return F.date_from_unix_date(day_key(key).cast("int"))


def period_id(key: str | Column) -> Column:
    """The Monday on or before the day of a ``date_id``: the retention report's week."""
    return F.trunc(date_of_key(key), "week")


def business_date(file_name: str | Column) -> Column:
    """The business date encoded as the ``YYYYMMDD`` prefix of an extract's file name."""
    return F.to_date(F.substring(_col(file_name), 1, 8), "yyyyMMdd")
