"""Column expressions shared by the operators: keys, signs and calendar fields.

Every function returns a ``Column`` built from Spark's native expressions, so
it stays inside whole-stage code generation.
"""

from ordermart.functions.keys import (
    business_date,
    date_id,
    date_of_key,
    day_key,
    partition_key,
    period_id,
)
from ordermart.functions.measures import signed
from ordermart.functions.calendar_columns import calendar_columns, compact_calendar_columns

__all__ = [
    "business_date",
    "calendar_columns",
    "compact_calendar_columns",
    "date_id",
    "date_of_key",
    "day_key",
    "partition_key",
    "period_id",
    "signed",
]
