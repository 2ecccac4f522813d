"""Signed measures of the order log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.schemas import REFUND_STATUS


def signed(measure: str, status: str = "status") -> Column:
    """The measure negated when the status is exactly ``'refunded'``.

    Any other status, including other spellings and null, keeps the sign;
    a null measure stays null. Unary minus keeps the decimal type unchanged.
    """
    value = F.col(measure)
    is_refund = F.coalesce(F.col(status) == F.lit(REFUND_STATUS), F.lit(False))
    return F.when(is_refund, -value).otherwise(value)
