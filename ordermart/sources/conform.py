"""Binding feed columns by name and casting them to the staging schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class FeedSchemaError(ValueError):
    """A feed has a column the schema does not know, or lacks a required one."""


def conform(
    df: DataFrame,
    schema: T.StructType,
    optional: Mapping[str, object] | None = None,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Selects the schema's columns by name, in schema order, cast to their types.

    ``optional`` maps columns that may be absent to the default they take
    then (an explicit null in a present column stays null). Columns in
    ``passthrough`` are kept after the schema's columns when present. Any
    other unknown column, or a missing required one, raises
    ``FeedSchemaError`` before anything is read.
    """
    optional = dict(optional or {})
    present = set(df.columns)
    known = set(schema.fieldNames()) | set(passthrough)
    unknown = sorted(present - known)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if unknown or missing:
        raise FeedSchemaError(f"feed columns do not match: unknown={unknown} missing={missing}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                value = value.cast(field.dataType)
        else:
            value = F.lit(optional[field.name]).cast(field.dataType)
        cols.append(value.alias(field.name))
    cols += [F.col(c) for c in passthrough if c in present]
    return df.select(cols)
