"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def col(name: str) -> Column:
    """The column of exactly this name, also when it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def packed(df: DataFrame, **keys: Column) -> DataFrame:
    """The whole row as one struct ``row`` beside the named working columns.

    Working columns can then never clash with columns of the caller's table.
    """
    return df.select(F.struct(*[col(c) for c in df.columns]).alias("row"), *[v.alias(k) for k, v in keys.items()])


def unpacked(df: DataFrame, **new: Column) -> DataFrame:
    """The caller's columns again, with ``new`` ones added; one of the same name is replaced."""
    taken = {name.lower() for name in new}
    kept = [f for f in df.schema["row"].dataType.names if f.lower() not in taken]
    return df.select(*[F.col("row").getField(f).alias(f) for f in kept], *[v.alias(k) for k, v in new.items()])


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """A small table held in the plan itself."""
    data = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(data))
