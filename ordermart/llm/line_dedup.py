"""Line de-duplication by overlapping three-line windows.

A single repeated line is often harmless; three in a row are boilerplate or
copied text. Every three consecutive lines of the corpus are hashed together,
repeated windows are found over all documents, and every occurrence but the
first is removed. Lines covered by several removed windows are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import bind, col, packed, unpacked


def _windows(text: Column, n_lines: int) -> Column:
    """Windows over the lines that hold a word, as (h, g, first line, last line); h and g are two hashes."""
    numbered = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("at"))),
        lambda x: x.getField("line").rlike(r"[^ \t-\r]"),
    )

    def of(lines: Column) -> Column:
        def window(i: Column) -> Column:
            part = F.transform(F.slice(lines, i, n_lines), lambda x: x.getField("line"))
            return F.struct(
                F.xxhash64(part).alias("h"),
                F.hash(part).alias("g"),
                F.get(lines, i - 1).getField("at").alias("start"),
                F.get(lines, i + (n_lines - 2)).getField("at").alias("end"),
            )

        last = F.size(lines) - (n_lines - 1)
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), window))

    return bind(numbered, of)


def remove_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", n_lines: int = 3) -> DataFrame:
    """Replace ``text`` by what is left of it and add n_removed_lines.

    The first occurrence is the one in the smallest key, then at the earliest
    line. Blank lines do not count in a window and go with the lines around
    them. Texts of fewer than ``n_lines`` lines and null texts stay as they
    are. Rows equal in key and text count as one document and are treated
    alike. An empty table stays empty.
    """
    docs = packed(df, doc=F.struct(col(key).alias("key"), F.xxhash64(col(text)).alias("text")), text=col(text))
    windows = docs.select("doc", F.inline(_windows(F.col("text"), n_lines)))
    repeated = (
        windows.groupBy("h", "g")
        .agg(F.min(F.struct("doc", "start")).alias("first"), F.max(F.struct("doc", "start")).alias("last"))
        .where("first <> last")
        .drop("last")
    )
    later = windows.join(repeated, ["h", "g"]).where(F.struct("doc", "start") != F.col("first"))
    covered = later.groupBy("doc").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("covered")
    )
    lines = F.split("text", "\n")
    left = bind(
        lines,
        lambda all_lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("covered")),
                lambda i: F.get(all_lines, i),
            ),
            "\n",
        ),
    )
    joined = docs.join(covered, "doc", "left")
    return unpacked(
        joined,
        **{text: F.when(F.col("covered").isNull(), F.col("text")).otherwise(left)},
        n_removed_lines=F.coalesce(F.size("covered"), F.lit(0)),
    ).select(*df.columns, "n_removed_lines")
