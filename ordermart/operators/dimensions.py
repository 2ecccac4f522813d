"""Type-1 dimension maintenance: first-seen members, change detection, upserts
and surrogate ids.

A dimension holds one row per natural key with its current attributes and a
surrogate ``id``. A batch contributes, per key, the attributes of its earliest
row (by time, then line id, then the attributes themselves, nulls first).
That choice is one aggregate, ``min(struct(...))``, which Spark evaluates
with a partial step before the shuffle, so a key that holds a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import checkpoint_dir


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension's table name, natural key and attributes."""

    table: str
    key: str
    attrs: tuple[str, ...]


ITEM = DimensionSpec("d_item", "item_id", ("item_name",))
CITY = DimensionSpec("d_city", "city_id", ("city_name",))
CUSTOMER = DimensionSpec("d_customer", "customer_id", ("first_name", "last_name", "city_id"))
CATEGORY = DimensionSpec("d_category", "category_id", ("category_name",))


def first_seen(
    rows: DataFrame,
    key: str,
    attrs: Sequence[str],
    order: Sequence[str] = ("date_time", "id"),
    batch: Sequence[str] = (),
) -> DataFrame:
    """One row per key (per batch, if given) with the attributes of its earliest row.

    All attributes come from the same row; nulls on that row are kept.
    """
    best = F.min(F.struct(*[F.col(c) for c in (*order, *attrs)])).alias("_first")
    picked = rows.groupBy(*batch, key).agg(best)
    return picked.select(*batch, key, *[F.col(f"_first.{a}").alias(a) for a in attrs])


def _differs(old: Column, new: Column, null_safe: bool) -> Column:
    if null_safe:
        return ~old.eqNullSafe(new)
    return old != new


def changed_members(
    dim: DataFrame,
    incoming: DataFrame,
    key: str,
    attrs: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Known members whose incoming attributes differ; returns the incoming values.

    ``null_safe=False`` reproduces a plain ``<>`` comparison, which misses a
    change to or from null unless another attribute also changes.
    """
    old = dim.select(key, *[F.col(a).alias(f"_old_{a}") for a in attrs])
    joined = incoming.join(old, on=key, how="inner")
    changed = None
    for a in attrs:
        term = _differs(F.col(f"_old_{a}"), F.col(a), null_safe)
        changed = term if changed is None else (changed | term)
    return joined.filter(changed).select(key, *attrs, *[f"_old_{a}" for a in attrs])


def unseen_members(incoming: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Incoming members whose key the dimension does not hold yet."""
    return incoming.join(dim.select(key), on=key, how="left_anti")


def update_matched(
    dim: DataFrame,
    incoming: DataFrame,
    key: str,
    attrs: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """The dimension with every changed member's attributes overwritten.

    All attributes of a changed member take the incoming values, even those
    that did not differ; ids and unchanged members stay as they are.
    """
    changes = changed_members(dim, incoming, key, attrs, null_safe).select(
        key, F.lit(True).alias("_changed"), *[F.col(a).alias(f"_new_{a}") for a in attrs]
    )
    joined = dim.join(changes, on=key, how="left")
    hit = F.col("_changed").isNotNull()
    return joined.select(
        "id", key, *[F.when(hit, F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in attrs]
    )


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    start: int = 0,
    id_col: str = "id",
) -> tuple[DataFrame, int]:
    """Numbers rows ``start + 1, start + 2, ...`` in ascending ``order``; returns them and their count.

    The rows are range-partitioned and sorted within partitions, then
    materialised with ``checkpoint`` (to the session's checkpoint folder)
    so that the per-partition counts and the numbering see the same
    partitions. Only one count per partition reaches the driver, so no task
    ever holds the whole dimension.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = sorted(ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, start + total))
        total += n
    offsets_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    # One offsets row per partition: a bounded broadcast.
    numbered = ranged.join(F.broadcast(offsets_df), on="_part", how="inner")
    position = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    new_id = (F.col("_offset") + position + F.lit(1)).alias(id_col)
    return numbered.select(new_id, *[c for c in rows.columns if c != id_col]), total


def assign_surrogate_ids(
    rows: DataFrame,
    order: Sequence[str],
    start: int = 0,
    id_col: str = "id",
) -> DataFrame:
    """Numbers rows ``start + 1, start + 2, ...`` in ascending ``order``, without gaps."""
    return number_rows(rows, order, start, id_col)[0]


def next_id_base(dim: DataFrame, id_col: str = "id") -> int:
    """The largest surrogate id in use (0 for an empty dimension)."""
    top = dim.agg(F.max(id_col)).first()[0]
    return int(top or 0)


@dataclass(frozen=True)
class Upsert:
    """A planned Type-1 upsert of one batch into a dimension; nothing runs until asked."""

    dim: DataFrame
    spec: DimensionSpec
    incoming: DataFrame
    null_safe: bool

    def changed(self) -> DataFrame:
        return changed_members(self.dim, self.incoming, self.spec.key, self.spec.attrs, self.null_safe)

    def fresh(self) -> DataFrame:
        return unseen_members(self.incoming, self.dim, self.spec.key)

    def is_noop(self) -> bool:
        """True when the batch adds no member and changes none (one small job)."""
        key = self.spec.key
        return self.fresh().select(key).unionByName(self.changed().select(key)).isEmpty()

    def apply(self, next_id: int | None = None) -> tuple[DataFrame, int]:
        """The new dimension and the next unused id.

        Changed members take the batch's first-seen attributes in place and
        keep their ids; unseen members get ids from ``next_id`` on (by
        default, after the largest in use).
        """
        key, attrs = self.spec.key, self.spec.attrs
        updated = update_matched(self.dim, self.incoming, key, attrs, self.null_safe)
        first = next_id if next_id is not None else next_id_base(self.dim) + 1
        numbered, added = number_rows(self.fresh(), [key], start=first - 1)
        columns = ["id", key, *attrs]
        return updated.select(columns).unionByName(numbered.select(columns)), first + added


def plan_upsert(dim: DataFrame, batch_rows: DataFrame, spec: DimensionSpec, null_safe: bool = True) -> Upsert:
    """Plans the Type-1 upsert of a batch: its first-seen members against the dimension."""
    return Upsert(dim, spec, first_seen(batch_rows, spec.key, spec.attrs), null_safe)


def upsert(
    dim: DataFrame,
    batch_rows: DataFrame,
    spec: DimensionSpec,
    null_safe: bool = True,
    next_id: int | None = None,
) -> tuple[DataFrame, int]:
    """Type-1 upsert of one batch into a dimension; never deletes.

    Returns the new dimension and the next unused id.
    """
    return plan_upsert(dim, batch_rows, spec, null_safe).apply(next_id)


def batch_changes(
    dim: DataFrame, rows: DataFrame, spec: DimensionSpec, batch: str, next_id: int
) -> tuple[DataFrame, int]:
    """What each of several batches, loaded in the order of ``batch``, changes in a dimension.

    Returns (batch, id, key, attributes) of every member that a batch brings in
    or shows with other attributes than the batch before, and the next unused
    id. Only new members carry an id: they are numbered from ``next_id`` by
    batch and key, as loading the batches one by one would.
    """
    seen = first_seen(rows, spec.key, spec.attrs, batch=[batch])
    old = dim.select(spec.key, F.struct(*spec.attrs).alias("_stored"))
    # One row per member and batch: a busy member has no more rows here than any other.
    order = Window.partitionBy(spec.key).orderBy(batch)
    now = F.struct(*spec.attrs)
    before = F.coalesce(F.lag(now).over(order), F.col("_stored"))
    states = seen.join(old, spec.key, "left").withColumn("_before", before).where(~now.eqNullSafe(F.col("_before")))
    columns = [batch, spec.key, *spec.attrs]
    checkpoint_dir(dim.sparkSession)
    # Stored once, as new and changed members are taken from it apart.
    states = states.select(*columns, F.isnull("_before").alias("_new")).checkpoint()
    fresh, added = number_rows(states.where("_new").select(columns), [batch, spec.key], start=next_id - 1)
    changed = states.where("not _new").select(F.lit(None).cast("bigint").alias("id"), *columns)
    return changed.unionByName(fresh), next_id + added


def last_changes(changes: DataFrame, spec: DimensionSpec, batch: str) -> DataFrame:
    """The outcome of all batches of ``batch_changes``, as the changes of one."""
    last = changes.groupBy(spec.key).agg(
        F.max("id").alias("id"), F.max(F.struct(batch, F.struct(*spec.attrs).alias("attrs"))).alias("_last")
    )
    return last.select("id", spec.key, *[F.col(f"_last.attrs.{a}").alias(a) for a in spec.attrs])


def with_changes(dim: DataFrame, changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension after one batch of ``batch_changes``; never deletes.

    Members with an id are new and are added, the others replace stored
    attributes. A small batch goes to the stored members, which stay in place.
    """
    changed = F.col("_new").isNotNull()
    new = changes.where("id is null").select(spec.key, F.struct(*spec.attrs).alias("_new"))
    attrs = [F.when(changed, F.col(f"_new.{a}")).otherwise(F.col(a)).alias(a) for a in spec.attrs]
    stored = dim.join(new, spec.key, "left").select("id", spec.key, *attrs)
    return stored.unionByName(changes.where("id is not null").select("id", spec.key, *spec.attrs))


def latest_members(
    batches: DataFrame,
    spec: DimensionSpec,
    batch_order: str,
) -> DataFrame:
    """Each member as the last batch containing it first showed it.

    ``batches`` holds the valid rows of every loaded batch with a sortable
    ``batch_order`` column. This is the state a dimension reaches after the
    batches are upserted one by one in that order, computed in one pass: a
    first-seen aggregate per member and batch, then the latest batch per member.
    ``first_batch`` is the batch that brought the member in: numbered by it and
    then by key, members get the ids that the upserts gave them.
    """
    per_batch = first_seen(batches, spec.key, spec.attrs, batch=[batch_order])
    last = F.max(F.struct(F.col(batch_order), *[F.col(a) for a in spec.attrs])).alias("_last")
    picked = per_batch.groupBy(spec.key).agg(last, F.min(batch_order).alias("first_batch"))
    return picked.select("first_batch", spec.key, *[F.col(f"_last.{a}").alias(a) for a in spec.attrs])
