"""Sharding with fixed virtual slots.

Rows hash into a fixed number of virtual slots. Only the bytes per slot are
ever summed up, so balancing handles a few thousand numbers however large the
corpus is. A small versioned map says which shard each slot lives in;
rebalancing edits that map and leaves most slots where they are.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.columns import col, literal_table, packed, unpacked

N_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Shard of every virtual slot; each edit is a new version."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    @classmethod
    def first(cls, n_shards: int, n_slots: int = N_SLOTS) -> SlotMap:
        return cls(1, n_shards, tuple(slot % n_shards for slot in range(n_slots)))

    def rebalanced(self, slot_bytes: Sequence[int], n_shards: int | None = None) -> SlotMap:
        """The next version, after moving slots from the fullest to the emptiest shard.

        Each step moves the slot nearest to half of the difference, and stops
        when no slot can narrow it. ``n_shards`` may be larger than before.
        """
        n = n_shards or self.n_shards
        if n < self.n_shards:
            raise ValueError("shards can be added, not removed")
        members: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for slot, shard in enumerate(self.shards):
            if slot_bytes[slot]:
                members[shard].append((slot_bytes[slot], slot))
        for slots in members:
            slots.sort()
        total = [sum(size for size, _ in slots) for slots in members]
        shards = list(self.shards)
        while True:
            full, empty = max(range(n), key=total.__getitem__), min(range(n), key=total.__getitem__)
            gap, slots = total[full] - total[empty], members[full]
            at = bisect_right(slots, (gap // 2, len(shards)))
            near = [slots[i] for i in (at - 1, at) if 0 <= i < len(slots) and slots[i][0] < gap]
            if not near:
                return SlotMap(self.version + 1, n, tuple(shards))
            size, slot = min(near, key=lambda s: abs(2 * s[0] - gap))
            slots.remove((size, slot))
            insort(members[empty], (size, slot))
            total[full], total[empty], shards[slot] = total[full] - size, total[empty] + size, empty


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Write one version beside the earlier ones; a version is never overwritten."""
    row = {"n_shards": slot_map.n_shards, "shards": list(slot_map.shards)}
    literal_table(spark, [row], "n_shards int, shards array<int>").write.parquet(f"{folder}/version={slot_map.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """A stored version, by default the newest."""
    stored = spark.read.parquet(folder)
    if version is not None:
        stored = stored.where(F.col("version") == version)
    row = stored.orderBy(F.desc("version")).first()
    if row is None:
        raise ValueError(f"no slot map version {version}")
    return SlotMap(row["version"], row["n_shards"], tuple(row["shards"]))


def rebalance_stored(spark: SparkSession, folder: str, slot_bytes: Sequence[int], n_shards: int) -> SlotMap:
    """Edit the newest stored map for the given loads, or store a first one; returns the version now in force.

    A new version is written only if some slot moves or a shard is added.
    """
    try:
        stored = load_map(spark, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    edited = (stored or SlotMap.first(n_shards, len(slot_bytes))).rebalanced(slot_bytes, n_shards)
    if stored is None or (edited.shards, edited.n_shards) != (stored.shards, stored.n_shards):
        save_map(spark, edited, folder)
    return load_map(spark, folder)


def virtual_slot(keys: Sequence[str], n_slots: int = N_SLOTS) -> Column:
    return F.pmod(F.xxhash64(*[col(k) for k in keys]), F.lit(n_slots)).cast("int")


def slot_loads(df: DataFrame, keys: Sequence[str], size: Column, n_slots: int = N_SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of every virtual slot: at most ``n_slots`` rows reach the driver."""
    found = df.groupBy(virtual_slot(keys, n_slots).alias("slot")).agg(
        F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n")
    )
    sizes, counts = [0] * n_slots, [0] * n_slots
    for slot, total, n in found.collect():
        sizes[slot], counts[slot] = total, n
    return sizes, counts


def _lookup(values: Sequence[int], index: Column) -> Column:
    text = F.lit(",".join(map(str, values)))
    return F.get(F.split(text, ",").cast("array<bigint>"), index)


def assign(df: DataFrame, keys: Sequence[str], slot_map: SlotMap, counts: Sequence[int]) -> DataFrame:
    """Add virtual_slot, shard and position, the row's place in its shard counted from 0.

    ``keys`` are the columns whose hash picks the slot; give enough of them to
    tell rows apart, since equal keys stay together. Rows are ordered by them
    within a slot, and slots by number within a shard, so no shard is ever
    sorted as a whole. ``counts`` are the rows per slot from ``slot_loads`` over
    the same table. Nulls hash like any value; an empty table stays empty.
    Columns of the three names are replaced.
    """
    before, seen = [0] * len(counts), [0] * slot_map.n_shards
    for slot, shard in enumerate(slot_map.shards):
        before[slot] = seen[shard]
        seen[shard] += counts[slot]
    rows = packed(df, slot=virtual_slot(keys, len(counts)), order=F.struct(*[col(k) for k in keys]))
    place = F.row_number().over(Window.partitionBy("slot").orderBy("order")) - 1
    return unpacked(
        rows.withColumn("place", place),
        virtual_slot=F.col("slot"),
        shard=_lookup(slot_map.shards, F.col("slot")).cast("int"),
        position=_lookup(before, F.col("slot")) + F.col("place"),
    )
