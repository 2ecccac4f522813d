"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints within a small distance have a common neighbour half way
between them. Every distinct fingerprint therefore emits its variants within
half the largest distance; equal variants bring close fingerprints together,
and the colliding pairs are verified on all 64 bits. For an odd distance, one
of four 16-bit blocks is blanked as well: some block holds the odd bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import col
from ordermart.llm.components import connected_components
from ordermart.session import checkpoint_dir

SEED = 42
BLOCKS = tuple(range(0, 64, 16))
CHUNK = 100_000


def simhash(text: str | None, shingle_words: int) -> int:
    """A bit is set if more than half of the shingles' hashes have it; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        own = words[start : min(start + CHUNK, n) + shingle_words - 1]
        shingles = zip(*(own[i:] for i in range(shingle_words))) if len(own) >= shingle_words else [own]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of each text over its lower-cased word shingles, as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return hashed(text)


def _variants(max_distance: int) -> list[tuple[int, int]]:
    """(bits to keep, bits to flip) of every variant that a fingerprint emits."""
    whole = (1 << 64) - 1
    keeps = [whole & ~(0xFFFF << block) for block in BLOCKS] if max_distance % 2 else [whole]
    found = []
    for keep in keeps:
        bits = [1 << i for i in range(64) if keep >> i & 1]
        for n in range(max_distance // 2 + 1):
            found += [(keep, sum(flipped)) for flipped in combinations(bits, n)]
    return [tuple(x - (1 << 64) if x >> 63 else x for x in pair) for pair in found]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that keep together what the given pairs connect, at most one for each fingerprint."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    kept = [(x, y) for x, y in zip(a.tolist(), b.tolist(), strict=True) if _unite(root, find(x), find(y))]
    return [x for x, _ in kept], [y for _, y in kept]


def _unite(root: dict[int, int], x: int, y: int) -> bool:
    root[max(x, y)] = min(x, y)
    return x != y


def _verified_links(max_distance: int):
    """Over rows (variant, fp) sorted by variant: links between colliding fingerprints that are close enough.

    A variant has at most as many distinct fingerprints as its ball holds,
    however many documents there are.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            yield from compare(rows[:, :cut])
            rest = rows[:, cut:]
        yield from compare(rest)

    def compare(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, prints = rows
        found_a, found_b = [], []
        lag, at = 1, np.arange(max(0, len(keys) - 1))
        while len(at):
            at = at[at + lag < len(keys)]
            at = at[keys[at] == keys[at + lag]]
            a, b = prints[at], prints[at + lag]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            found_a.append(a[near])
            found_b.append(b[near])
            lag += 1
        if any(map(len, found_a)):
            a, b = _spanning(np.concatenate(found_a), np.concatenate(found_b))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return links


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row (key, fingerprint, component) per input row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component`` is the smallest key reachable over links, the
    document's own included. A null, empty or blank text has fingerprint 0 and
    is linked like any other. Null keys never name a component, unless it has
    no other. An empty table gives an empty result.
    """
    checkpoint_dir(df.sparkSession)
    prints = df.select(col(key).alias("key"), fingerprint(col(text), shingle_words).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("key").alias("least"))
    steps = F.array(*[F.struct(F.lit(k).alias("keep"), F.lit(f).alias("flip")) for k, f in _variants(max_distance)])
    variants = distinct.select("fp", F.inline(steps)).select(
        F.col("fp").bitwiseAND(F.col("keep")).bitwiseXOR(F.col("flip")).alias("variant"), "fp"
    )
    links = (
        variants.repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(_verified_links(max_distance), "a bigint, b bigint")
        .distinct()
    )
    members = distinct.join(connected_components(links).withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    names = members.groupBy("component").agg(F.min("least").alias("name"))
    named = members.join(names, "component").select("fp", "name")
    return prints.join(named, "fp").select(
        F.col("key").alias(key), F.col("fp").alias("fingerprint"), F.col("name").alias("component")
    )
