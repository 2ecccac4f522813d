"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every distinct set of word shingles gets a signature of minimum hashes.
   Sets that agree on a whole band of it are candidates.
2. Candidates are compared one batch of the signature at a time. After each,
   the posterior probability that the pair is similar enough decides whether
   the next batch is worth looking at; below the chosen miss probability the
   pair is dropped.
3. What survives falls into loose groups, whose members are compared on their
   full sets. Only these comparisons link documents.

Rows that are connected already are never compared again, so a large group of
copies costs little more than one comparison each, and only links that hold a
group together are ever written. A group too large for one task is dealt in
blocks, every two of which meet in some task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import col
from ordermart.llm.components import connected_components
from ordermart.llm.suffix_dedup import Strings, mixed
from ordermart.session import checkpoint_dir

BANDS, BAND_ROWS = 20, 5
HASHES = BANDS * BAND_ROWS
BATCH_HASHES = 20
FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
CHUNK = 4096
#: What one task holds of a group at a time: so many bytes of signatures or sets in each of two blocks.
BLOCK_BYTES = 32_000_000


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of the lower-cased text; with too few words, all of them are one."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(shingle_words, len(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    hashed = Strings(np.frombuffer(b" ".join(words) + b" ", np.uint8))
    return np.unique(hashed(starts[: len(words) - width + 1], ends[width - 1 :]))


def minimum_hashes(items: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each hash function."""
    parts = [(items[i : i + CHUNK] * FACTORS[:, None]).min(axis=1) for i in range(0, len(items), CHUNK)]
    return np.minimum.reduce(parts)


def least_matches(similarity: float, miss: float) -> list[int]:
    """How many hashes must agree after each batch for a pair to stay.

    With a uniform prior, the posterior probability that the rate of agreement
    is ``t`` or more, after m of n hashes agreed, is that of at most m hits in
    n + 1 trials of rate t. One byte of each hash is compared, so unequal ones
    agree once in 256.
    """
    t = similarity + (1 - similarity) / 256
    out = []
    for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def connecting_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join whatever near pairs connect among ``n`` rows, one for each two parts joined.

    ``near(i, others)`` compares row i with others. A row is compared with all
    rows not connected to it yet, until only rows of the largest part are left.
    """
    part, waiting = np.arange(n), np.ones(n, bool)
    while True:
        left = np.flatnonzero(waiting & (part != np.bincount(part).argmax()))
        if not len(left):
            return
        i = int(left[0])
        waiting[i] = False
        others = np.flatnonzero(part != part[i])
        close = others[near(i, others)]
        parts, one = np.unique(part[close], return_index=True)
        yield from ((i, j) for j in close[one].tolist())
        part[np.isin(part, parts)] = part[i]


def _compare_signatures(signatures: list[bytes], least: list[int]) -> Callable[[int, np.ndarray], np.ndarray]:
    table = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, HASHES)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        left, same = np.arange(len(others)), np.zeros(len(others), np.int64)
        for number, needed in enumerate(least):
            batch = slice(number * BATCH_HASHES, (number + 1) * BATCH_HASHES)
            same = same + (table[others[left], batch] == table[i, batch]).sum(axis=1)
            left, same = left[same >= needed], same[same >= needed]
        return left

    return near


def _compare_sets(texts: list[str], shingle_words: int, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    items = [shingle_set(text, shingle_words) for text in texts]
    sizes = np.array([len(x) for x in items])

    def near(i: int, others: np.ndarray) -> np.ndarray:
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        left = np.flatnonzero(100 * small >= percent * large)
        if not len(left):
            return left
        theirs = np.concatenate([items[j] for j in others[left].tolist()])
        found = items[i][np.minimum(np.searchsorted(items[i], theirs), sizes[i] - 1)] == theirs
        own = sizes[others[left]]
        shared = np.add.reduceat(found, np.cumsum(own) - own, dtype=np.int64)
        return left[100 * shared >= percent * (sizes[i] + own - shared)]

    return near


def _links(compare: Callable[[list], Callable[[int, np.ndarray], np.ndarray]]):
    """Over rows (part, node, data) sorted by part and node: the links that connect each part's near rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, nodes, data = None, [], []
        found: list[tuple[int, int]] = []
        for batch in batches:
            for part, node, own in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part != now:
                    found += links(nodes, data)
                    now, nodes, data = part, [], []
                if not nodes or node != nodes[-1]:  # a repeated row stands for one set
                    nodes.append(node)
                    data.append(own)
            yield rows(found)
            found = []
        yield rows(links(nodes, data))

    def links(nodes: list[int], data: list) -> list[tuple[int, int]]:
        return [(nodes[i], nodes[j]) for i, j in connecting_links(len(nodes), compare(data))] if len(nodes) > 1 else []

    def rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _linked(groups: DataFrame, size: Column, with_data: Callable[[DataFrame], DataFrame], compare) -> DataFrame:
    """Links (a, b) between near nodes that share a group of ``groups`` (node, group).

    ``size`` gives the bytes of a node, and ``with_data`` adds to a table of
    nodes the column ``data`` to compare. A group is dealt into blocks of
    about BLOCK_BYTES, and any two of its blocks meet in one task.
    """
    loads = (
        groups.withColumn("bytes", size)
        .groupBy("group")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
        .where("n > 1")
        .select("group", F.ceil(F.col("bytes") / BLOCK_BYTES).alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), own)
    )
    dealt = groups.join(loads, "group").select("node", "group", own.alias("own"), F.explode(others).alias("other"))
    part = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return (
        with_data(dealt.select("node", part.alias("part")))
        .select("part", "node", "data")
        .repartition("part")
        .sortWithinPartitions("part", "node")
        .mapInArrow(_links(compare), "a bigint, b bigint")
        .distinct()
        .checkpoint()
    )


def _measured(shingle_words: int):
    """Over (key, h, g, text): size, 128-bit hash, bands and signature of each text's shingle set."""
    names = ["key", "h", "g", "n", "print", "bands", "signature"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = FACTORS[:BAND_ROWS]
        for batch in batches:
            found = []
            for text in batch["text"]:
                items = shingle_set(text.as_py(), shingle_words)
                if not len(items):
                    found.append((0, None, [], None))
                    continue
                least = minimum_hashes(items)
                bands = mixed((least.reshape(BANDS, BAND_ROWS) * weights).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                signature = mixed(least).astype(np.uint8).tobytes()
                found.append((len(items), xxhash.xxh3_128_digest(items), bands.view(np.int64), signature))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)] if found else [
                pa.array([], kind) for kind in kinds
            ]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["h"], batch["g"], *columns], names)

    return run


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, percent: int = 85, miss: float = 1e-6
) -> DataFrame:
    """One row (key, n_shingles, component) per input row.

    Documents are linked if their sets of distinct shingles have a Jaccard
    similarity of ``percent`` hundredths or more; ``component`` is the smallest
    key reachable over links, the document's own included. ``miss`` is the
    posterior probability below which a candidate is given up. Texts without
    words, null ones too, have an empty set and are linked with nothing. Null
    keys never name a component, unless it has no other. An empty table gives
    an empty result.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/minhash-{uuid.uuid4().hex}"
    # Two hashes name a row; keys may repeat.
    place = {"h": F.xxhash64(col(key), col(text)), "g": F.hash(col(text), col(key))}
    docs = df.select(col(key).alias("key"), *[v.alias(k) for k, v in place.items()], col(text).alias("text"))
    key_type = docs.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, h bigint, g int, n bigint, print binary, bands array<bigint>, signature binary"
    docs.mapInArrow(_measured(shingle_words), schema).withColumn("node", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)

    # Equal sets are one node, that of one of their rows.
    sets = rows.where("n > 0").groupBy("print").agg(F.min("node").alias("node"), F.min("key").alias("least")).checkpoint()
    bands = rows.select("node", F.explode("bands").alias("group")).join(sets.select("node"), "node", "left_semi")
    signatures = rows.select("node", F.col("signature").alias("data"))
    needed = least_matches(percent / 100, miss)
    loose = _linked(
        bands, F.lit(HASHES), lambda nodes: nodes.join(signatures, "node"), lambda data: _compare_signatures(data, needed)
    )
    # Texts are smaller than their sets, so they are what is shuffled.
    texts = docs.select("h", "g", F.col("text").alias("data"))
    groups = connected_components(loose).withColumnRenamed("component", "group").join(rows.select("node", "n"), "node")
    links = _linked(
        groups,
        8 * F.col("n"),
        lambda nodes: nodes.join(rows.select("node", "h", "g"), "node").join(texts, ["h", "g"]),
        lambda data: _compare_sets(data, shingle_words, percent),
    )

    members = sets.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = members.groupBy("component").agg(F.min("least").alias("name"))
    named = members.join(names, "component").select("print", "name")
    return rows.select("key", "n", "print").join(named, "print", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("name", "key").alias("component")
    )
