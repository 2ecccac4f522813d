"""Removal of long byte strings that occur more than once anywhere in the corpus.

A full suffix array would sort every byte position of the corpus. Here only
suffixes that can tie for ``length`` bytes are sorted, one bucket at a time:

1. A cover sample marks some positions of every text. It is chosen by content,
   so two equal strings of ``length`` bytes hold a sample at the same offset,
   and about one byte in fifty is a sample.
2. Samples are ranked once over the whole corpus by the string that starts
   there and by everything around it that a tie could reach. A sample whose
   string occurs once takes its suffixes out; one whose whole surroundings
   occur again resolves all of its suffixes without comparing a byte.
3. What is left, the edges of copied passages, is compared bucket by bucket.
   A tie reaches some way to either side of its sample, so for each range of
   places where it can start, all but a few of its bytes are known. They name
   the bucket, and only the others are shipped: a string that is found all
   over the corpus is spread over as many buckets as it has neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import col, unpacked
from ordermart.session import checkpoint_dir

CHUNK = 1_000_000
COMPARED_ROWS = 5_000
#: Strings with more occurrences are dealt out by nearly all bytes of a tie.
HOT = 1_000_000
NONE = np.uint64(2**64 - 1)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Strings:
    """64-bit hashes of any substring of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(len(data), 1).bit_length()
        values = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(BASE))
        terms = values[data] * _powers(pow(BASE, -1, 1 << 64), size)[: len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.powers = _powers(BASE, size)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.powers[start])


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every run of ``width`` neighbours."""
    found, reach = values, 1
    while 2 * reach <= width:
        found = choose(found[:-reach], found[reach:])
        reach *= 2
    n = len(values) - width + 1
    return choose(found[:n], found[width - reach : width - reach + n])


def cover_sample(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample positions, the hash of the string at each, and that of its surroundings.

    The string is half of ``length`` long; a position is a sample if its
    string has the smallest hash in some stretch of ``length`` bytes.
    """
    starts = range(0, max(len(text), 1), CHUNK)
    found = [
        _sample_part(text[max(0, at - length) : at + CHUNK + 2 * length], min(at, length), length, len(text) - at)
        for at in starts
    ]
    places = [part[0] + start for part, start in zip(found, starts, strict=True)]
    return np.concatenate(places), *(np.concatenate([part[i] for part in found]) for i in (1, 2))


def _sample_part(part: bytes, skip: int, length: int, left: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Samples of one part of a text, from byte ``skip`` on and counted from there, CHUNK bytes at most."""
    nothing = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    size = length // 2
    if len(part) < length:
        return nothing
    hashed = Strings(np.frombuffer(part, np.uint8))
    at = np.arange(len(part) - size + 1)
    values = np.minimum(hashed(at, at + size), NONE - np.uint64(1))
    width = length - size + 1
    least = sliding(values, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == values)
    chosen = chosen[(chosen >= skip) & (chosen < skip + CHUNK)]
    start, end = np.maximum(chosen - (length - size), 0), np.minimum(chosen + length, len(part))
    around = hashed(start, end) ^ mixed((chosen - start).astype(np.uint64))
    return chosen - skip, values[chosen], around


def _samples(length: int):
    names = ["doc", "at", "string", "around"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                at, string, around = cover_sample(text.as_py() or b"", length)
                if len(at):
                    doc = pa.array([batch["doc"][i]] * 1, batch["doc"].type).take(pa.array(np.zeros(len(at), np.int32)))
                    columns = [doc, pa.array(at, pa.int64()), string.view(np.int64), around.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return run


def ranges(length: int, hot: bool) -> tuple[int, list[int]]:
    """A width, and the first of each range of so many bytes before a sample in which a tie can start."""
    reach = length - length // 2
    width = max(reach // (10 if hot else 2), 1)
    return width, [min(low, reach - width) for low in range(0, reach, width)]


def _surroundings(length: int):
    """Over (doc, text, places): for each place and range, the hash of the bytes all ties have, and the bytes beside them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = {hot: ranges(length, hot) for hot in (False, True)}
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                data, rows = text.as_py(), []
                for place in batch["places"][i].as_py():
                    width, lows = dealt[place["hot"]]
                    for low in lows:
                        at = place["at"] - low
                        end = at + length - width
                        if at < 0 or end > len(data):
                            continue
                        bucket = xxhash.xxh64_intdigest(data[at:end], low)
                        before = min(at, width)
                        rows.append((bucket, at, before, width, data[at - before : at] + data[end : end + width]))
                bucket, at, before, width, around = zip(*rows, strict=True) if rows else [()] * 5
                doc = pa.array([batch["doc"][i]], batch["doc"].type).take(pa.array(np.zeros(len(rows), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array(bucket, np.uint64).view(np.int64)),
                        doc,
                        pa.array(at, pa.int64()),
                        pa.array(before, pa.int32()),
                        pa.array(width, pa.int32()),
                        pa.array(around, pa.binary()),
                    ],
                    ["bucket", "doc", "at", "before", "width", "around"],
                )

    return run


def _tied_suffixes(length: int):
    """Over surroundings sorted by bucket: the stretches covered by suffixes that tie with another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets = batch["bucket"].to_numpy()
            cut = int(np.searchsorted(buckets, buckets[-1]))
            if cut and sum(b.num_rows for b in waiting) + cut >= COMPARED_ROWS:
                yield from compare([*waiting, batch[:cut]])
                waiting, batch = [], batch[cut:]
            waiting.append(batch)
        if waiting:
            yield from compare(waiting)

    def spans(docs: pa.ChunkedArray, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(rows), CHUNK):
            part = slice(i, i + CHUNK)
            columns = [docs.take(pa.array(rows[part])), pa.chunked_array([start[part]]), pa.chunked_array([end[part]])]
            yield from pa.Table.from_arrays(columns, ["doc", "start", "end"]).to_batches()

    def compare(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The batches are never combined: one Arrow array holds 2 GB of bytes at most.
        docs = pa.chunked_array([b["doc"] for b in batches])
        bucket, at, before, width = (
            np.concatenate([b[name].to_numpy() for b in batches]) for name in ("bucket", "at", "before", "width")
        )
        texts = [text for b in batches for text in b["around"].to_pylist()]
        before, width = before.astype(np.int64), width.astype(np.int64)
        sizes = np.array([len(t) for t in texts])
        base = at - before
        # All suffixes of surroundings that occur again are tied; only one copy is compared with the others.
        whole = zip(bucket.tolist(), before.tolist(), texts, strict=True)
        _, one, copy, n = np.unique(np.array([hash(w) for w in whole]), True, True, True)
        again = np.flatnonzero((n[copy] > 1) & (sizes >= width))
        yield from spans(docs, again, base[again], base[again] + np.minimum(sizes - width, before)[again] + length)
        texts, sizes, width, before, bucket = [texts[i] for i in one], sizes[one], width[one], before[one], bucket[one]
        begin = np.cumsum(sizes) - sizes
        counts = np.maximum(np.minimum(sizes - width, before) + 1, 0)
        row = np.repeat(np.arange(len(texts)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = begin[row] + offset
        hashed = Strings(np.frombuffer(b"".join(texts), np.uint8))
        string = mixed(bucket.view(np.uint64))
        keys = hashed(start, start + width[row]) ^ mixed(string[row] + (before[row] - offset).astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        tied = np.zeros(len(keys), bool)
        tied[order[1:][same]] = tied[order[:-1][same]] = True
        row, offset = row[tied], offset[tied]
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)])[: len(row)]
        first = np.flatnonzero(new)
        last = np.concatenate([first[1:], [len(row)]])[: len(first)] - 1
        own = one[row[first]]
        yield from spans(docs, own, base[own] + offset[first], base[own] + offset[last] + length)

    return run


def repeated_spans(df: DataFrame, length: int) -> DataFrame:
    """(doc, spans) over ``df`` (doc, text as bytes): merged stretches covered by repeated strings.

    Other columns of ``df`` are carried along: a caller that joins the spans
    to the same ``df`` then shuffles its texts once for both joins.
    """
    doc_type = df.schema["doc"].dataType.simpleString()
    samples = df.select("doc", "text").mapInArrow(_samples(length), f"doc {doc_type}, at bigint, string bigint, around bigint")
    ranked = (
        samples.groupBy("string")
        .agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
        .where("n > 1")
        .select(
            F.bitwise_not("string").alias("inverse"),
            (F.col("low") == F.col("high")).alias("resolved"),
            (F.col("n") > HOT).alias("hot"),
        )
    )
    # The inverse is a new key, so both sides are shuffled for this join and a hot string can be split.
    repeated = samples.join(ranked, F.bitwise_not("string") == F.col("inverse")).select(
        "doc", F.struct("at", "resolved", "hot").alias("place")
    )
    places = repeated.groupBy("doc").agg(F.collect_list("place").alias("places")).checkpoint()
    reach = length - length // 2
    resolved = places.select("doc", F.inline("places")).where("resolved").select(
        "doc", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), (F.col("at") + length).alias("end")
    )
    open_places = places.select("doc", F.filter("places", lambda p: ~p.getField("resolved")).alias("places"))
    edges = (
        df.join(open_places.where(F.size("places") > 0), "doc")
        .mapInArrow(_surroundings(length), f"bucket bigint, doc {doc_type}, at bigint, before int, width int, around binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_tied_suffixes(length), f"doc {doc_type}, start bigint, end bigint")
    )
    return resolved.union(edges).groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def remove_repeated_strings(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Add n_bytes, n_removed, n_spans and kept, the bytes that are left, to every row.

    Removed is every byte covered by a string of ``length`` bytes that also
    starts anywhere else in the corpus, in the same text or another; all
    strings are judged on the input. Texts are taken as UTF-8 bytes, and
    ``kept`` may cut through a character. Null texts count as empty. A row
    that repeats both key and text is one more occurrence of all it holds.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.select(
        F.struct(*[col(c) for c in df.columns if c != text]).alias("row"),
        F.struct(col(key).alias("key"), F.xxhash64(col(text)).alias("text")).alias("doc"),
        col(text).cast("binary").alias("text"),
    )
    spans = repeated_spans(rows, length)

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for data, own in zip(texts, found, strict=True):
            data, parts, end, n = data.as_py() or b"", [], 0, 0
            for span in own.as_py() or []:
                if span["start"] > end or not n:
                    parts.append(data[end : span["start"]])
                    n += 1
                end = min(max(end, span["end"]), len(data))
            kept = b"".join([*parts, data[end:]])
            out.append({"n_removed": len(data) - len(kept), "n_spans": n, "kept": kept})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    joined = rows.join(spans, "doc", "left").withColumn("cut", cut("text", "spans"))
    own_text = F.col("text").cast(df.select(col(text)).schema[0].dataType)
    whole = F.struct(*[(own_text if c == text else F.col("row").getField(c)).alias(c) for c in df.columns])
    return unpacked(
        joined.withColumn("row", whole),
        n_bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        **{name: F.col(f"cut.{name}") for name in ("n_removed", "n_spans", "kept")},
    )
