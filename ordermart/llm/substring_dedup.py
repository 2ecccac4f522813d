"""Near-duplicate passages by compact windows.

Texts are sequences of five-word shingles. Under one hash function, all
subsequences whose smallest hash sits at the same place form one compact
window: the stretch around that place up to the next smaller hash on either
side, which is a subtree of the Cartesian tree over the hashes. A text has few
windows that are at least a passage long. Windows that share their smallest
hash meet in one shuffle, each with the shingles around that place, and every
passage is compared with all earlier documents there that can hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.columns import col
from ordermart.llm.suffix_dedup import Strings, mixed, sliding
from ordermart.session import checkpoint_dir

SHINGLE_WORDS = 5
# Texts whose shared shingles are counted at once; bounds memory only.
BLOCK_TEXTS = 4096
# The place of a shingle that a text does not hold.
NOWHERE = np.iinfo(np.int32).max


def shingled(text: str | None) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Hashes of all five-word shingles of the lower-cased text, and a hash of any run of them."""
    words = (text or "").encode().lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.empty(0, np.uint64), lambda start, end: np.empty(0, np.uint64)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    hashed = Strings(np.frombuffer(b" ".join(words) + b" ", np.uint8))
    shingles = hashed(starts[: len(words) - SHINGLE_WORDS + 1], ends[SHINGLE_WORDS - 1 :])
    return shingles, lambda start, end: hashed(starts[start], ends[end + SHINGLE_WORDS - 2])


def compact_windows(values: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the minimum, first, last) of every window of at least ``shortest`` values.

    Only places that are the minimum of some ``shortest`` neighbours can have
    such a window, and so can all their ancestors in the Cartesian tree; the
    tree is built over these places alone. Of equal minima the leftmost counts.
    """
    if len(values) < shortest:
        return (np.empty(0, np.int64),) * 3
    edge = np.zeros(shortest - 1, np.uint64)
    least = sliding(values, shortest, np.minimum)
    places = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), shortest, np.maximum) == values)
    places = places[np.concatenate([[True], values[places[1:]] != values[places[:-1]]])]
    first, last, open_places = np.zeros(len(places), np.int64), np.full(len(places), len(values) - 1), []
    for i, (at, value) in enumerate(zip(places.tolist(), values[places].tolist(), strict=True)):
        while open_places and open_places[-1][1] > value:
            last[open_places.pop()[0]] = at - 1
        first[i] = open_places[-1][2] + 1 if open_places else 0
        open_places.append((i, value, at))
    long = last - first + 1 >= shortest
    return places[long], first[long], last[long]


def _windows(n_hashes: int, shortest: int):
    """Over (doc, text): every window's smallest hash, and the shingles that a passage around it can reach, with their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.empty(0, np.int64),) * 5]
            for i, text in enumerate(batch["text"]):
                shingles, hash_of = shingled(text.as_py())
                for seed in range(n_hashes):
                    values = mixed(shingles + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
                    at, first, last = compact_windows(values, shortest)
                    start, end = np.maximum(first, at - shortest + 1), np.minimum(last, at + shortest - 1) + 1
                    content = hash_of(start, end).view(np.int64)
                    parts.append((np.full(len(at), i), values[at].view(np.int64), content, start, end))
            doc, least, content, start, end = (np.concatenate(column) for column in zip(*parts, strict=True))
            columns = [pa.array(least), pa.array(content), *(pa.array(n.astype(np.int32)) for n in (start, end))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(pa.array(doc)), *columns], ["doc", "least", "content", "start", "end"]
            )

    return run


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over (doc, text, places): the shingles around each place, as 32-bit hashes."""
    for batch in batches:
        for i, text in enumerate(batch["text"]):
            shingles, hash_of = shingled(text.as_py())
            places = batch["places"][i].values
            # Rows of one key can hold different texts, so only places with the right content belong to this one.
            places = places.filter(pa.array(places.field("end").to_numpy() <= len(shingles)))
            if len(places):
                hashes = hash_of(places.field("start").to_numpy(), places.field("end").to_numpy())
                places = places.filter(pa.array(hashes.view(np.int64) == places.field("content").to_numpy()))
            start, end = places.field("start"), places.field("end")
            short = shingles.astype(np.uint32)
            around = [short[a:b].tobytes() for a, b in zip(start.to_pylist(), end.to_pylist(), strict=True)]
            doc = batch["doc"].take(pa.array(np.full(len(places), i)))
            columns = [places.field("least"), doc, start, pa.array(around, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["least", "doc", "start", "around"])


def _held(values: np.ndarray, shingles: np.ndarray, shortest: int) -> np.ndarray:
    """Which of the distinct ``shingles`` each run of ``shortest`` values holds."""
    counts = np.zeros((len(values) + 1, len(shingles)), np.int16)
    np.cumsum(values[:, None] == shingles, axis=0, out=counts[1:])
    return (counts[shortest:] > counts[:-shortest]).astype(np.float32)


def _alike(places: np.ndarray, near: np.ndarray, shortest: int, needed: int) -> np.ndarray:
    """Which passages of a text each of many others holds with ``needed`` or more of their shingles.

    ``places`` has a row for each other text, with the place there of every
    shingle of this text; no text repeats one. Only passages in ``near`` are
    judged, which share that many shingles with the whole other text.
    """
    # Most similar passages differ in single words, so their shingles stand at equal distances.
    shared = places != NOWHERE
    before = np.cumsum(shared, axis=1, dtype=np.int32)
    middle = (before > before[:, -1:] // 2).argmax(axis=1)
    shift = places - np.arange(places.shape[1], dtype=np.int32)
    level = np.zeros((len(places), places.shape[1] + 1), np.int32)
    np.cumsum(shared & (shift == shift[np.arange(len(places)), middle][:, None]), axis=1, out=level[:, 1:])
    similar = near & (level[:, shortest:] - level[:, :-shortest] >= needed)
    left = near & ~similar
    if left.any():
        # A passage there holds them if so many stand close enough together.
        spots = np.sort(np.lib.stride_tricks.sliding_window_view(places, shortest, axis=1)[left], axis=1)
        first, last = spots[:, : shortest - needed + 1], spots[:, needed - 1 :]
        similar[left] = ((last != NOWHERE) & (last - first < shortest)).any(axis=1)
    return similar


def similar_passages(
    docs: list, texts: list[np.ndarray], shortest: int, similarity: float
) -> Iterator[tuple[int, int, np.ndarray]]:
    """(i, j, starts): passages of text i that are similar to a passage of text j, of an earlier document.

    Passages have ``shortest`` shingles, and their distinct shingles are
    compared. ``docs`` is sorted. Each passage is reported with every earlier
    text that holds a similar one. Texts that share too few shingles with
    every passage are passed over, many at a time.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    _, ranks = np.unique(np.concatenate(texts), return_inverse=True)
    counts = np.bincount(ranks)
    # All places of each shingle, one shingle after the other, in the order of the texts.
    order = np.argsort(ranks, kind="stable")
    holders = np.repeat(np.arange(len(texts)), sizes)[order]
    spots = (np.arange(len(ranks)) - np.repeat(ends - sizes, sizes))[order].astype(np.int32)
    begin = np.cumsum(counts) - counts
    n_before = np.empty(len(ranks), np.int64)
    n_before[order] = np.arange(len(ranks)) - np.repeat(begin, counts)
    seen, within = np.full(len(counts), -1), np.full(len(counts), -1)
    own = [ranks[end - size : end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
    steps = np.arange(shortest)
    repeats = np.zeros(len(texts), bool)
    repeats[holders[1:][(holders[1:] == holders[:-1]) & (ranks[order[1:]] == ranks[order[:-1]])]] = True
    # The fewest common shingles of similar passages that repeat none.
    enough = next(n for n in range(shortest + 1) if n >= similarity * (2 * shortest - n) - 1e-9)
    row = np.full(len(texts), -1)
    n_earlier = 0

    def first_in_passage(values: np.ndarray) -> np.ndarray:
        """For every passage, which of its shingles have not come before in it."""
        order = np.argsort(values, kind="stable")
        before = np.full(len(values), -1)
        again = values[order[1:]] == values[order[:-1]]
        before[order[1:][again]] = order[:-1][again]
        starts = np.arange(len(values) - shortest + 1)[:, None]
        return before[starts + steps] < starts

    def common_needed(a: np.ndarray, b: int) -> np.ndarray:
        """The fewest common members of similar sets of a and b members."""
        return np.maximum(a * similarity, (a + b) * similarity / (1 + similarity)) - 1e-9

    # The fewest distinct shingles of any passage of each text.
    fewest, variety = np.full(len(texts), shortest), {}
    for i in np.flatnonzero(repeats).tolist():
        variety[i] = first_in_passage(own[i]).sum(axis=1)
        fewest[i] = variety[i].min()
    levels, level = np.unique(fewest, return_inverse=True)
    for i in range(1, len(texts)):
        if docs[i] != docs[i - 1]:
            n_earlier = i
        if not n_earlier:
            continue
        mine, left = own[i], np.arange(sizes[i] - shortest + 1)
        fresh = first_in_passage(mine) if repeats[i] else np.ones((len(left), shortest), bool)
        distinct = fresh.sum(axis=1)
        needed = {n: common_needed(distinct, n) for n in levels}
        within[mine] = i

        def n_shared(shared: np.ndarray) -> np.ndarray:
            if repeats[i]:
                return (shared[left[:, None] + steps] & fresh[left]).sum(axis=1)
            before = np.concatenate([[0], np.cumsum(shared)])
            return before[left + shortest] - before[left]

        def compare(j: int) -> np.ndarray:
            seen[own[j]] = i * len(texts) + j
            shared = seen[mine] == i * len(texts) + j
            near = n_shared(shared) >= needed[fewest[j]][left]
            if near.any() and repeats[j]:
                # Only passages there that hold enough of this text's shingles count, and they mostly repeat none.
                before = np.concatenate([[0], np.cumsum(within[own[j]] == i)])
                able = before[shortest:] - before[:-shortest] >= common_needed(variety[j], distinct.min())
                if able.any():
                    near &= n_shared(shared) >= common_needed(distinct, variety[j][able].min())[left]
                else:
                    near[:] = False
            if near.any():
                shingles = np.unique(own[j])
                theirs = _held(own[j], shingles, shortest)
                common = _held(mine, shingles, shortest)[near] @ theirs.T
                union = distinct[near, None] + theirs.sum(axis=1) - common
                near[near] = (common >= similarity * union - 1e-9).any(axis=1)
            return near

        # List the earlier texts that hold enough of the shingles.
        listed = n_before[ends[i] - sizes[i] : ends[i]]
        at = np.repeat(np.arange(sizes[i]), listed)
        held_at = np.arange(len(at)) + np.repeat(begin[mine] - np.cumsum(listed) + listed, listed)
        holder, spot = holders[held_at], spots[held_at]
        fewest_needed = np.stack([needed[n] for n in levels])
        worth = np.flatnonzero(np.bincount(holder, minlength=n_earlier)[:n_earlier] >= fewest_needed.min())
        for low in range(0, len(worth), BLOCK_TEXTS):
            block = worth[low : low + BLOCK_TEXTS]
            row[block] = np.arange(len(block))
            rows = row[holder]
            inside = rows >= 0
            row[block] = -1
            places = np.full((len(block), sizes[i]), NOWHERE, np.int32)
            places[rows[inside], at[inside]] = spot[inside]
            held = np.zeros((len(block), sizes[i] + 1), np.int32)
            np.cumsum(places != NOWHERE, axis=1, out=held[:, 1:])
            near = held[:, shortest:] - held[:, :-shortest] >= fewest_needed[level[block]]
            some = near.any(axis=1)
            plain = some & ~repeats[block] & ~repeats[i]
            if plain.any():
                similar = _alike(places[plain], near[plain], shortest, enough)
                for j, passages in zip(block[plain].tolist(), similar, strict=True):
                    if passages.any():
                        yield i, j, left[passages]
            for j in block[some & ~plain].tolist():
                passages = compare(j)
                if passages.any():
                    yield i, j, left[passages]


def _compared(shortest: int, similarity: float):
    """Over surroundings sorted by smallest hash and document: the passages that an earlier document holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, least = [], None
        for batch in batches:
            found = []
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if row[0] != least:
                    found += compare(group)
                    group, least = [], row[0]
                group.append(row[1:])
            yield rows(found, batch.schema.field("doc").type)
        if group:
            yield rows(compare(group), batch.schema.field("doc").type)

    def rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * 4
        types = [kind, kind, pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc", "other", "start", "end"]
        )

    def compare(group: list[tuple]) -> list[tuple]:
        # A document may hold the same surroundings more than once.
        found, places = [], {}
        for doc, start, around in group:
            places.setdefault(around, (doc, []))[1].append(start)
        if len(places) > 1:
            docs, starts = zip(*places.values(), strict=True)
            texts = [np.frombuffer(around, np.uint32) for around in places]
            for i, j, near in similar_passages(docs, texts, shortest, similarity):
                cuts = np.flatnonzero(np.diff(near) > 1) if near[-1] - near[0] >= len(near) else near[:0]
                for s, e in zip(near[[0, *(cuts + 1)]].tolist(), near[[*cuts, -1]].tolist(), strict=True):
                    found += [(docs[i], docs[j], a + s, a + e + shortest + SHINGLE_WORDS - 1) for a in starts[i]]
        return found

    return run


def _merged(spans: pa.Array) -> pa.Array:
    """Sorted spans, with those that touch made one."""
    out = []
    for own in spans.to_pylist():
        merged = own[:1]
        for span in own[1:]:
            if span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        out.append(merged)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def near_duplicate_passages(
    df: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50, similarity: float = 0.8,
    n_hashes: int = 4,
) -> DataFrame:
    """(key, other, start, end): words start to end of a document are near-duplicates of a passage in ``other``.

    Passages of ``least_words`` words are compared, and the distinct five-word
    shingles of the two have a Jaccard similarity of ``similarity`` or more;
    passages that overlap are reported as one. Under each hash
    function a passage is linked to every smaller key that shares its smallest
    hash and holds a similar one amid other text. Copies of the same stretch are
    linked to the smallest key that holds it, which stands for them in all other
    links, so thousands of copies never give all pairs. Rows of equal key count as
    one document and are not compared with each other. Null and short texts and
    null keys have no passages; an empty table gives none.
    """
    checkpoint_dir(df.sparkSession)
    shortest = least_words - SHINGLE_WORDS + 1
    docs = df.select(col(key).alias("doc"), col(text).alias("text")).where("doc is not null")
    kind = docs.schema["doc"].dataType.simpleString()
    windows = docs.mapInArrow(_windows(n_hashes, shortest), f"doc {kind}, least bigint, content bigint, start int, end int")
    group = Window.partitionBy("least")
    shared = (
        windows.repartition("least")
        .withColumn("first", F.min("doc").over(Window.partitionBy("least", "content")))
        .withColumns({"low": F.min("doc").over(group), "high": F.max("doc").over(group)})
        .withColumn("differs", F.min("content").over(group) < F.max("content").over(group))
        .where("low < high")
    )
    # Equal surroundings need no comparison: the first document stands for all that hold them.
    other = F.when(F.col("doc") != F.col("first"), F.col("first"))
    places = (
        shared.where(other.isNotNull() | F.col("differs"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("least", "content", "start", "end", other.alias("other"))).alias("places"))
        .checkpoint()
    )
    copies = places.select("doc", F.inline("places")).where("other is not null").select(
        "doc", "other", "start", (F.col("end") + SHINGLE_WORDS - 1).alias("end")
    )
    compared = places.select("doc", F.filter("places", lambda p: p["other"].isNull()).alias("places"))
    similar = (
        docs.join(compared.where(F.size("places") > 0), "doc")
        .mapInArrow(_surroundings, f"least bigint, doc {kind}, start int, around binary")
        .repartition("least")
        .sortWithinPartitions("least", "doc")
        .mapInArrow(_compared(shortest, similarity), f"doc {kind}, other {kind}, start int, end int")
    )
    spans = copies.union(similar).groupBy("doc", "other").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    merged = F.arrow_udf(_merged, "array<struct<start:int,end:int>>")
    return (
        spans.select("doc", "other", F.inline(merged("spans")))
        .select("doc", "other", F.col("start").cast("long"), F.col("end").cast("long"))
        .toDF(key, "other", "start", "end")
    )
