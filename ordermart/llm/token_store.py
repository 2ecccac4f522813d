"""Token ids in binary shards with a minimal perfect hash index.

A store is a folder:

- ``keys/``: a Parquet table (key, hash, shard, file, shard_ids), one row per document in key order;
- ``shards/*.ids``: the token ids of a shard's documents, little-endian, nothing else; two bytes
  each if the vocabulary allows it, else four;
- ``shards/*.idx``: the shard's index.

The index maps a key to the place of its ids in constant time and stores no
keys: a minimal perfect hash gives each key its own slot, and the slot holds a
fingerprint of the key, the first id and the number of ids. A key that is not
in the shard is recognised by its fingerprint.
"""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.columns import col

BATCH_BYTES = 2_000_000
CACHED_WORDS, CACHED_BYTES = 600_000, 40
JOINED_WORDS = 500
PUNCTUATION = string.punctuation.encode()
READ_BYTES = 16_000_000


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A different 64-bit hash of each key for each seed."""
    x = keys ^ np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Distinct 64-bit keys to 0..n-1, in levels of bits.

    A level has two bits for each key left. Keys that are alone on their bit
    stay there, the others go on to the next level. A key's number is the count
    of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        sizes = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.before = [start + np.cumsum(level) - 1 for start, level in zip(sizes, levels)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = _mix(keys, len(levels)) % np.uint64(2 * len(keys))
            counts = np.bincount(at.astype(np.int64), minlength=2 * len(keys))
            levels.append(counts == 1)
            keys = keys[counts[at.astype(np.int64)] > 1]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys; an unknown key gets any slot, or -1."""
        slots = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for number, (level, before) in enumerate(zip(self.levels, self.before, strict=True)):
            at = (_mix(keys[left], number) % np.uint64(len(level))).astype(np.int64)
            here = level[at]
            slots[left[here]] = before[at[here]]
            left = left[~here]
        return slots


class ShardIndex:
    """Fingerprint, first id and number of ids in the slot of every key."""

    def __init__(
        self, hashed: PerfectHash, prints: np.ndarray, starts: np.ndarray, counts: np.ndarray, id_bytes: int
    ) -> None:
        self.hashed, self.prints, self.starts, self.counts, self.id_bytes = hashed, prints, starts, counts, id_bytes

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, id_bytes: int) -> ShardIndex:
        hashed = PerfectHash.build(keys)
        order = np.argsort(hashed(keys))
        starts = np.cumsum(counts) - counts
        return cls(hashed, _mix(keys[order], 1 << 20).astype(np.uint32), starts[order], counts[order], id_bytes)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First id and number of ids of each key, (-1, 0) for one that is not in the shard."""
        slots = self.hashed(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == _mix(keys[known], 1 << 20).astype(np.uint32)
        return np.where(known, self.starts[slots], -1), np.where(known, self.counts[slots], 0)

    def to_bytes(self) -> bytes:
        head = np.array([self.id_bytes, len(self.hashed.levels), len(self.prints), *map(len, self.hashed.levels)], "<u8")
        bits = [np.packbits(level) for level in self.hashed.levels]
        body = [self.prints.astype("<u4"), self.starts.astype("<u8"), self.counts.astype("<u8")]
        return b"".join(part.tobytes() for part in [head, *bits, *body])

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        id_bytes, n_levels, n = np.frombuffer(data, "<u8", 3).tolist()
        sizes = np.frombuffer(data, "<u8", n_levels, 24).tolist()
        at, levels = 24 + 8 * n_levels, []
        for size in sizes:
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size).astype(bool))
            at += -(-size // 8)
        prints = np.frombuffer(data, "<u4", n, at)
        starts, counts = (np.frombuffer(data, "<u8", n, at + 4 * n + 8 * n * i).astype(np.int64) for i in (0, 1))
        return cls(PerfectHash(levels), prints, starts, counts, id_bytes)


class WordEncoder:
    """A tokenizer whose pieces never cross white space, so each word is encoded once and looked up after."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        files, path = pafs.FileSystem.from_uri(tokenizer_file)
        with files.open_input_stream(path) as stream:
            self.tokenizer = Tokenizer.from_str(stream.read().decode())
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Packed little-endian ids of every text, without special tokens."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + BATCH_BYTES, "right")))
            yield from self._encode_part(texts[first:last])
            first = last

    def _encode_part(self, texts: pa.Array) -> Iterator[bytes]:
        # The tokenizer lower-cases; doing it here for A-Z saves entries. Special tokens are told apart by case.
        special = pc.match_substring(texts, "<|")
        words = pc.ascii_split_whitespace(pc.if_else(special, texts, pc.ascii_lower(texts)))
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
        numbered = words.flatten().cast(pa.binary()).dictionary_encode()
        # Each distinct word is looked up once; its ids are then copied to all its places together.
        found = self._known(numbered.dictionary.to_pylist())
        sizes = np.array([len(ids) for ids in found], np.int64) // np.dtype(self.width).itemsize
        starts, places = np.cumsum(sizes) - sizes, numbered.indices.to_numpy()
        counts = sizes[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        source = np.repeat(starts[places] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), self.width)[source]
        cuts = ends[offsets].tolist()
        yield from (ids[i:j].tobytes() for i, j in zip(cuts, cuts[1:]))

    def _known(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of distinct words."""
        new = {word for word in words if word not in self.cache}
        if len(self.cache) + len(new) > CACHED_WORDS:  # keep what is in use
            self.cache = {word: self.cache[word] for word in words if word not in new}
        # Punctuation after an ASCII letter, up to the end of the word, is encoded apart from what is before it.
        ended = {}
        for word in new:
            head = word.rstrip(PUNCTUATION)
            if len(head) < len(word) and head[-1:].isalpha() and b"<|" not in word:
                ended[word] = head, word[len(head) :]
        self._learn(new.difference(ended).union(*ended.values()) - self.cache.keys())
        self.cache.update((word, self.cache[head] + self.cache[tail]) for word, (head, tail) in ended.items())
        found = [self.cache[word] for word in words]
        for word in new:
            if len(word) > CACHED_BYTES:
                del self.cache[word]
                self.cache.pop(ended.get(word, (word,))[0], None)
        return found

    def _learn(self, words: set[bytes]) -> None:
        """Encodes new words; those of letters alone many at a time, told apart by the tokens that end a word."""
        plain, new = [], []
        for word in words:
            text = word.decode()
            (plain if text.isalpha() else new).append((word, text))
        for start in range(0, len(plain), 10_000):
            parts = [plain[i : i + JOINED_WORDS] for i in range(start, min(start + 10_000, len(plain)), JOINED_WORDS)]
            joined = [" ".join(text for _, text in part) for part in parts]
            for part, found in zip(parts, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
                ids = np.array(found.ids, self.width)
                ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize
                if len(ends) != len(part):  # some letters fall apart when they are normalised
                    new += part
                    continue
                data, ends = ids.tobytes(), ends.tolist()
                self.cache.update((word, data[a:b]) for (word, _), a, b in zip(part, [0, *ends], ends))
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            found = self.tokenizer.encode_batch_fast([text for _, text in part], add_special_tokens=False)
            self.cache.update((word, np.array(e.ids, self.width).tobytes()) for (word, _), e in zip(part, found, strict=True))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_store(
    df: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text",
    n_shards: int | None = None,
) -> None:
    """Encode every text, close it with ``end_id`` and store the ids in ascending key order.

    ``folder`` is a new folder that every executor can write to. Each attempt
    of a task writes files of its own, and only those of the attempt that
    succeeds enter ``keys/``, so lost executors leave no wrong data. Null texts
    are stored as empty ones. Rows of equal key stay side by side in the order
    of their texts; null keys come first. An empty table gives an empty store.
    """
    spark = df.sparkSession
    n = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = df.select(col(key).alias("key"), F.coalesce(col(text), F.lit("")).alias("text"))
    ordered = named.repartitionByRange(n, "key").sortWithinPartitions("key", "text")
    schema = f"key {named.schema['key'].dataType.simpleString()}, hash bigint, shard int, file string, shard_ids bigint"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        files, path = pafs.FileSystem.from_uri(f"{folder}/shards")
        files.create_dir(path, recursive=True)
        keys, hashes, counts = [], [], []
        encoder = _encoder(tokenizer_file)
        end = np.array([end_id], encoder.width).tobytes()
        with files.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                for ids in encoder.encode(batch["text"]):
                    out.write(ids + end)
                    counts.append(len(ids) // len(end) + 1)
                keys.append(batch["key"])
                hashes.append(batch["hash"].to_numpy())
        if not counts:
            return
        own = _tell_apart(np.concatenate(hashes))
        with files.open_output_stream(f"{path}/{name}.idx") as out:
            out.write(ShardIndex.build(own, np.array(counts), len(end)).to_bytes())
        total, start = sum(counts), 0
        for part in keys:
            own_part = own[start : start + len(part)].view(np.int64)
            start += len(part)
            same = [pa.array([value] * len(part), kind) for value, kind in ((shard, pa.int32()), (name, pa.string()), (total, pa.int64()))]
            yield pa.RecordBatch.from_arrays([part, pa.array(own_part), *same], ["key", "hash", "shard", "file", "shard_ids"])

    ordered.withColumn("hash", F.xxhash64("key")).mapInArrow(write, schema).write.parquet(f"{folder}/keys")


def _tell_apart(hashes: np.ndarray) -> np.ndarray:
    """Hashes of sorted keys, with the second and later rows of an equal key hashed anew by their number."""
    keys = hashes.view(np.uint64)
    places = np.arange(len(keys))
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    nth = places - np.maximum.accumulate(np.where(first, places, 0))
    return np.where(nth > 0, _mix(keys + nth.astype(np.uint64), 1 << 21), keys)


def read_store(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """(key, start, ids) of the documents in a store, found through the index.

    ``start`` counts the ids of all documents before; ``ids`` are packed
    little-endian unsigned 32-bit integers. ``keys``, a table with a column
    ``key``, selects documents; without it all are read.
    """
    stored = spark.read.parquet(f"{folder}/keys")
    shards = stored.groupBy("shard").agg(F.max("shard_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    wanted = stored if keys is None else stored.join(keys.select("key").distinct(), "key", "left_semi")
    schema = f"key {stored.schema['key'].dataType.simpleString()}, start bigint, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pafs.FileSystem.from_uri(f"{folder}/shards")
        opened, index, ids = None, None, None
        for batch in batches:
            names = batch["file"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if names[a] != opened:
                    opened = names[a]
                    with files.open_input_file(f"{path}/{opened}.idx") as stream:
                        index = ShardIndex.from_bytes(stream.read())
                    ids = files.open_input_file(f"{path}/{opened}.ids")
                starts, counts = index.find(batch["hash"].to_numpy()[a:b].view(np.uint64))
                for c, found in _read_runs(ids, starts, counts, index.id_bytes):
                    part = slice(a + c, a + c + len(found))
                    start = batch["shard_start"].to_numpy()[part] + starts[c : c + len(found)]
                    yield pa.RecordBatch.from_arrays(
                        [batch["key"][part], pa.array(start), pa.array(found, pa.binary())], ["key", "start", "ids"]
                    )

    # One row per shard, the number of tasks that wrote the store, is small enough to broadcast.
    placed = wanted.join(F.broadcast(shards), "shard").select("key", "hash", "file", "shard_start")
    return placed.mapInArrow(read, schema)


def _read_runs(
    ids: pa.NativeFile, starts: np.ndarray, counts: np.ndarray, id_bytes: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Ids of documents as 32-bit integers, with one read for neighbours that lie side by side."""
    first = 0
    while first < len(starts):
        last, size = first + 1, 4 * int(counts[first])
        while last < len(starts) and starts[last] == starts[last - 1] + counts[last - 1] and size < READ_BYTES:
            size += 4 * int(counts[last])
            last += 1
        read = ids.read_at(size * id_bytes // 4, id_bytes * int(starts[first]))
        data = np.frombuffer(read, f"<u{id_bytes}").astype("<u4").tobytes()
        ends = 4 * np.cumsum(counts[first:last])
        yield first, [data[end - 4 * n : end] for end, n in zip(ends.tolist(), counts[first:last].tolist())]
        first = last
