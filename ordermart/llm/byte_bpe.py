"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

The vocabulary is a rank file: one base64 token and its rank per line. Texts
are cut by a split pattern, and each piece is merged on its own. The pieces of
a batch lie side by side in one linked list of tokens. Candidate merges wait
in a queue of one bucket of positions per rank, found through a bitmap of
non-empty buckets and a bitmap of its non-empty words. Each step merges the
whole bucket of the lowest rank, so the cost per merge does not depend on how
long a piece is.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORD_BITS = 256
BATCH_CHARS = 2_000_000
CACHED_UNITS, CACHED_CHARS = 300_000, 40
START = "\ud800"  # marks the first unit of a block, which has no blank before it; no valid text holds it
NO_RANK = np.iinfo(np.int32).max


class RankQueue:
    """Positions by rank; two find-first-set steps lead to the lowest rank that has any."""

    def __init__(self, n_ranks: int) -> None:
        self.buckets: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        self.words = [0] * (n_ranks // WORD_BITS + 1)
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.concatenate([ranks[:1] >= 0, ranks[1:] != ranks[:-1]]))
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            self.buckets[rank].append(positions[start:end])
            word = rank // WORD_BITS
            self.words[word] |= 1 << rank % WORD_BITS
            self.summary |= 1 << word

    def take_lowest(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions from left to right."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.summary &= self.summary - 1
        rank = word * WORD_BITS + (bits & -bits).bit_length() - 1
        found = self.buckets.pop(rank)
        positions = np.sort(np.concatenate(found))
        return rank, positions[np.concatenate([[True], positions[1:] != positions[:-1]])]

    def __bool__(self) -> bool:
        return self.summary != 0


def _beside_gap(unit: str) -> bool:
    """Whether a part between blanks is empty or starts or ends with white space."""
    return unit[:1].isspace() or unit in ("", START) or unit.rstrip(START)[-1].isspace()


class ByteBpe:
    """A trained vocabulary of byte strings: every token ranks after the parts it was merged from."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.n_ranks = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.first_ranks = np.full((self.byte_ids.max() + 1,) * 2, NO_RANK, np.int32)
        joined = {
            ranks[token[:i]] * self.n_ranks + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pair_keys = np.array(sorted(joined), np.int64)
        self.pair_ranks = np.array([joined[key] for key in self.pair_keys.tolist()], np.int32)
        pairs = [(token, rank) for token, rank in ranks.items() if len(token) == 2]
        self.first_ranks[tuple(self.byte_ids[[token[i] for token, _ in pairs]] for i in (0, 1))] = [r for _, r in pairs]
        self.pieces = regex.compile(pattern).findall
        self.cut = regex.compile(r"(?<=\S) (?=\S)")
        self.cache: dict[str, bytes] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = np.where((left < 0) | (right < 0), -1, left * self.n_ranks + right)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece: the lowest-ranked pair merges first, the leftmost among equals.

        A gap of id -1 after each piece keeps tokens from merging across pieces.
        """
        ends = np.cumsum([len(piece) + 1 for piece in pieces])
        n = int(ends[-1])
        token = np.full(n + 1, -1, np.int64)
        inside = np.ones(n, bool)
        inside[ends - 1] = False
        token[:n][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        pair = np.full(n + 1, NO_RANK, np.int32)
        inner = np.flatnonzero(inside[:-1] & inside[1:])
        pair[inner] = self.first_ranks[token[inner], token[inner + 1]]
        queue = RankQueue(self.n_ranks)
        waiting = np.flatnonzero(pair < NO_RANK)
        queue.push(pair[waiting], waiting)
        while queue:
            rank, at = queue.take_lowest()
            at = at[pair[at] == rank]  # others are stale: one of their tokens was merged meanwhile
            if len(at) > 1:
                # In a run of overlapping pairs every second one merges, from the left.
                free = np.concatenate([[True], after[at[:-1]] != at[1:]])
                if not free.all():
                    order = np.arange(len(at))
                    at = at[(order - np.maximum.accumulate(np.where(free, order, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            after[at], before[beyond], token[at] = beyond, at, rank
            token[gone], pair[gone] = -2, NO_RANK
            changed = np.concatenate([at, np.maximum(before[at], 0)])
            pair[changed] = new = self._pair_ranks(token[changed], token[after[changed]])
            queue.push(new[new < NO_RANK], changed[new < NO_RANK])
        left = token[:n] != -2
        ids = token[:n][left]
        cuts = np.flatnonzero(ids == -1).tolist()
        data = ids.astype("<i4").tobytes()
        return [data[4 * start : 4 * end] for start, end in zip([0, *(c + 1 for c in cuts[:-1])], cuts, strict=True)]

    def blocks(self, text: str) -> Iterator[str]:
        """Parts of a long text, cut at single blanks between words."""
        start = 0
        while len(text) - start > BATCH_CHARS and (found := self.cut.search(text, start + BATCH_CHARS)):
            yield text[start : found.start()]
            start = found.start()
        yield text[start:]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of every text as packed little-endian 32-bit integers."""
        parts: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for text in texts:
            for block in self.blocks(text):
                first, *rest = block.split(" ")
                waiting.append((len(parts), [first + START, *rest]))
                size += len(block)
            parts.append([])
            if size >= BATCH_CHARS:
                self._finish(waiting, parts)
                waiting, size = [], 0
        self._finish(waiting, parts)
        return [b"".join(part) for part in parts]

    def _finish(self, waiting: list[tuple[int, list[str]]], parts: list[list[bytes]]) -> None:
        """Encode the units not seen before, then look all of them up.

        A piece starts at every single blank between words, so the parts between
        such blanks are encoded one by one. Blocks with wider gaps are split anew.
        """
        units = set().union(*(found for _, found in waiting))
        new = units - self.cache.keys()
        beside_gaps = set(filter(_beside_gap, new))
        if beside_gaps:
            for i, (at, found) in enumerate(waiting):
                if not beside_gaps.isdisjoint(found):
                    first, *rest = self.cut.split(" ".join(found).replace(START, "", 1))
                    waiting[i] = at, [first + START, *rest]
            units = set().union(*(found for _, found in waiting))
            new = units - self.cache.keys()
        if len(self.cache) + len(new) > CACHED_UNITS:  # keep what is in use
            self.cache = {unit: self.cache[unit] for unit in units - new}
        self._learn(list(new))
        for at, found in waiting:
            parts[at].append(b"".join(map(self.cache.__getitem__, found)))
        for unit in new:
            if len(unit) > CACHED_CHARS or _beside_gap(unit):
                del self.cache[unit]

    def _learn(self, units: list[str]) -> None:
        pieces = [self.pieces(unit[:-1] if unit.endswith(START) else " " + unit) for unit in units]
        distinct = list(set(chain.from_iterable(pieces)))
        ids = dict(zip(distinct, self.merge([piece.encode() for piece in distinct]), strict=True)) if distinct else {}
        self.cache.update((unit, b"".join(map(ids.__getitem__, own))) for unit, own in zip(units, pieces, strict=True))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load(rank_file: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """Read a rank file by a path that every machine can open."""
    files, path = pafs.FileSystem.from_uri(rank_file)
    with files.open_input_stream(path) as stream:
        lines = [line.split() for line in stream.read().splitlines() if line]
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in lines}, pattern)


def encoded(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array of int) of each text; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load(rank_file, pattern)
        parts = bpe.encode(t.as_py() or "" for t in texts)
        ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
        values = pa.array(np.frombuffer(b"".join(parts), "<i4"))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    # Declared as non-deterministic so that Spark runs it once, however often the ids are used.
    return encode.asNondeterministic()(text)


def decoded(ids: Column, rank_file: str) -> Column:
    """The bytes that each array of token ids stands for; a null array gives none."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        bpe = load(rank_file)
        return pa.array([bpe.decode(r.values.to_numpy().tolist()) if r.is_valid else b"" for r in rows], pa.binary())

    return decode(ids)
