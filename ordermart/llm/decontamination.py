"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark questions and answers are cut into windows of consecutive words.
All windows go into one automaton, and each document is scanned once, as long
as the automaton fits into memory; beyond that there are several. Matches are reported as word counts, as the
benchmark items they belong to, and as spans of the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import col, packed, unpacked
from ordermart.session import checkpoint_dir

WINDOW_WORDS = 13
# Bytes that belong to words: digits, letters and everything outside ASCII. A-Z are lower-cased, the rest separates.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
# An item is cut into pieces of so many windows, so that a long one can be dealt over several automata.
PIECE_WINDOWS = 1000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", SPANS),
        ("runs", SPANS),
    ]
)
SPANS_SQL = "array<struct<start:int,end:int>>"
FOUND_SQL = f"struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:{SPANS_SQL},runs:{SPANS_SQL}>"


def _padded(words: list[bytes]) -> str:
    """Words between single blanks, as one character per byte, so that matches start and end at words."""
    return b"".join((b" ", b" ".join(words), b" ")).decode("latin-1")


def _words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton | None:
    """Every distinct window with its number of words and the items that hold it."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            part = words[at : at + window]
            windows.setdefault(_padded(part), (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for text, found in windows.items():
        automaton.add_word(text, found)
    if not windows:
        return None
    automaton.make_automaton()
    return automaton


def _scan(text: str, automaton: ahocorasick.Automaton | None, earlier: dict | None) -> dict:
    """Matches in one text, together with those of an earlier scan for other windows; ``runs`` counts in words."""
    words = _words(text)
    matches = list(automaton.iter(_padded(words))) if words and automaton else []
    if not matches:
        return earlier or {"n_words": len(words), "n_hit": 0, "items": [], "spans": [], "runs": []}
    # The blank after word k stands at ends[k] of the padded text.
    ends = np.cumsum([len(word) + 1 for word in words])
    edges = np.zeros(len(words) + 1, np.int64)
    items = set(earlier["items"]) if earlier else set()
    for run in earlier["runs"] if earlier else []:
        edges[run["start"]] += 1
        edges[run["end"]] -= 1
    for (_, (length, names)), last in zip(matches, np.searchsorted(ends, [end for end, _ in matches]), strict=True):
        edges[last - length + 1] += 1
        edges[last + 1] -= 1
        items |= names
    hit = np.cumsum(edges[:-1]) > 0
    runs = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
    places = [m.span() for m in WORD.finditer(text)]
    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs]
    return {
        "n_words": len(words),
        "n_hit": int(hit.sum()),
        "items": sorted(items),
        "spans": spans,
        "runs": [{"start": a, "end": b} for a, b in runs.tolist()],
    }


def _pieces(benchmark: DataFrame, window: int) -> DataFrame:
    """(id, piece): the words of every item, in overlapping pieces that hold each of its windows once."""
    words = benchmark.select("id", F.regexp_extract_all("text", F.lit(WORD.pattern), F.lit(0)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(PIECE_WINDOWS))
    return words.select("id", "words", F.explode(starts).alias("at")).select(
        "id", F.array_join(F.slice("words", F.col("at") + 1, PIECE_WINDOWS + window - 1), " ").alias("piece")
    )


def find_benchmark_text(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Add n_words, n_hit, items and spans to every row.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``items`` holds the benchmark ids found, sorted, and ``spans`` the matched
    stretches as character offsets of the original text. An item of fewer than
    ``window`` words is one window; an item or text without words, or a null
    one, matches nothing. Columns of the four names are replaced.

    One automaton takes about ``part_chars`` characters of benchmark text, some
    500 MB in every Python worker. A larger benchmark is dealt over several,
    and the texts are scanned for one after the other, with a checkpoint
    between them; the results are the same.
    """
    items = benchmark.select(col(item_id).cast("string").alias("id"), col(item_text).alias("text")).dropna().distinct()
    pieces = _pieces(items, window)
    size = pieces.agg(F.sum(F.length("piece"))).first()[0] or 0
    n_parts = max(1, -(-size // part_chars))
    part = F.pmod(F.xxhash64("id", "piece"), F.lit(n_parts))
    found = packed(df, text=col(text), found=F.lit(None).cast(FOUND_SQL))
    for number in range(n_parts):
        if number:
            checkpoint_dir(df.sparkSession)
            found = found.checkpoint()
        own = tuple(sorted((r.id, r.piece) for r in pieces.where(part == number).collect()))
        found = found.withColumn("found", _scanner(df.sparkSession.sparkContext.broadcast(own), window)("text", "found"))
    return unpacked(found, **{name: F.col(f"found.{name}") for name in ("n_words", "n_hit", "items", "spans")})


def _scanner(sent: Broadcast, window: int):
    @F.arrow_udf(FOUND_SQL)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        automaton = _automaton(sent.value, window)
        return pa.array(
            [_scan(t.as_py() or "", automaton, e.as_py()) for t, e in zip(texts, earlier, strict=True)], FOUND
        )

    return scan


def contaminated(one_in: int = 20) -> Column:
    """True for a row of ``find_benchmark_text`` of whose words at least one in ``one_in`` matched."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))
