"""Fill-in-the-middle rearrangement of training texts.

A text is cut into prefix, middle and suffix, and the middle moves to the end,
so that a model learns to fill gaps. Cuts fall between units: a run of ASCII
letters, or any other single character. A Fenwick tree over fixed blocks of
the text holds how many units and characters each block begins; descending it
finds the block of a cut in a logarithmic number of steps, and only that block
is searched for the place itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import col, packed, unpacked

BLOCK_BYTES = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

MADE = pa.struct(
    [
        ("output", pa.string()),
        ("form", pa.string()),
        ("n_units", pa.int64()),
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
    ]
)
MADE_SQL = "struct<output:string,form:string,n_units:bigint,prefix_chars:bigint,middle_chars:bigint>"

_IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_IS_FIRST_BYTE = np.arange(256) & 0xC0 != 0x80


class UnitIndex:
    """Finds the n-th unit of a UTF-8 text."""

    def __init__(self, text: bytes) -> None:
        data = np.frombuffer(text, np.uint8)
        letter, first = _IS_LETTER[data], _IS_FIRST_BYTE[data]
        self.begins = first.copy()
        self.begins[1:] &= ~(letter[1:] & letter[:-1])
        n_blocks = -(-len(data) // BLOCK_BYTES)
        edges = np.arange(n_blocks) * BLOCK_BYTES
        counts = np.stack([np.add.reduceat(x, edges, dtype=np.int64) for x in (self.begins, first)], axis=1)
        self.n_units, self.n_chars = counts.sum(axis=0).tolist()
        self.first, self.n_bytes = first, len(data)
        # Node i of the tree sums up the blocks (i - lowest bit of i, i].
        total = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])
        node = np.arange(n_blocks + 1)
        self.tree = (total - total[node - (node & -node)]).tolist()

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the text before unit number ``units``, counted from 0."""
        if units == self.n_units:
            return self.n_bytes, self.n_chars
        block, chars, left = 0, 0, units
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step][0] <= left:
                block += step
                left -= self.tree[block][0]
                chars += self.tree[block][1]
            step >>= 1
        start = block * BLOCK_BYTES
        place = int(np.flatnonzero(self.begins[start : start + BLOCK_BYTES])[left])
        return start + place, chars + int(np.count_nonzero(self.first[start : start + place]))


def rearranged(text: str | None, key: str | None, seed: int, plain_percent: int, spm_percent: int) -> dict:
    """The output for one text; all draws come from the hash of the seed and the key."""
    data = (text or "").encode()
    digest = hashlib.sha256(f"{seed}:{key or ''}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    index = UnitIndex(data) if data else None
    n = index.n_units if index else 0
    if not data or any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain_percent:
        return {"output": text or "", "form": PLAIN, "n_units": n, "prefix_chars": None, "middle_chars": None}
    (a, a_chars), (b, b_chars) = (index.cut(units) for units in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = (part.decode() for part in (data[:a], data[a:b], data[b:]))
    if draws[3] % 100 < spm_percent:
        form, output = SPM, (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, output = PSM, (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return {
        "output": "".join(output), "form": form, "n_units": n, "prefix_chars": a_chars, "middle_chars": b_chars - a_chars,
    }


def fill_in_middle(
    df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20
) -> DataFrame:
    """Add output, form, n_units, prefix_chars and middle_chars to every row.

    ``plain_percent`` of the texts stay as they are, and of the others
    ``spm_percent`` begin with the suffix (form ``spm``) instead of the prefix
    (``psm``). A null or empty text gives an empty plain one, and a text that
    holds one of the three marks stays plain, so every output can be undone.
    Rows of equal key are cut by equal draws; a null key draws like an empty
    one. Columns of the five names are replaced; an empty table stays empty.
    """

    @F.arrow_udf(MADE_SQL)
    def make(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = zip(texts, keys, strict=True)
        return pa.array([rearranged(t.as_py(), k.as_py(), seed, plain_percent, spm_percent) for t, k in rows], MADE)

    made = packed(df, text=col(text), key=col(key).cast("string")).withColumn("made", make("text", "key"))
    return unpacked(made, **{field.name: F.col(f"made.{field.name}") for field in MADE})


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made an output of this form."""
    parts = F.split(F.substr(output, F.lit(len(PREFIX) + 1)), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, middle = (F.get(parts, F.lit(i)) for i in range(3))
    return F.when(form == PSM, F.concat(first, middle, second)).when(form == SPM, F.concat(second, middle, first)).otherwise(output)
