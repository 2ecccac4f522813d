"""Clustering, MinHash groups and fill-in-the-middle against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from ordermart.llm import centroid_clustering, fill_in_middle, minhash_dedup

MARKED = "a <S> in the text"
TEXTS = [None, "", " \n ", "x", "héllo wörld\n日本 ab12cd", "ab" * 1500 + " é" * 900 + " end", MARKED, "word " * 700, "same", "same"]


def _vectors(n: int) -> list[tuple]:
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.5, 0.25, 1.0]) + rng.random() * (i % 3) for _ in range(4)], "x") for i in range(n)]
    odd = [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [1.0, float("nan"), 1.0, 1.0], [float("inf")] * 4]
    return rows + rows[:5] + [(n + i, v, "x") for i, v in enumerate(odd)] + [(None, [0.0] * 4, None)]


def test_clusters_equal_brute_force(spark):
    rows = _vectors(200)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    got = centroid_clustering.cluster_vectors(df, dims=4, n_clusters=6, rounds=2, scale=8)
    kept = [(i, v) for i, v, _ in rows if v and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    points = np.floor(np.array([v for _, v in kept]) * 8).astype(np.int64)

    def rank(j: int) -> tuple:
        key = "" if kept[j][0] is None else kept[j][0]
        return hashlib.sha256(f"1:{key}".encode()).hexdigest(), kept[j][1]

    centroids = points[sorted(range(len(kept)), key=rank)[:6]].copy()
    for turn in range(3):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        label = distances.argmin(axis=1)
        for k in set(label.tolist()) if turn < 2 else ():
            centroids[k] = points[label == k].sum(axis=0) // (label == k).sum()
    least = distances.min(axis=1)
    want = [
        (kept[j][0], k, int(least[j]), int(least[label == k].sum()), int(least.sum()), centroids[k].tolist())
        for j, k in enumerate(label.tolist())
    ]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_no_vectors_no_clusters(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroid_clustering.cluster_vectors(df).count() == 0


def test_the_search_stops_early_and_keeps_ties():
    rng = np.random.default_rng(3)
    centroids = np.concatenate([rng.integers(-50, 50, (300, 2)), [[7, 7], [7, 7]]])
    points = np.concatenate([centroids[:50], rng.integers(-60, 60, (500, 2)), [[7, 7]]])
    label, distance = centroid_clustering.SortedCentroids(centroids).nearest(points)
    exact = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (label == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def _edited(words: list[str], n: int, rng: random.Random) -> str:
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"new{rng.random()}"
    return " ".join(words)


def _components(texts: list[str | None], keys: list, percent: int) -> list[tuple]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    names = {p: min((k for k, q in zip(keys, part) if q == p and k is not None), default=None) for p in part}
    return [(k, len(s), names[p] if s else k) for k, s, p in zip(keys, sets, part)]


@pytest.mark.parametrize("block_bytes", [minhash_dedup.BLOCK_BYTES, 2000])
def test_similar_documents_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(minhash_dedup, "BLOCK_BYTES", block_bytes)
    rng = random.Random(11)
    texts = ["", None, " \n", "one two", "One\ttwo", "one two three", "a a a a a", "a a a a"]
    for group in range(8):
        words = [f"w{group}x{i}" for i in range(150)]
        texts += [_edited(words, n, rng) for n in (0, 0, 1, 2, 3, 4, 5, 6, 8, 12)]
    # A chain whose ends are unlike each other.
    chain = [f"c{i}" for i in range(160)]
    texts += [" ".join(chain[i : i + 120]) for i in range(0, 40, 5)]
    keys = [None if i == 12 else i // 2 if i % 10 == 9 else i for i in range(len(texts))]
    df = spark.createDataFrame(list(zip(keys, texts, keys)), "doc_id long, text string, component long")
    got = [tuple(r) for r in minhash_dedup.near_duplicates(df).collect()]
    assert sorted(got, key=repr) == sorted(_components(texts, keys, 85), key=repr)
    assert minhash_dedup.near_duplicates(df.limit(0)).count() == 0


def test_similar_pairs_are_rarely_pruned():
    rng = np.random.default_rng(1)
    needed = minhash_dedup.least_matches(0.85, 1e-6)
    agree = np.cumsum(rng.random((100_000, 100)) < 0.85, axis=1)[:, 19::20]
    assert (agree >= needed).all(axis=1).mean() > 0.9999
    unlike = np.cumsum(rng.random((100_000, 100)) < 0.4, axis=1)[:, 19::20]
    assert (unlike >= needed).all(axis=1).mean() < 0.001


def test_middles_move_and_can_be_put_back(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 4)], "doc_id long, text string, output string")
    made = fill_in_middle.fill_in_middle(df)
    assert made.columns == ["doc_id", "text", "output", "form", "n_units", "prefix_chars", "middle_chars"]
    rows = made.withColumn("back", fill_in_middle.restored(made.output, made.form)).collect()
    forms = set()
    for r in rows:
        text = r.text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(draw % (len(units) + 1) for draw in h[:2])
        prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
        forms.add(r.form)
        assert (r.back, r.n_units) == (text, len(units))
        if not text or text == MARKED or h[2] % 100 >= 90:
            assert (r.form, r.output, r.prefix_chars) == ("plain", text, None)
        else:
            assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
            spm = h[3] % 100 < 20
            assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(df.limit(0)).count() == 0
