"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from ordermart.llm import (
    byte_bpe, decontamination, jobs, line_dedup, quality_rules, sharding, simhash_dedup, substring_dedup, suffix_dedup,
    token_store, url_filters,
)

PROSE = " ".join(f"the word{i} of {i * 7919 % 1000}" for i in range(60))
# Made-up documents: null, empty and blank texts, copies, ties, wide gaps and non-ASCII text.
TEXTS = [
    None, "", " \n ", PROSE, PROSE, "intro " + PROSE + " outro", "É aa  aa\n\n\taaaa 's x\x1cy 日本", "one\ntwo\nthree\nfour",
    "zero\none\ntwo\nthree\nfour", "aaaa" * 100,
]


@pytest.fixture(scope="module")
def docs(spark):
    # ``row`` and ``text_`` clash with working names.
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, shard int")


def test_url_rules_and_classifier(spark):
    urls = [(1, "https://A.example.org/en/1?x"), (2, None), (3, "http://best-casino-bets.test/en/4"), (4, "no scheme")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    rules = [url_filters.UrlRule("allow", "org/"), url_filters.UrlRule("block", "example.org/en/1")]
    model = url_filters.train(url_filters.labelled_urls(spark))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge(pages, model, rules).collect()}
    assert got[1] == ("a.example.org", "/en/1", "example.org/en/1", "block")
    assert got[2][:3] == got[4][:3] == ("", "", None)
    assert got[3][3] == "block"


def test_shards_are_balanced_and_positions_gapless(spark, tmp_path):
    rows = spark.range(2000).selectExpr("id", "id % 97 + 1 AS size")
    sizes, counts = sharding.slot_loads(rows, ["id"], rows["size"], 256)
    slot_map = sharding.SlotMap.first(4, 256).rebalanced(sizes)
    sharding.save_map(spark, slot_map, str(tmp_path))
    assert sharding.load_map(spark, str(tmp_path)) == slot_map
    placed = sharding.assign(rows, ["id"], slot_map, counts).collect()
    loads = Counter()
    for r in placed:
        loads[r.shard] += r.size
    assert max(loads.values()) - min(loads.values()) < 100
    for shard in range(4):
        places = sorted(r.position for r in placed if r.shard == shard)
        assert places == list(range(len(places)))


def test_sharded_documents_can_be_looked_up(spark, docs, tmp_path):
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    placed = jobs.shard_documents(spark, str(tmp_path), str(tmp_path / "slots")).collect()
    stored = sharding.load_map(spark, str(tmp_path / "slots"))
    assert len(placed) == len(TEXTS) and all(r.shard == stored.shards[r.virtual_slot] for r in placed)
    again = jobs.shard_documents(spark, str(tmp_path), str(tmp_path / "slots")).collect()
    assert sorted(again) == sorted(placed) and sharding.load_map(spark, str(tmp_path / "slots")) == stored


def test_stored_slot_map_is_edited_for_new_loads(spark, tmp_path):
    folder, sizes = str(tmp_path / "slots"), [1 + slot % 7 for slot in range(64)]
    first = sharding.rebalance_stored(spark, folder, sizes, 4)
    grown = sharding.rebalance_stored(spark, folder, sizes, 5)
    assert (grown.version, grown.n_shards) == (first.version + 1, 5)
    moved = [new for old, new in zip(first.shards, grown.shards, strict=True) if old != new]
    assert moved.count(4) == grown.shards.count(4) > 0 and len(moved) < 32
    loads = [sum(size for size, shard in zip(sizes, grown.shards, strict=True) if shard == n) for n in range(5)]
    assert max(loads) - min(loads) <= 2
    assert sharding.load_map(spark, folder, first.version) == first


def test_byte_bpe_equals_the_reference_encoder(docs):
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = docs.withColumn("ids", byte_bpe.encoded(docs.text, path))
    for r in rows.withColumn("back", byte_bpe.decoded(rows.ids, path)).collect():
        assert r.ids == known.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_later_windows_of_three_lines_go(docs):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert len(got) == len(TEXTS) and got[0].text is None
    assert got[7].text == TEXTS[7]
    assert (got[8].text, got[8].n_removed_lines, got[8].row) == ("zero", 4, "x")
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_near_duplicate_passages(docs):
    found = substring_dedup.near_duplicate_passages(docs).collect()
    assert {(r.doc_id, r.other) for r in found} == {(4, 3), (5, 3)}


def test_exact_passage_is_found_behind_earlier_variants(spark):
    # Made-up passages: ten variants with two words changed come before each exact pair.
    rows = []
    for n in range(20):
        words = [f"w{n}x{i}" for i in range(52)]
        for k in range(10):
            variant = list(words)
            variant[4 * k + 5] = variant[(4 * k + 25) % 52] = f"other{k}"
            rows.append((100 * n + k, " ".join(variant)))
        rows += [(100 * n + 50, " ".join(words)), (100 * n + 51, " ".join(words))]
    found = substring_dedup.near_duplicate_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {(r.doc_id, r.other): (r.start, r.end) for r in found}
    assert all(pairs.get((100 * n + 51, 100 * n + 50)) == (0, 52) for n in range(20))


def test_passage_is_linked_to_every_similar_one(spark):
    # Made-up passages: the third text is similar to both before it, which are less similar to each other.
    words = [f"w{i}" for i in range(50)]
    texts = [["x", *words[1:]], [*words[:49], "y"], words]
    hashes = [substring_dedup.shingled(" ".join(text))[0].astype(np.uint32) for text in texts]
    found = {(i, j) for i, j, _ in substring_dedup.similar_passages([1, 2, 3], hashes, 46, 0.8)}
    assert found == {(1, 0), (2, 0), (2, 1)}
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    linked = {(r.doc_id, r.other) for r in substring_dedup.near_duplicate_passages(table).collect()}
    assert linked == {(1, 0), (2, 0), (2, 1)}


def test_passages_with_moved_words_against_brute_force():
    # Made-up shingles: one stretch in which single places are left out, added, changed or moved.
    pick, shortest, texts = random.Random(3), 10, []
    for n in range(40):
        text = list(range(19))
        for k in range(n % 4):
            at = pick.randrange(len(text))
            text[at : at + pick.randrange(2)] = [1000 * n + k + 100] * pick.randrange(2)
        turn = pick.choice([0, 0, 5])
        texts.append(np.array(text[turn:] + text[:turn], np.uint32))
    passages = [[set(t[a : a + shortest].tolist()) for a in range(len(t) - shortest + 1)] for t in texts]
    docs = [n // 2 for n in range(40)]
    wanted = {
        (i, j, a)
        for i in range(40)
        for j in range(i)
        if docs[j] < docs[i]
        for a, own in enumerate(passages[i])
        if any(len(own & other) >= 0.8 * len(own | other) for other in passages[j])
    }
    found = substring_dedup.similar_passages(docs, texts, shortest, 0.8)
    assert {(i, j, a) for i, j, starts in found for a in starts.tolist()} == wanted


def test_similar_passages_against_brute_force(spark):
    # Made-up texts: passages with words changed, a phrase repeated over and over, rows of equal id, odd rows.
    pick = random.Random(7)
    rows = [(900, None), (901, ""), (None, PROSE), (902, "few words")]
    for n in range(40):
        words = [f"w{n}x{i}" for i in range(70)]
        phrase = words[:7]
        rows.append((10 * n, " ".join(words)))
        changed = list(words)
        for at in pick.sample(range(70), n % 5):
            changed[at] = "other"
        rows.append((10 * n + 1, " ".join([f"a{n}y{i}" for i in range(n)] + changed)))
        rows.append((10 * n + 2, " ".join(phrase * 10)))
        rows.append((10 * n + 2, " ".join([f"b{n}y{i}" for i in range(30)] + words[5:60])))
    shortest = 46
    sets = {}
    for key, text in rows:
        words = (text or "").split()
        shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        passages = [set(shingles[i : i + shortest]) for i in range(len(shingles) - shortest + 1)]
        if key is not None:
            sets.setdefault(key, []).append(passages)
    true = {}
    for key, texts in sets.items():
        for other in range(key - key % 10, key):
            theirs = [p for text in sets.get(other, []) for p in text]
            for text in texts:
                for at, own in enumerate(text):
                    if any(len(own & p) >= 0.8 * len(own | p) for p in theirs):
                        true.setdefault((key, other), set()).update(range(at, at + 50))
    found = {}
    table = spark.createDataFrame(rows, "other long, text string")
    for key, other, start, end in substring_dedup.near_duplicate_passages(table, key="other").collect():
        found.setdefault((key, other), set()).update(range(start, end))
    assert not {pair: words - true.get(pair, set()) for pair, words in found.items() if words - true.get(pair, set())}
    covered = {key: set().union(*[w for (k, _), w in found.items() if k == key]) for key, _ in true}
    wanted = {key: set().union(*[w for (k, _), w in true.items() if k == key]) for key, _ in true}
    assert sum(map(len, covered.values())) >= 0.97 * sum(map(len, wanted.values()))


def test_quality_measures(docs):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (got[i].measures.n_words, got[i].measures.n_repeat_words) == (len(words), len(hit))
    assert got[3].kept and not got[1].kept


@pytest.mark.parametrize("hot", [suffix_dedup.HOT, 1])
def test_repeated_strings_equal_brute_force(docs, monkeypatch, hot):
    monkeypatch.setattr(suffix_dedup, "HOT", hot)
    n = 40
    texts = [(t or "").encode() for t in TEXTS]
    counts = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    for r in suffix_dedup.remove_repeated_strings(docs, length=n).collect():
        text = texts[r.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - n + 1):
            if counts[text[i : i + n]] > 1:
                gone[i : i + n] = True
        assert bytes(r.kept) == bytes(b for b, x in zip(text, gone) if not x)
        assert r.n_removed == gone.sum()


def test_a_common_string_is_spread_by_its_neighbours():
    # Made-up texts: one line of 100 bytes between ever new ones.
    line, n = b"x" * 50 + b"y" * 50, 300
    texts = [b"%0100d" % (i * 7919 << 200) + line + b"%-100d" % (i * 7919 << 200) for i in range(1, n)]
    places = [[{"at": 100, "resolved": False, "hot": False}]] * len(texts)
    batch = pa.RecordBatch.from_pydict({"doc": list(range(1, n)), "text": texts, "places": places})
    buckets = Counter(b for found in suffix_dedup._surroundings(200)([batch]) for b in found[0].to_pylist())
    assert max(buckets.values()) < n / 10


def test_simhash_groups(docs):
    got = {r.doc_id: r.component for r in simhash_dedup.near_duplicates(docs).collect()}
    prints = [simhash_dedup.simhash(t, 3) for t in TEXTS]
    assert got[0] == got[1] == got[2] == 0 and got[3] == got[4] == 3
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                assert got[i] == got[j]


def test_token_store_round_trip(spark, docs, tmp_path):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    token_store.write_store(docs, str(tmp_path / "store"), path, end_id=2, n_shards=3)
    known, start = Tokenizer.from_file(path), 0
    got = {r.key: r for r in token_store.read_store(spark, str(tmp_path / "store")).collect()}
    for i, text in enumerate(TEXTS):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_texts_without_words_have_no_ids():
    encoder = token_store.WordEncoder(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    assert list(encoder.encode(pa.array(["", " \n", ""]))) == [b"", b"", b""]
    assert list(encoder.encode(pa.array([], pa.string()))) == []


@pytest.mark.parametrize("part_chars", [1_000_000, 900])
def test_benchmark_windows_against_brute_force(spark, monkeypatch, part_chars):
    # Made-up items and texts: windows of 13 words, short items, wordless ones, upper case, one item longer than a piece.
    monkeypatch.setattr(decontamination, "PIECE_WINDOWS", 20)
    pick = random.Random(3)
    long = [f"L{i}" for i in range(90)]
    items = [("long", ", ".join(long)), ("short", "One two"), ("none", "?!"), ("null", None), ("same", " ".join(long[:13]))]
    items += [(f"i{n}", " ".join(f"q{n * i % 17}" for i in range(n))) for n in range(10, 20)]
    texts = [None, "", "?!", "one-TWO", " ".join(long).lower(), "x " + "\n".join(long[70:85]), " ".join(long[:12])]
    texts += [" ".join(pick.choice([item[1] or "", "one two three", "É é", "q0 q1"]) for item in pick.sample(items, 4)) for _ in range(30)]
    cut = lambda text: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_benchmark_text(rows, benchmark, part_chars=part_chars).collect()
    assert len(found) == len(texts)
    for r in found:
        words, hit, names = cut(r.text), set(), set()
        for name, item in items:
            own = cut(item)
            size = min(13, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    names.add(name)
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(names))
        assert sum(len(cut(r.text[s.start : s.end])) for s in r.spans) == len(hit)


def test_benchmark_text_is_found_with_its_place(spark, docs):
    items = spark.createDataFrame([("q", "WORD3, of 757!"), ("none", None), ("b", "--")], "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, items).collect()}
    assert (got[3].n_hit, got[3].items) == (3, ["q"])
    assert PROSE[got[3].spans[0].start : got[3].spans[0].end] == "word3 of 757"
    assert got[0].n_hit == got[1].n_hit == got[7].n_hit == 0
