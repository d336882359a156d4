"""Resampling, lexical search and fingerprints against plain-Python versions.
All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmill.llm import fingerprints, lexical, queries, resampling
from starmill.llm.words import in_parts, words_in


def text(seed, n, kinds=60):
    pick = random.Random(seed)
    return "".join(f"{pick.choice(['w', 'W', 'é', 'É'])}{pick.randrange(kinds)}{pick.choice([' ', ', ', chr(10), '-'])}" for _ in range(n))


TEXTS = [text(i, i * 7 % 90) for i in range(60)] + [text(3, 21), text(3, 21), None, "", " .,", "one", "One two", "é" * 5000, "w1 " * 9000]
ITEMS = [text(i, 12) for i in range(100, 140)] + ["w1 w2 w1", "W1!", "nowhere", None, "", "w1 w2 w1"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 5 % 97, t, 1) for i, t in enumerate(TEXTS)] + [(None, text(7, 30), 1), (4, text(8, 30), 1), (4, text(8, 30), 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, weight int").repartition(5).checkpoint()


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(i % 44, t, 1) for i, t in enumerate(ITEMS)], "item_id long, text string, score int")


def words(t):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_words_in_parts():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(TEXTS, pa.string())})
    parts = list(in_parts([batch], most=300))
    assert [t for p in parts for t in p.column("text").to_pylist()] == TEXTS and len(parts) > 20
    for p in parts:
        found = words_in(p.column("text"))
        want = [(i, w) for i, t in enumerate(p.column("text").to_pylist()) for w in words(t)]
        assert [(t, found.distinct[w].decode()) for w, t in zip(found.word, found.text)] == want


def test_resampling_equals_plain_python(spark, docs, items):
    def features(t):
        w = words(t)
        return [crc32(x.encode()) % 50 for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    s, t = (Counter(b for x in texts for b in features(x)) for texts in ([x for _, x in rows], ITEMS))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = []
    for doc, x in rows:
        f = features(x)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"3:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        want.append([doc, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words(x))])
    able = sorted((r for r in want if r[5] >= 10), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, r in enumerate(able[:40 * len(able) // 100], 1):
        r[4] = rank
    got = resampling.resample(docs, items, percent=40, min_words=10, seed=3, buckets=50)
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[:5]) for r in want)
    assert resampling.resample(docs.limit(0), items).count() == 0
    assert resampling.resample(docs, items.limit(0)).where("rank IS NOT NULL").count() == sum(len(words(x)) >= 20 for _, x in rows) // 4


@pytest.mark.parametrize("block_bytes, tile", [(lexical.BLOCK_BYTES, lexical.TERMS), (600, 7)])
def test_search_equals_plain_python(spark, docs, items, monkeypatch, block_bytes, tile):
    monkeypatch.setattr(lexical, "TERMS", tile)
    counts = [(r["doc_id"], Counter(words(r["text"]))) for r in docs.collect()]
    counts = [c for c in counts if c[1]]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    want = Counter()
    for item, x in [(i % 44, x) for i, x in enumerate(ITEMS)]:
        scored = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in set(words(x)) if c[w])
            if score:
                scored.append((-score, doc is None, doc or 0))
        for rank, (score, no_id, doc) in enumerate(sorted(scored)[:4], 1):
            want[item, rank, None if no_id else doc, -score] += 1
    got = lexical.search(docs, items, k=4, block_bytes=block_bytes).select("item_id", "rank", "doc_id", "score")
    assert Counter(map(tuple, got.collect())) == want
    assert lexical.search(docs.limit(0), items).count() == lexical.search(docs, items.limit(0)).count() == 0


def test_sums_stay_exact():
    import numpy as np
    weight = np.full(5000, 10**7)
    tiles = lexical.weight_tiles(np.zeros(5000, int), np.arange(5000), weight)
    assert all(len(terms) * 10**7 * lexical.MOST_IMPACT < lexical.EXACT for terms, _ in tiles[0])
    assert sum(len(terms) for terms, _ in tiles[0]) == 5000


def test_fingerprints_are_local_and_independent_of_the_batch():
    texts = [(t or "").encode() for t in TEXTS]
    prints = fingerprints.fingerprints(texts)
    assert prints == [p for t in texts for p in fingerprints.fingerprints([t])]
    assert len(set(prints)) == len(set(texts)) and len({len(p) for p in prints}) == 1
    long, other = text(200, 500, 5000), text(201, 500, 5000)
    print_of = lambda t: fingerprints.fingerprints([t.encode()])[0]
    moved = fingerprints.likeness(print_of(long), print_of("x" + long))
    half = fingerprints.likeness(print_of(long), print_of(other[:len(other) // 2] + long[len(long) // 2:]))
    assert moved > 0.9 and 0.3 < half < 0.7 and fingerprints.likeness(print_of(long), print_of(other)) < 0.1
    assert fingerprints.likeness(print_of(""), print_of("")) == 1 and fingerprints.likeness(print_of(""), print_of("a")) == 0


@pytest.mark.parametrize("block_bytes", [fingerprints.BLOCK_BYTES, 500])
def test_copies_take_from_the_next_document(spark, docs, block_bytes):
    got = fingerprints.compare_with_edits(docs.where("doc_id IS NOT NULL"), block_bytes).collect()
    rows = sorted((r["doc_id"], r["text"] or "") for r in docs.where("doc_id IS NOT NULL").collect())
    want = Counter()
    for (doc, x), (_, y) in zip(rows, rows[1:] + rows[:1]):
        copy = (x[:len(x) - len(x) // 4] + y[:len(x) // 4]).encode()
        a, b, c = fingerprints.fingerprints([x.encode(), copy, y.encode()])
        want[doc, len(x), hashlib.sha256(copy).hexdigest(), a, b, fingerprints.likeness(a, b), fingerprints.likeness(a, c)] += 1
    assert Counter(map(tuple, got)) == want
    assert fingerprints.compare_with_edits(docs, block_bytes).count() == docs.count()
    assert fingerprints.compare_with_edits(docs.limit(0)).count() == 0
    assert [r["n_chars"] for r in fingerprints.compare_with_edits(docs.where("doc_id = 0")).collect()] == [len(rows[0][1])]


def test_fingerprint_of_a_column(docs):
    rows = docs.select("text", fingerprints.fingerprint("text").alias("f")).collect()
    assert all(r["f"] == fingerprints.fingerprints([(r["text"] or "").encode()])[0] for r in rows)


@pytest.mark.parametrize("query", [queries.resampled_documents_from, queries.best_documents_from, queries.fingerprints_from])
def test_queries_on_a_corpus(spark, odd_dir, query):
    got = query(spark, odd_dir)
    ids = "item_id" if "item_id" in got.columns else "doc_id"
    assert got.where(F.col(ids).isNull()).count() == 0 < got.count()
