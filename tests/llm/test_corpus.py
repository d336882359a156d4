"""The corpus operators against brute force, exact round trips and held-out
labels. All texts are made up for the tests."""

import hashlib
import os
import pickle
import random
import zlib
from base64 import b32encode
from glob import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmill.llm import near_dup, packing, queries, quality, sharding, token_files, topk, toxicity, url_filter, warc
from starmill.llm.common import is_held_out, one_task_each
from starmill.llm.contamination import find_items, is_contaminated, n_hit, searchers
from starmill.llm.tokens import WordEncoder, read_definition
from starmill.session import shared_dir

DOCS = "doc_id long, text string, score double"


@pytest.fixture(scope="module")
def definition():
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def words(seed, n, kinds=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(kinds)}" for _ in range(n)]


def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(1)
    vectors = [[float(x) for x in pick.integers(-3, 3, 4) / 4] for _ in range(90)]
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [float("nan")] * 4), (203, []), (None, [1.0] * 4),
             (204, [1e300] * 4), (205, [1.0])]
    df = topk.scaled_vectors(spark.createDataFrame(rows, "id long, e array<double>"), "id", "e")
    got = topk.top_k(df.where("vec_id < 90 AND vec_id % 10 = 0"), df.where("vec_id <> 204"), 5, block_cells=40)
    m = np.floor(256 * np.array(vectors)).astype(int)
    want = set()
    for q in range(0, 90, 10):
        best = sorted((-int(m[q] @ m[i]), i) for i in range(90) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == want
    huge = topk.top_k(df.where("vec_id = 0"), df.where("vec_id = 204"), 5).collect()
    assert abs(huge[0]["score"]) == 2**63 - 1 or huge[0]["score"] == 0
    assert topk.top_k(df.where("vec_id < 0"), df, 5).count() == 0


def test_encoder_remembers_few_enough_words_to_keep(definition):
    encoder = WordEncoder(definition)
    most = 2 * (encoder.parts.most + encoder.words.most)
    assert most * 200 <= 150e6  # bytes held as long as a worker lives


def test_encoder_equals_tokenizer(definition):
    encoder, pick = WordEncoder(definition), random.Random(2)
    parts = ["a", "B", "É", "ß", "İ", "Σ", "²", "٣", "中", "'s", "'LL", "_", "<|endoftext|>", "\u0301", " ", "\n",
             "\x1c", "\x85", "\xa0", "ª", "!?", "12", "ŉ", "ǅ", "😀"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(9)))
        assert encoder.encode(text) == encoder.whole(text), text


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 120)
    texts = [" ".join(base)] * 3 + [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(5, 115, 4)]
    texts += [" ".join(words(s, 60)) for s in range(10, 30)]
    texts += [" ".join(base[:60] + words(s, 60)) for s in range(40, 50)]
    texts += ["", None, " \t\n", "One two", "one  TWO", "É a", "é a"]
    rows = [(i * 3 % 97, t, 0.5) for i, t in enumerate(texts)]

    def brute(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = {i: brute(t) for i, t, _ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame(rows + [(None, "", 1.0), (None, None, None)], DOCS)
    # The second run splits nodes and classes as only large ones are otherwise.
    for small in ({}, {"node_docs": 4, "chunk_shingles": 400}):
        got = near_dup.near_duplicates(df, 85, **small).collect()
        assert len(got) == len(rows) + 2
        for r in got:
            if r["doc_id"] is not None:
                assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), root[r["doc_id"]])
                assert r["kept"] == (r["component_id"] == r["doc_id"])
    assert near_dup.near_duplicates(df.limit(0), 85).count() == 0


def test_corpus_has_no_pairs_of_four_fifths_similarity(spark):
    base = words(1, 120)
    copy = base[:30] + ["new"] + base[31:80] + ["new"] + base[81:]  # 106 of 126 shingles are common: 0.84
    other = base[:30] + ["new"] + base[31:60] + ["new"] + base[61:90] + ["new"] + base[91:]  # 101 of 131: 0.77
    docs = spark.createDataFrame([(1, " ".join(base), 0.0), (2, " ".join(copy), 0.0)], DOCS)
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]
    docs = spark.createDataFrame([(1, " ".join(base), 0.0), (2, " ".join(other), 0.0)], DOCS)
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2
    assert [near_dup.candidate_values(p) for p in (80, 85, 100)] == [34, 39, 64]


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(words(s, 50)) for s in range(70, 74))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (4, ""), (4, None)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in rows], DOCS)
    got = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (2, b), (3, c), (None, d), (4, ""), (4, None)], key=str)


def test_packing_places_every_piece_once(spark, definition):
    rows = [(i, " ".join(words(i, i % 50)), 0.1) for i in range(300)]
    rows += [(900, None, None), (901, "", None), (902, "a " * 500, None), (3, "again", None), (None, "no id", None)]
    df = spark.createDataFrame(rows, DOCS)
    pieces = packing.token_pieces(df, definition, 128).checkpoint()
    got = packing.pack(pieces, 128, together=7).toPandas()
    encoder, want = WordEncoder(definition), {}
    for doc_id, text, _ in rows:
        ids = encoder.whole(text or "") + bytes(4)
        for at in range(0, len(ids), 512):
            want.setdefault((doc_id, at // 512), []).append(ids[at:at + 512])
    assert len(got) == sum(map(len, want.values()))
    for r in got.itertuples():
        assert bytes(r.ids) in want[None if np.isnan(r.doc_id) else int(r.doc_id), r.piece]
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 and r.start == r.piece * 128
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert list(s["offset"]) == list(np.cumsum(s["length"]) - s["length"]) and s["length"].sum() <= 128
    room = []  # first-fit decreasing, which the packing must not fall behind
    for n in sorted(got["length"], reverse=True):
        at = next((i for i, r in enumerate(room) if r >= n), None)
        if at is None:
            room.append(128 - n)
        else:
            room[at] -= n
    assert got["sequence_id"].nunique() <= len(room)
    assert packing.pack_documents(df.limit(0), definition).count() == 0


def test_shards_fit_and_are_only_split_when_needed(spark, tmp_path):
    rows = [(i, "x" * (i % 90), 0.0) for i in range(500)] + [(1000, "y" * 5000, 0.0), (1001, None, 0.0), (None, "z", 0.0)]
    df = spark.createDataFrame(rows, DOCS)
    got = sharding.shard_documents(df, 1500).toPandas()
    assert len(got) == len(rows)
    size = got.groupby("shard")["bytes"].sum()
    assert (got["shard_bytes"] == got["shard"].map(size)).all() and (got["depth"] == got["shard"].str.len() - 1).all()
    assert set(got[got["shard_bytes"] > 1500]["doc_id"]) == {1000}
    for shard in size.index:  # together with its sibling a shard would be too large
        if shard != "s":
            assert size[size.index.str.startswith(shard[:-1])].sum() > 1500
    assert set(sharding.shard_documents(df).toPandas()["shard"]) == {"s"}
    written = sharding.write_shards(df, f"{tmp_path}/shards", 1500)
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(rows)
    assert sorted(written.select(df.columns).collect(), key=str) == sorted(df.collect(), key=str)
    back = sharding.sharded_documents(written).toPandas()
    assert sorted(map(str, back.values.tolist())) == sorted(map(str, got.values.tolist()))
    assert sharding.write_shards(df.limit(0), f"{tmp_path}/none").count() == 0


def test_shards_of_a_corpus_are_written(spark, odd_dir):
    before = set(glob(f"{shared_dir(spark)}/starmill-runs/shards-*"))
    listed = queries.shards_from(spark, odd_dir)
    folder, = set(glob(f"{shared_dir(spark)}/starmill-runs/shards-*")) - before
    assert spark.read.parquet(folder).count() == listed.count() == queries.table(spark, odd_dir, "documents").count()


def test_contamination_equals_brute_force(spark):
    items = [(i, " ".join(words(i, 20, 30))) for i in range(6)] + [(7, "short Item"), (8, None), (None, "w1 w2"), (9, "!?"), (0, "w1 x y")]
    texts = [" ".join(words(s, 80, 30)) for s in range(20, 40)]
    texts += [f"{' '.join(words(60, 30))}, {items[2][1].upper()}! {items[3][1][:60]}", "a short, ITEM of", None, "", "Short-item"]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = lambda t: "".join(c if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in (t or "")).lower().split()
    for block in (1000, 60):
        searched = find_items(docs, bench, "f", block_bytes=block)
        for r in searched.select("doc_id", "f", n_hit(F.col("f")).alias("n"), is_contaminated(F.col("f")).alias("bad")).collect():
            doc, hit, found = split(texts[r["doc_id"]]), set(), set()
            for item, text in items:
                w = split(text)
                n = min(13, len(w))
                windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
                for i in range(len(doc) - n + 1):
                    if tuple(doc[i:i + n]) in windows:
                        hit |= set(range(i, i + n))
                        found |= set() if item is None else {str(item)}
            assert (r["f"]["n_words"], r["n"], r["f"]["items"]) == (len(doc), len(hit), sorted(found))
            assert r["bad"] == (len(hit) > 0 and 20 * len(hit) >= len(doc))


def test_search_tables_stay_near_the_size_of_the_items():
    items = [(str(i), " ".join(words(i, 400, 50_000))) for i in range(500)]
    text = sum(len(t) for _, t in items)
    (tables,) = searchers(items, 13)
    assert len(pickle.dumps(tables)) < 6 * text
    copies = [(str(i), items[0][1]) for i in range(50)]  # one text under many ids
    (tables,) = searchers(copies, 13)
    found = list(tables.find([b"x", *items[0][1].encode().split(), b"y"]))
    assert [start for start, _ in found] == list(range(1, 389))
    assert all(ids == {str(i) for i in range(50)} for _, ids in found)


def test_url_verdicts(spark):
    urls = {0: "https://A.Example.ORG/es/1?x=/en", 1: "http://example.org/en/15", 2: "http://example.org/en/2",
            3: "http://x.com/de/9", 4: "ftp://x.com/fr/", 5: "no scheme", 6: None, 7: "", 8: "http://org", 9: "http://myorg/x", 10: "a://b.org/#c://d"}
    want = {0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/en/15", "example.org/en/1"),
            2: ("example.org", "/en/2", "org/"), 3: ("x.com", "/de/9", "com/de/"), 4: ("x.com", "/fr/", "com/fr/"),
            5: ("", "", None), 6: ("", "", None), 7: ("", "", None), 8: ("org", "", None), 9: ("myorg", "/x", None), 10: ("b.org", "/", "org/")}
    rows = [*urls.items(), *((100 + i, f"http://shop.net/bad/{i}") for i in range(40)), *((200 + i, f"http://shop.net/good/{i}") for i in range(40))]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, queries.ALLOWED_URLS, queries.BLOCKED_URLS).collect()}
    assert len(got) == len(rows)
    assert {i: tuple(got[i])[1:4] for i in urls} == want
    assert [got[i]["verdict"] for i in range(5)] == ["block", "block", "allow", "block", "allow"]
    # Rules that name single pages teach the verdict on the other pages of their branch.
    some = [f"shop.net/bad/{i}" for i in range(20, 40)]
    taught = {r["page_id"]: r for r in url_filter.judge_urls(pages, [x.replace("bad", "good") for x in some], some).collect()}
    assert taught[105]["rule"] is None and (taught[105]["verdict"], taught[205]["verdict"]) == ("block", "allow")
    assert url_filter.judge_urls(pages.limit(0), ["org/"], []).count() == 0


def plain_tree(pages):
    """{page: (template, purity)} from {page: (host, path, blocked or None)}, branch by branch."""
    out = {}

    def grow(node, members, level, above):
        labels = [pages[i][2] for i in members if pages[i][2] is not None]
        purity = (sum(labels) + 10 * above) / (len(labels) + 10)
        below = {}
        for i in members:
            segments = pages[i][1][1:].split("/")
            if len(set(labels)) == 2 and level < len(segments):
                below.setdefault(segments[level], []).append(i)
            else:
                out[i] = node, pytest.approx(purity)
        branches = {}
        for value, some in below.items():
            own = [pages[i][2] for i in some if pages[i][2] is not None]
            apart = abs(sum(own) - len(own) * purity) > 2 * (len(own) * purity * (1 - purity) + 1) ** 0.5
            branches.setdefault(value if apart or len(below) == 1 else "*", []).extend(some)
        for value, some in branches.items():
            grow(f"{node}/{value}", some, level + 1, purity)

    labels = [p[2] for p in pages.values() if p[2] is not None]
    for host in {p[0] for p in pages.values()}:
        grow(host, [i for i, p in pages.items() if p[0] == host], 0, sum(labels) / len(labels))
    return out


def test_templates_equal_a_plain_tree(spark):
    pick = random.Random(4)
    pages = {}
    for i in range(1500):
        path = [pick.choice("ab"), pick.choice(["x", "y", str(i)]), pick.choice(["spam", "news", str(i % 9)]), *["deep"] * pick.randrange(3), str(i)]
        path = path[:pick.randrange(1, 8)]
        blocked = int("spam" in path or (path[0] == "b" and "y" in path)) if pick.random() < 0.4 else None
        pages[i] = pick.choice(["s.net", "t.net", "u.net", ""]), "/" + "/".join(path), blocked
    df = spark.createDataFrame([(i, *p) for i, p in pages.items()], "page_id long, host string, path string, blocked int")
    got = {r["page_id"]: (r["template"], r["purity"]) for r in url_filter.with_templates(df).collect()}
    assert got == plain_tree(pages) and any(t.endswith("/spam") for t, _ in got.values())


def test_deep_sections_have_verdicts_of_their_own(spark):
    rows = [(i, f"http://s.net/a/b/{s}/{i}") for i, s in enumerate(["spam", "news"] * 40)]
    # A small section of a large host, with labelled pages enough.
    rows += [(1000 + i, f"http://s.net/a/c/{i}") for i in range(3000)] + [(5000 + i, f"http://s.net/a/small/{i}") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    block = [f"s.net/a/b/spam/{i}" for i in range(0, 40, 2)] + [f"s.net/a/small/{i}" for i in range(10, 30)]
    got = url_filter.judge_urls(pages, ["s.net/a/b/news/1", "s.net/a/b/news/3", "s.net/a/c/1"], block).collect()
    verdicts = {(r["path"].rsplit("/", 1)[0], r["verdict"]) for r in got if r["rule"] is None}
    assert verdicts == {("/a/b/spam", "block"), ("/a/b/news", "allow"), ("/a/c", "allow"), ("/a/small", "block")}


def test_shards_of_rows_without_ids_and_clashing_columns(spark, tmp_path):
    rows = [(None, f"{i:050d}", "s", i) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string, _bits int")
    written = sharding.write_shards(df, f"{tmp_path}/shards", 500)
    assert written.columns[:4] == df.columns and sorted(written.select(df.columns).collect()) == sorted(df.collect())
    assert sharding.sharded_documents(written).agg(F.max("shard_bytes")).first()[0] <= 500


def test_listed_files_are_not_joined_into_one_task(spark):
    files = spark.createDataFrame([(f"f{i}",) for i in range(8)], "path string")
    assert one_task_each(files).select(F.spark_partition_id()).distinct().count() == 8
    assert one_task_each(files.limit(0)).count() == 0


def test_archives_round_trip(spark):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x\r\n\r\nWARC/1.1\r\n" * 50, 6: "<p>é</p>"}
    rows = [(i, f"http://a/{i} ü\r\n" if i % 2 else None, t) for i, t in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for size in (100, 10**8):
        archives = warc.archive_pages(pages, archive_bytes=size)
        got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
        assert len(got) == len(rows)
        for i, text in html.items():
            data = (text or "").encode()
            last = max(k for k, t in html.items() if (t or "") == (text or ""))
            assert tuple(got[i]) == (i, len(data), b32encode(hashlib.sha1(data).digest()).decode(),
                                     "response" if i == last else "revisit", None if i == last else last)
    assert warc.read_archives(warc.archive_pages(pages.limit(0))).count() == 0


def test_token_files_round_trip(spark, definition):
    ids = np.random.default_rng(3).choice([0, 255, 256, 65535, 65536, 2**32 - 1, 7], 3000).astype("<u4")
    data = token_files.TokenFile(token_files.file_bytes([5, None], [ids[:1000].tobytes(), ids[1000:].tobytes()]))
    for start, end in ((0, 3000), (511, 513), (1023, 2049), (2999, 3000), (5, 5)):
        assert (data.read(start, end) == ids[start:end]).all()
    assert data.doc_ids == [5, None] and (data.document(1) == ids[1000:]).all()
    rows = [(i * 7 % 101, " ".join(words(i, i % 40)), 0.0) for i in range(101)] + [(500, None, None), (501, "", None)]
    df = spark.createDataFrame(rows, DOCS)
    got = token_files.read_token_files(token_files.write_token_files(df, definition, file_tokens=300)).collect()
    encoder, start, want = WordEncoder(definition), 0, set()
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        line = encoder.whole(text or "") + b"\2\0\0\0"
        want.add((doc_id, start, len(line) // 4, zlib.crc32(line)))
        start += len(line) // 4
    assert {tuple(r) for r in got} == want
    assert token_files.read_token_files(token_files.write_token_files(df.limit(0), definition)).count() == 0


@pytest.mark.parametrize("learn, column, threshold", [
    (quality.learn_quality, "quality", quality.THRESHOLD), (toxicity.learn_toxicity, "toxic", toxicity.THRESHOLD)])
def test_classifiers_on_held_out_labels(spark, data_root, learn, column, threshold):
    folder = os.path.join(data_root, "sf0.01")
    docs = queries.table(spark, folder, "documents")
    score = learn(docs, queries.learning_labels(spark, folder, column)).scorer()
    held = queries.table(spark, folder, "labels").where(is_held_out())
    rows = docs.join(held, "doc_id").select(F.col(column).alias("y"), score("text")["score"].alias("p")).collect()
    assert np.mean([(r["p"] >= threshold) == (r["y"] == 1) for r in rows]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("   ",), ("\n.\n",), ("long " * 50000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(score("text")["score"]).collect())
    nothing = learn(docs.limit(0), spark.createDataFrame([], "doc_id long, label int")).scorer()
    assert odd.select(nothing("text")["score"]).count() == 5


def test_quality_is_learned_from_every_label(spark):
    # Made-up texts, one bad in ten. The threshold lies where as many pass as are good, among all of them.
    pick = random.Random(5)
    rows = [(i, "".join(pick.choices("aB7-,.!?;: ", k=200)), int(i % 10 > 0)) for i in range(22_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(8)
    model = quality.learn_quality(docs, docs.select("doc_id", "label"))
    passed = docs.where(model.scorer()("text")["score"] >= quality.THRESHOLD)
    assert passed.count() == sum(r[2] for r in rows)


def test_pipeline_keeps_columns_and_reduces(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = queries.table(spark, folder, "documents").withColumn("_value", F.lit(1)).withColumn("kept", F.lit(2))
    for _, apply in corpus_pipeline.STAGES[:-1]:
        out = apply(spark, docs, folder).checkpoint()
        assert out.columns == docs.columns and 0 < out.count() <= docs.count()
        docs = out
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).toPandas()
    assert packed["doc_id"].nunique() == docs.count()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in packed.itertuples())
