"""Every corpus operator against a brute-force version, on rows made up for
the tests: nulls, empty and repeated texts, ties and clashing column names."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from churnlens.llm import exact_dedup, html_text, packing, passages, quality_rules, sharding, simhash, toxicity, url_filter
from churnlens.llm.bpe import default_vocabulary

WORDS = "sun moon river stone é tree cloud wind field road bird leaf snow rain hill lake".split()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(5, 120))) for _ in range(40)]
    near = [t.replace("moon", "mood", 1) for t in texts[:8]]
    part = [f"{texts[9][20:140]} {t}" for t in texts[10:14]]
    odd = [None, None, "", " ", "a", "a\t\n a", "a a", "A A", texts[3].replace(" ", "  ")]
    every = texts + near + part + texts[:5] + odd
    return [*enumerate(every), (3, texts[3]), (3, texts[4]), (None, texts[5])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, shard int")


@pytest.mark.parametrize("frequent_rows", [1000, 1])
def test_exact_duplicates(docs, rows, frequent_rows):
    plain = [(i, re.sub("[\x20\x09-\x0d]+", " ", t or "")) for i, t in rows]
    size = Counter(t for _, t in plain)
    least = {t: min(i for i, u in plain if u == t and i is not None) for t in size}
    found = exact_dedup.mark_duplicates(docs, frequent_rows=frequent_rows).collect()
    assert sorted((repr(r["doc_id"]), r["keep_id"], r["group_size"]) for r in found) == sorted(
        (repr(i), least[t], size[t]) for i, t in plain)
    assert sum(r["kept"] for r in found) == len(size)


def test_repeated_passages(docs, rows):
    def strings(text: str) -> list[bytes]:
        data = (text or "").encode()
        return [data[k:k + 50] for k in range(len(data) - 49)]

    order = lambda i: passages.LAST if i is None else i
    first: dict[bytes, int] = {}
    for i, text in rows:
        for string in strings(text):
            first[string] = min(first.get(string, passages.LAST), order(i))
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k, string in enumerate(strings(text)):
            gone[k:k + 50] |= first[string] < order(i)
        expected.append((repr(i), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    found = passages.remove_repeats(docs, bucket_bytes=1000).collect()
    assert sorted((repr(r["doc_id"]), r["n_removed"], bytes(r["kept"])) for r in found) == sorted(expected)
    assert sum(r["n_removed"] for r in found) > 1000
    as_text = passages.remove_repeats(docs, bucket_bytes=1000, as_text=True).collect()
    assert sorted((repr(r["doc_id"]), r["n_removed"], r["kept"]) for r in as_text) == sorted(
        (i, n, kept.decode("utf-8", "ignore")) for i, n, kept in expected)


def test_near_duplicate_groups(docs, rows):
    def bits(text: str) -> int:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(i for (i, _), h in zip(rows, group) if h == g and i is not None) for g in group}
    found = simhash.group_documents(docs, words=4, max_bits=4).collect()
    assert sorted((repr(r["doc_id"]), r["print"] % 2**64, r["component_id"]) for r in found) == sorted(
        (repr(i), p, least[g]) for (i, _), p, g in zip(rows, prints, group))
    assert simhash.keep_one_per_group(docs, words=4, max_bits=4).count() == len(set(group))


def test_vantage_trees_find_all_close_points():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 6000, np.uint64)
    close = base[:500] ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64))
    points = np.unique(np.concatenate([base, close]))
    nodes, roots = simhash.link_points(points, 4)
    assert len(nodes) >= 500 and (simhash.distance(nodes, roots) <= 4).mean() > 0.9
    for mask in simhash._bit_blocks(3):
        tree = simhash.VantageTree(points, mask, 1, 16)
        leaf, index = tree.leaves(points)
        met = set(zip(leaf.tolist(), points[index].tolist()))
        for a, b in zip(base[:500], close):
            if (int(a) ^ int(b)) & mask:
                assert {x for x, p in met if p == int(a)} & {x for x, p in met if p == int(b)}
                break


def test_crowded_leaves_keep_all_links():
    """Fingerprints of one leaf that agree in most of a block; every planted pair within the radius is connected."""
    rng = np.random.default_rng(5)
    mask = simhash._bit_blocks(3)[1]
    first = rng.integers(0, 2**64, 9000, dtype=np.uint64) & np.uint64(simhash.ALL_BITS ^ mask | 0x7FF << 24)
    second = first[:600].copy()
    for bit in rng.permuted(np.tile(np.arange(64, dtype=np.uint64), (600, 1)), axis=1)[:, :4].T:
        second ^= np.uint64(1) << bit
    nodes, roots = simhash.link_points(np.unique(np.concatenate([first, second])), 4, mask, 1)
    assert (simhash.distance(nodes, roots) <= 4).mean() > 0.9
    group = {}

    def root_of(x):
        while group.get(x, x) != x:
            x = group[x]
        return x

    for a, b in zip(nodes.tolist(), roots.tolist()):
        group[root_of(a)] = root_of(b)
    within = simhash.distance(first[:600] & np.uint64(mask), second & np.uint64(mask)) <= 1
    assert within.sum() > 200
    assert all(root_of(a) == root_of(b) for a, b in zip(first[:600][within].tolist(), second[within].tolist()))


def test_packing_places_every_token_once(docs, rows):
    found = packing.pack(docs, default_vocabulary("byte_bpe_50k.json"), length=64).collect()
    used: dict[int, list[tuple[int, int]]] = {}
    for r in found:
        assert len(r["token_ids"]) == 4 * r["length"]
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in used.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert sum(r["doc_tokens"] for r in found if r["start"] == 0) == sum(r["length"] for r in found)
    assert sum(r["length"] for r in found) > 0.9 * 64 * len(used)


def test_shards_hold_every_row_once(docs, rows):
    found = sharding.deal(docs, shards=8, bucket_bytes=1000).collect()
    assert sorted((repr(r["doc_id"]), repr(r["text"])) for r in found) == sorted((repr(i), repr(t)) for i, t in rows)
    sizes = Counter(r["shard"] for r in found)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def test_quality_measures():
    assert quality_rules.measure_text("") == (0, 0, 0, 0, 0)
    assert quality_rules.measure_text("é b\nc\né b\n\n\n") == (5, 5, 0, 1, 0)
    assert quality_rules.measure_text("a b c a b c d #$") == (8, 9, 2, 0, 6)


def test_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    table = [(f"h{h}", good if h or k == 0 else "short") for h in range(5) for k in range(30)] + [(None, good), (None, None)]
    judged = quality_rules.judge(quality_rules.measure(spark.createDataFrame(table, "source string, text string")))
    assert Counter(r["source"] for r in judged.where("kept").collect()) == {**{f"h{h}": 30 for h in range(1, 5)}, None: 1}


def test_hosts_of_one_document_are_not_judged_by_chance(spark):
    good = " ".join(f"w{i}" for i in range(60))
    table = [(f"h{h}", "short" if h % 10 < 3 else good) for h in range(500)]
    table += [("mixed", good)] + [("mixed", "short")] * 5
    measured = quality_rules.measure(spark.createDataFrame(table, "source string, text string")).cache()
    assert quality_rules.rejected_hosts(measured, "source").count() == 0
    assert quality_rules.judge(measured).where("kept").count() == 351
    assert quality_rules.judge(measured.limit(0)).count() == 0


def test_symbols_decide_for_texts_and_hosts(spark):
    words = [f"w{i}" for i in range(60)]
    good, edge = " ".join(words), " ".join(words) + "#" * 6
    junk = " ".join(w + "$$$" for w in words)  # made up for the test
    table = [(f"h{h}", junk if h == 0 and k else good) for h in range(5) for k in range(30)] + [("h1", junk), ("h2", edge)]
    judged = quality_rules.judge(quality_rules.measure(spark.createDataFrame(table, "source string, text string")))
    assert judged.where("base_failed").count() == 0
    assert Counter(r["source"] for r in judged.where("kept").collect()) == {"h1": 30, "h2": 31, "h3": 30, "h4": 30}


def test_main_text():
    page = ('<header>Site</header><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree</p>'
            '<aside>see also</aside><p>end</p><div class="comments"><p>first!</p></div></article><footer>c</footer>')
    assert html_text.main_text(page) == "A & B one two three end"
    assert html_text.main_text("") == "" and html_text.main_text("<p>short</p><script>x</script>") == "short"


def test_parts_of_the_article_stay():
    page = ('<header class="site-header"><h1>Site</h1></header><article><header><h1>Title</h1></header>'
            '<p class="share-price">Shares rose.</p><h2 id="related-work">Related work</h2><p>text</p>'
            '<div class="comments-area">first!</div><div class="ad-slot">buy</div><div class="with-sidebar">end</div></article>')
    assert html_text.main_text(page) == "Title Shares rose. Related work text end"


def test_broken_pages_take_no_longer():
    """Tags that are never closed drop nothing, however many there are."""
    assert html_text.main_text("<form>a <nav>" * 50_000).split() == ["a"] * 50_000


def test_long_address(spark):
    table = spark.createDataFrame([("http://a.com/" + "x" * 300_000,), ("http://a.com/né",)], "url string")
    grams = table.select(url_filter.ngrams(*url_filter.split_url(table["url"])).alias("g"))
    assert grams.selectExpr("max(size(g)) as n").first()["n"] == 3 * (300_001 + 5 + 3) - 9
    host, path = "^a.com$", "/né$"
    expected = [(host + path)[i:i + n] for n in (3, 4, 5) for i in range(len(host + path) - n + 1)]
    assert grams.orderBy("g").collect()[0]["g"] == expected or grams.orderBy("g").collect()[1]["g"] == expected


def test_url_rules_and_model(spark):
    urls = [(f"http://a{i}.com/{kind}/{i}", kind) for i in range(60) for kind in ("good", "evil")]
    unseen = [("http://B.net/evil/1?x", "evil"), ("https://b.net/good/2#t", "good"), (None, None), ("no address", None)]
    table = spark.createDataFrame(urls + unseen, "url string, kind string")
    found = {r["url"]: r for r in url_filter.judge_urls(table, {"com/good/": "allow", "com/evil/": "block"}).collect()}
    assert all(r["verdict"] == {"evil": "block", "good": "allow"}[r["kind"]] for r in found.values() if r["kind"])
    assert (found["http://B.net/evil/1?x"]["host"], found["http://B.net/evil/1?x"]["path"]) == ("b.net", "/evil/1")
    assert found[None]["host"] == found["no address"]["path"] == ""


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    texts = [(i, " ".join(rng.choices(WORDS, k=30) + ["nasty", "rude"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame([*texts, (900, None, 0)], "doc_id long, text string, toxic int")
    labels = table.where("doc_id < 150").select("doc_id", "toxic")
    scores = {r["doc_id"]: r for r in toxicity.score_toxicity(table, labels).collect()}
    assert len(scores) == 201 and scores[900]["score"] < 0.5
    assert all((scores[i]["score"] >= 0.5) == bool(y) for i, _, y in texts if i >= 150)
    assert {r["score"] for r in toxicity.score_toxicity(table, labels.limit(0)).collect()} == {0.0}


def test_no_document_votes_for_itself(spark):
    rng = random.Random(8)
    texts = [(i, " ".join(rng.choices(WORDS, k=30) + ["nasty", "rude"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    texts[0] = (0, texts[0][1], 0)  # a wrong label
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(table, table.select("doc_id", "toxic")).collect()
    assert all(r["doc_id"] not in [e["doc_id"] for e in r["evidence"]] for r in found)
    assert next(r["score"] for r in found if r["doc_id"] == 0) >= 0.5


def test_rare_insults_are_found(spark):
    rng = random.Random(5)
    insults = "zab yeb xib wob vub zeg yig xog".split()  # made up for the test, each in nine toxic texts
    texts = [(i, " ".join(rng.choices(WORDS, k=30) + [insults[i // 3 % 8]] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(216)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, table.where("doc_id < 168")).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in texts if i >= 168)


def test_empty_tables(docs):
    none = docs.limit(0)
    vocabulary = default_vocabulary("byte_bpe_50k.json")
    for result in (exact_dedup.mark_duplicates(none), passages.remove_repeats(none), sharding.deal(none, 8),
                   simhash.keep_one_per_group(none, 4, 4), packing.pack(none, vocabulary),
                   quality_rules.judge(quality_rules.measure(none), host="text"), toxicity.score_toxicity(none, none.withColumn("toxic", none["shard"])),
                   url_filter.judge_urls(none, {"com/": "allow"}, url="text"), none.select(html_text.extract_text("text"))):
        assert result.count() == 0
