"""Hard negatives, ranked search and line quality, against brute force or on held-out rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import blocks, hard_negatives, lexical_search, line_quality

WORDS = "sun moon river stone é tree cloud wind field road bird leaf snow rain hill lake Sun's x9".split()


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 6))
    rows = [(i, (centres[i % 3] + rng.normal(size=6) * 0.7).tolist(), i % 3) for i in range(240)]
    rows += [(1000 + i, rows[6][1], i % 2) for i in range(60)]  # one vector many times
    rows += [(2000, None, 1), (2001, [1.0, None] * 3, 1), (2002, [float("nan")] * 6, 1), (2003, [1.0] * 6, None),
             (None, [1.0] * 6, 1), (2010, [0.0] * 6, 1), (2020, [1.5, -0.5], 2), (2030, [], 0), rows[10]]
    return rows


@pytest.mark.parametrize("anchor_block, candidate_block", [(16_384, 32_768), (20, 70)])
def test_hard_negatives(spark, vectors, monkeypatch, anchor_block, candidate_block):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", anchor_block)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", candidate_block)
    whole = {i: (k, [math.floor(256 * x) for x in v]) for i, v, k in vectors
             if i is not None and k is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for anchor, (label, a) in whole.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, k) for i, (k, b) in whole.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(i, -n) for n, i, k in scored if k != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            expected += [(anchor, positive, r, i, -p, n) for r, (i, n) in enumerate(hard, 1)]
    table = spark.createDataFrame([(*r, 1, 1) for r in vectors], "vec_id long, embedding array<double>, label int, id int, rank int")
    found = hard_negatives.mine_negatives(table, is_anchor=table["vec_id"] % 10 == 0).collect()
    assert len(expected) > 200 and sorted(map(tuple, found)) == sorted(expected)
    assert hard_negatives.mine_negatives(table.limit(0), is_anchor=table["vec_id"] % 10 == 0).count() == 0


def test_shared_list_ends_early():
    """Members stop once no later candidate can reach what they need."""
    rng = np.random.default_rng(1)
    anchors = np.array([10.0, 0]) + rng.normal(size=(50, 2))
    candidates = np.concatenate([anchors * 3, rng.normal(size=(20_000, 2))])
    best, shown = hard_negatives.Best(50, 5), []

    def take(who, part, scores):
        shown.append(scores.size)
        best.add(who, part, scores, np.ones(scores.shape, bool))

    hard_negatives.walk_shared_lists(anchors, candidates, take, lambda who: best.least[who])
    every = anchors @ candidates.T
    assert np.allclose(best.score.reshape(50, 5), -np.sort(-every, axis=1)[:, :5])
    assert sum(shown) < every.size / 20


def brute_force_ranking(texts: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def terms(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)

    counted = [(i, Counter(terms(t))) for i, t in texts]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c), i))
        best = sorted((s, i) for s, i in scores if s < 0 and i is not None)[:k]
        out += [(item, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("query_block, posting_block", [(10_000, 2_000_000), (3, 500)])
def test_search(spark, monkeypatch, query_block, posting_block):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", query_block)
    monkeypatch.setattr(lexical_search, "POSTING_BLOCK", posting_block)
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choices(WORDS, weights=range(1, 19), k=rng.randrange(1, 90)))) for i in range(300)]
    texts += [(400 + i, texts[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, "-- !"), (None, "sun sun"), texts[3]]
    items = [(i, " ".join(rng.choices(WORDS, k=1 + i % 6)) + " unseen") for i in range(12)] + [(None, "LAKE"), (90, None), (91, "é é")]
    docs = spark.createDataFrame([(*t, 1, 1) for t in texts], "doc_id long, text string, row int, term int")
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), k=10)
    expected = brute_force_ranking(texts, items, 10)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected)) and len(expected) > 100


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def test_search_stops_at_best_positions():
    """A document that leads every list is found without reading the lists to their ends."""
    n = 50_000
    term, doc = np.repeat([0, 1], n), np.tile(np.arange(n), 2)
    lists = lexical_search.ImpactLists(term, doc, np.tile(10 * np.arange(n)[::-1], 2) + 10)
    read = []
    look_up = lists.look_up
    lists.look_up = lambda t, docs: read.append(len(docs)) or look_up(t, docs)
    best, scores = lists.best(np.array([0, 1]), np.array([2, 1]), 3)
    assert best.tolist() == [0, 1, 2] and scores.tolist() == [30 * n, 30 * n - 30, 30 * n - 60] and sum(read) < 200


def test_forward_backward_equals_all_labellings():
    rng = np.random.default_rng(3)
    lengths, links = np.array([1, 4, 2]), rng.normal(size=(2, 2))
    lines = rng.normal(size=7)
    good, pairs, total = line_quality.Chains(lengths).read(lines, links)
    for start, n, logarithm in zip([0, 1, 5], lengths, total):
        weight, chance, both = 0.0, np.zeros(n), np.zeros((n, 2, 2))
        for code in range(2**n):
            y = np.array([code >> i & 1 for i in range(n)])
            w = np.exp(lines[start:start + n] @ y + sum(links[a, b] for a, b in zip(y, y[1:])))
            weight, chance = weight + w, chance + w * y
            for i in range(n - 1):
                both[i, y[i], y[i + 1]] += w
        assert np.isclose(np.log(weight), logarithm)
        assert np.allclose(chance / weight, good[start:start + n]) and np.allclose(both / weight, pairs[start:start + n])


def test_line_quality_on_held_out_documents(spark):
    rng = random.Random(6)
    junk = lambda: " ".join(w + "$$" for w in rng.choices(WORDS, k=12))  # made up for the test
    line = lambda: " ".join(rng.choices(WORDS, k=12)) + "."
    texts = []
    for i in range(300):
        lines = [line() for _ in range(rng.randrange(2, 9))]
        if i % 3 == 0:
            at = rng.randrange(len(lines))
            lines[at:at + 4] = [junk() for _ in range(4)]
        texts.append((i, "\n".join(lines), int(i % 3 > 0)))
    odd = [(900, None, None), (901, "", 1), (902, "x" * 100_000 + "\n" * 5_000, None), (None, "a", 1), (3, texts[4][1], 1)]
    table = spark.createDataFrame([(*t, 9.0) for t in texts + odd], "doc_id long, text string, quality int, score double")
    model = line_quality.learn(table, table.where("doc_id < 200").select("doc_id", "quality"))
    rows = line_quality.score_quality(table, model).collect()
    assert len(rows) == 305 and all(0 <= r["score"] <= 1 for r in rows)
    unseen = [r for r in rows if r["doc_id"] and 200 <= r["doc_id"] < 300]
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) for r in unseen)
    untaught = line_quality.learn(table, table.limit(0))
    assert {r["score"] for r in line_quality.score_quality(table, untaught).collect()} == {0.5}
    assert line_quality.score_quality(table.limit(0), model).count() == 0


def test_blocks_meet_once(spark):
    def pairs(left, right):
        import pyarrow as pa
        return pa.table({"a": np.repeat(left["a"].to_numpy(), len(right)), "b": np.tile(right["b"].to_numpy(), len(left))})

    left, right = spark.range(23).toDF("a"), spark.range(17).toDF("b")
    found = blocks.compare_blocks(left, right, pairs, "a long, b long", "a", "b", 5, 4).collect()
    assert sorted(map(tuple, found)) == [(a, b) for a in range(23) for b in range(17)]
