"""Near duplicates, benchmark passages and nearest vectors against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from loadcast.llm import knn, neardup
from loadcast.llm.components import components
from loadcast.llm.decontaminate import drop_contaminated, find_passages
from loadcast.llm.knn import integer_vectors, top_k

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1060)]
    out = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({n for link in links for n in link}, links)
    assert all(out.get(n, n) == r for n, r in want.items())
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("limit", [0, 500_000])
def test_components_of_a_star(spark, monkeypatch, limit):
    monkeypatch.setattr("loadcast.llm.components.BROADCAST_LINKS", limit)
    star = spark.range(100_000).selectExpr("50000 as a", "id as b")
    assert [tuple(r) for r in components(star).groupBy("root").count().collect()] == [(0, 99_999)]


@pytest.mark.parametrize("block", [neardup.BLOCK_SHINGLES, 2000])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", block)
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randint(3, 60))) for _ in range(60)]
    base = words(rng, 80)
    for _ in range(120):  # one family whose members are partly similar to each other
        copy = base[:]
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(80)] = "new" + str(rng.randint(0, 99))
        texts.append("  ".join(copy))
    texts += texts[:10] + [texts[0].upper(), None, "", " \n", "one", "ONE", "one two", "one two", "É x y", "é x y", " ".join(words(rng, 30_000))]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, texts[1], None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENT)

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))}

    sets = [shingles(t) for t in texts]
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    want = smallest_reachable(range(len(texts)), linked)
    out = neardup.near_duplicates(docs, words=3, percent=85).collect()
    assert len(out) == len(rows)
    for r in out:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id), r
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def edits_to_nearest(passage, text):
    """Fewest edits that turn the passage into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(passage, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != t), last[j] + 1, row[-1] + 1))
    return min(row)


def test_passages_match_full_alignment(spark):
    rng = random.Random(4)
    passages = [" ".join(words(rng, n)) for n in (6, 15, 25, 25)]
    texts = []
    for k in range(40):
        planted = list(rng.choice(passages))
        for _ in range(rng.choice([0, 0, 1, 2, 4, 8, 14])):
            at = rng.randrange(len(planted))
            planted[at] = rng.choice(["", "x", planted[at] + "y"])
        texts.append(" ".join(words(rng, rng.randint(0, 20))) + "".join(planted) + " ".join(words(rng, rng.randint(0, 20))))
    texts += [" ".join(words(rng, 60)) for _ in range(10)] + [passages[0].upper(), passages[1].replace(" ", "\n"), None, "", "\U0001f600 " * 5 + passages[2] + " " + passages[2]]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENT)
    bench = spark.createDataFrame([*enumerate(passages), (None, passages[0]), (8, None), (9, ""), (10, "short")], "item_id long, text string")
    budget = [min(math.floor(0.06 * len(p)), (len(p) - 12) // 12) for p in passages]
    want = {(i, k) for i, t in enumerate(texts) for k, p in enumerate(passages)
            if t and edits_to_nearest(p, re.sub(r"\s", " ", t.lower())) <= budget[k]}
    out = find_passages(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in out if r.item_id is not None} == want
    assert len(want) > 20
    exact = [r for r in out if r.doc_id == len(texts) - 1]
    assert sorted((r.item_id, texts[-1][r.start_at : r.end_at] == passages[2], r.edits) for r in exact) == [(2, True, 0)] * 2
    kept = {r.doc_id for r in drop_contaminated(docs, bench).collect()}
    assert kept == set(range(len(texts))) - {i for i, _ in want}
    assert find_passages(docs, bench.limit(0)).count() == 0 and find_passages(docs.limit(0), bench).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 8)).round(1))]
    vectors += [(400 + i, vectors[i][1]) for i in range(60)]  # ties
    odd = [(500, None), (501, [0.5, None] + [0.0] * 6), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (504, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, embedding array<float>")
    ids = np.array([i for i, _ in vectors])
    whole = np.floor(256 * np.array([v for _, v in vectors], dtype=np.float32).astype(float)).astype(int)
    want = {}
    for q in ids[ids % 10 == 0]:
        scores = whole @ whole[q if q < 400 else list(ids).index(q)]
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != q)[:5]
        want |= {(int(q), rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    out = top_k(integer_vectors(table), "id % 10 = 0", k=5).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in out} == want and len(out) == len(want)
    few = top_k(integer_vectors(table.where("vec_id in (0, 1, 2)")), "id = 0", k=5).collect()
    assert Counter(r.query_id for r in few) == {0: 2}
    assert top_k(integer_vectors(table.limit(0)), "id = 0").count() == 0


def test_clustered_vectors_are_searched_in_few_cells(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 16))
    whole = np.floor(300 * (centres[rng.integers(0, 20, 3000)] + 0.1 * rng.normal(size=(3000, 16))))
    whole[::100] = 0  # a zero vector scores 0 with all others
    whole[1::100] = np.floor(-0.1 * whole[1::100])
    monkeypatch.setattr(knn, "GROUP_QUERIES", 10)
    monkeypatch.setattr(knn, "SAMPLE", 500)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "id long, v array<double>")
    out = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(table, "id % 50 in (0, 1, 2)", k=3).collect()}
    want = {}
    for q in [i for i in range(3000) if i % 50 < 3]:
        scores = whole @ whole[q]
        scores[q] = -np.inf
        want |= {(q, rank): (int(i), int(scores[i])) for rank, i in enumerate(np.argsort(-scores, kind="stable")[:3], 1)}
    assert out == want

    pivots = knn.place_pivots(whole[:500])
    away = knn.angles(whole, pivots)
    cell = away.argmin(axis=1)
    longest = np.array([np.linalg.norm(whole[cell == c], axis=1).max(initial=0) for c in range(len(pivots))])
    asked = whole[2:3]
    reached = np.partition(whole[:500] @ asked[0], -3)[-3:-2]
    least, most = knn.needed_angles(pivots, longest, asked, reached)
    own = away[np.arange(3000), cell]
    inside = (own >= least[cell]) & (own <= most[cell])
    assert inside.mean() < 0.2 and (whole[~inside] @ asked[0]).max() < reached[0]
