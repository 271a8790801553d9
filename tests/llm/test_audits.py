"""N-gram overlap join, vocabulary divergence and the filter audit against brute force."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadcast.llm import filter_audit, jaccard
from loadcast.llm.divergence import source_divergence
from loadcast.llm.filter_audit import Node, filter_interactions, insert, terminals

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


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_always_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for size in [3, 9, 10, 11, 12, 15, 20, 31, 64, 100, 333, 2000] * 6:
        whole = rng.integers(0, 2**64, size + size // 3 + 2, dtype=np.uint64)
        a = np.unique(whole[:size])
        b = a
        while 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):  # drift until the sets are no longer linked
            linked = b
            b = np.unique(np.append(np.delete(b, rng.integers(len(b))), whole[size + rng.integers(len(whole) - size)]))
            if rng.random() < 0.4 and len(b) > 2:
                b = np.delete(b, rng.integers(len(b)))
        if len(linked) == len(a) and (linked == a).all():
            continue
        keys, owners = jaccard.part_keys([a, linked], percent)
        assert set(keys[owners == 0].tolist()) & set(keys[owners == 1].tolist()), (size, len(linked))


@pytest.mark.parametrize("tile", [jaccard.TILE_NGRAMS, 1500])
def test_overlap_join_matches_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard, "TILE_NGRAMS", tile)
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randint(3, 60))) for _ in range(50)]
    for length in (14, 40, 90):  # families whose members are partly similar to each other
        base = words(rng, length)
        for _ in range(60):
            copy = base[:]
            for _ in range(rng.randint(0, 3)):
                copy[rng.choice([0, 1, length - 1, rng.randrange(length)])] = "new" + str(rng.randint(0, 9))
            texts.append("  ".join(copy[: length - rng.randint(0, 2)]))
    texts += texts[:10] + [texts[0].upper(), None, "", " \n", "one", "ONE", "one two", "one two", "É x y", "é x y", " ".join(words(rng, 30_000))]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, texts[1], None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENT)

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))}

    sets = [shingles(t) for t in texts]
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 90 * len(a | b)]
    want = smallest_reachable(range(len(texts)), linked)
    out = jaccard.ngram_jaccard_join(docs, words=3, percent=90).collect()
    assert len(out) == len(rows) and len(linked) > 500
    for r in out:
        assert (r.n_shingles, r.component_id) == ((len(sets[r.doc_id]), want[r.doc_id]) if r.doc_id is not None else (len(sets[1]), None)), r
    assert jaccard.ngram_jaccard_join(docs.limit(0)).count() == 0


def test_bitmaps_never_hide_an_overlap():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 400, rng.integers(1, 300), dtype=np.uint64)) for _ in range(40)]
    for a, b in itertools.combinations(sets, 2):
        flipped = ((np.bincount(a.astype(int) % 64, minlength=64) + np.bincount(b.astype(int) % 64, minlength=64)) & 1).sum()
        assert jaccard.overlap_bound(np.array([len(a)]), len(b), np.array([flipped]))[0] >= len(np.intersect1d(a, b))


def expected_divergence(rows):
    """The report of ``source_divergence`` by direct counting over (text, lang, source) rows."""
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    langs = defaultdict(list)
    for text, lang, source in rows:
        langs[lang or ""].append((source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))))
    out = []
    for lang, docs in langs.items():
        kept = sorted(t for t, n in Counter(t for _, terms in docs for t in set(terms)).items() if n >= 10)
        per_source = {s: Counter() for s, _ in docs}
        for s, terms in docs:
            per_source[s].update(t for t in terms if t in set(kept))
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        usual, own = shares(sum(per_source.values(), Counter())), {s: shares(c) for s, c in per_source.items()}
        for s, p in own.items():
            parts = {"pair": [(-sum(f(p[t], q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s],
                     "term": [(-f(p[t], usual[t]), t.encode()) for t in kept if per_source[s][t] and p[t] > usual[t]]}
            for part, items in parts.items():
                ranked = sorted(items)[: 10 if part == "term" else None]
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return out


def test_divergence_matches_direct_counts(spark):
    rng = random.Random(8)
    vocabulary = ["Straße", "É", "é", "THE", "the", "x1y", *words(rng, 60)]
    rows = []
    for _ in range(400):
        lang, source = rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "a", "a", "b", "ü", None, "c"])
        start = {"a": 0, "b": 10, "ü": 30}.get(source, 20)
        rows.append((" ".join(rng.choices(vocabulary[start : start + 30], k=rng.randint(0, 25))) + rng.choice(["", ".", "\n-"]), lang, source))
    rows += [rows[0]] * 50 + [(rows[0][0], "en", "b"), (None, "fr", "a"), ("bonjour", "fr", "b"), ("12 %", "de", "only signs"), ("word " * 50_000, "en", "a")]
    docs = spark.createDataFrame([(i, *r, 0) for i, r in enumerate(rows)], DOCUMENT).withColumnRenamed("n_chars", "term")
    assert sorted(tuple(r) for r in source_divergence(docs).collect()) == sorted(expected_divergence(rows))
    assert source_divergence(docs.limit(0)).count() == 0


def test_trie_keeps_every_text():
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(600)]
    root = Node(b"")
    for i, text in enumerate(texts):
        insert(root, text, 1000 - i).rows[i] += 1
    found = {node.text: (node.least, set(node.rows)) for node in terminals(root)}
    assert found == {t: (1000 - max(i for i, u in enumerate(texts) if u == t), {i for i, u in enumerate(texts) if u == t}) for t in texts}


@pytest.mark.parametrize("size", [filter_audit.RANGE_BYTES, 3000])
def test_filter_audit_matches_every_order(spark, monkeypatch, size):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", size)
    rng = random.Random(5)
    some = [" ".join(rng.choices(vocabulary, k=rng.choice([5, 199, 200, 201, 300]))) + rng.choice(["", "", " ABCDEFGH" * 9, " $", "é"])
            for vocabulary in [["a", "b"], words(rng, 400), words(rng, 150)] for _ in range(12)]
    rows = [(i, rng.choice(some + [None, "", "x"]), None, rng.choice(["a", "b", None]), 0) for i in rng.sample(range(1000), 250)]
    rows += [rows[0], rows[0], (rows[1][0], some[0], None, "b", 0), (None, some[1], None, "a", 0), (None, some[1], None, "a", 0), (2000, "w " * 60_000, None, "long", 0)]
    labels = [(r[0], rng.randint(0, 1), rng.choice([0, 1, None])) for r in rows[:100]] + [(rows[5][0], 1, 1), (None, 1, 1), (5000, 1, 1)]
    least, good, toxic = {}, {d for d, q, _ in labels if q and d is not None}, {d for d, _, t in labels if t and d is not None}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))

    def fails(doc_id, text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (len(found) < 200, 100 * len(set(found)) < 50 * len(found), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search(r"[#$%&*|]", text),
                  doc_id is not None and least[text] < doc_id)
        return {name for name, failed in zip("ABCDE", checks) if failed}

    judged = [(source or "", doc_id, fails(doc_id, text or "")) for doc_id, text, _, source, _ in rows]
    want, credit = defaultdict(Counter), Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part, doc_id, failed in judged:
            gone = False
            for step, name in enumerate(order, 1):
                tally = want[part, order, step]
                tally["unique_fails"] += failed == {name}
                tally["redundant"] += gone and name in failed
                if not gone and name in failed:
                    gone = True
                    tally.update({"removed": 1, "good_lost": doc_id in good, "toxic_lost": doc_id in toxic})
                    credit[part, name] += 1
                tally["kept"] += not gone
    docs = spark.createDataFrame(rows, DOCUMENT).repartition(7)
    out = filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(out) == len(want) == 600 * 4
    for r in out:
        tally = want[r.part, r.filter_order, r.step]
        assert all(r[c] == tally[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")), r
        assert r.shapley == credit[r.part, r.filter_order[r.step - 1]], r
    assert filter_interactions(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
