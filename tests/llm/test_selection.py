"""Sharding, mixing and language identification."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadcast.llm.language import identify_languages, keep_identified, learn_profiles, score_limits
from loadcast.llm.mixing import mix_documents, mix_report
from loadcast.llm.sharding import permute, shard_rows, sharded_digest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("size", [1, 2, 3, 10, 255, 256, 257, 5000])
def test_permutation_uses_every_number_once(size):
    out = permute(np.arange(size), size, seed=3)
    assert sorted(out.tolist()) == list(range(size))
    assert size < 200 or (out != permute(np.arange(size), size, seed=4)).mean() > 0.9


def test_shards_are_even_gapless_and_independent_of_layout(spark):
    rows = [(i, f"text {i}", None, "a", i) for i in range(103)] + [(None, None, None, None, None), (7, "text 7", None, "a", 7), (7, "other", None, "a", 7)]
    docs = spark.createDataFrame(rows, DOCUMENT).withColumnRenamed("n_chars", "Shard").withColumnRenamed("source", "number")
    out = shard_rows(docs, 4)
    assert out.columns == ["doc_id", "text", "lang", "number", "shard", "slot"]
    slots = defaultdict(list)
    for r in out.collect():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [26, 26, 27, 27]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shard_rows(docs.repartition(5, "text"), 4)
    assert Counter(out.collect()) == Counter(again.collect())
    assert shard_rows(docs.limit(0), 4).count() == 0


def test_shard_digest_measures_utf8(spark):
    docs = spark.createDataFrame([(1, "é", None, None, None), (2, None, None, None, None)], DOCUMENT)
    rows = {r.doc_id: r for r in sharded_digest(docs, 2).collect()}
    assert (rows[1].size, rows[2].size, rows[2].text_crc32, rows[1].grown_shard) == (18, 16, 0, None)


def expected_targets(sizes: dict, weights=(1, 2, 3)) -> dict:
    """Share all words by weight and share the excess over each limit again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, capped = {}, set()
    while True:
        free = [s for s in order if s not in capped]
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in order}
        over = {s for s in free if target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" for _ in range(rng.randint(0, 30))), None, rng.choice(["a", "a", "a", "a", "b", "é", None, "tiny"] if i % 9 else ["a", "c"]), 0) for i in range(3000)]
    rows += [(3001, None, None, "blank", 0), (3002, " \t\n", None, "blank", 0), (3003, "x" * 100_000 + "\x0by", None, "c", 0)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    out = mix_report(docs).collect()
    assert len(out) == len(rows)
    source, sizes, taken = {r[0]: r[3] for r in rows}, Counter(), Counter()
    for r in out:
        text = next(x[1] for x in rows if x[0] == r.doc_id) if r.doc_id > 2990 else rows[r.doc_id][1]
        assert r.size == len((text or "").split())
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    targets = expected_targets(sizes)
    for r in out:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
    assert all(abs(taken[s] - targets[s]) <= 15 for s in sizes), (taken, targets)
    mixed = Counter(r.doc_id for r in mix_documents(docs).collect())
    assert all(mixed[r.doc_id] * r.size == r.taken for r in out)
    assert mix_report(docs.limit(0)).count() == 0


def test_languages_are_recognised_on_unseen_documents(spark):
    rng = random.Random(2)
    parts = {"aa": ["ba", "ko", "li", "mun"], "bb": ["str", "ée", "ov", "ka"], "cc": ["кот", "дом", "ли"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30)).title(), lang, None, 0)
            for i in range(300) for lang in [rng.choice(list(parts))]]
    odd = [(300, None, "aa", None, 0), (301, "12 %", "aa", None, 0), (302, "", None, None, 0), (None, "balimun koko", None, None, 0), (303, "漢字", None, None, 0)]
    docs = spark.createDataFrame(rows + odd, DOCUMENT)
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    unseen = [i for i, *_ in rows if found[i].held_out]
    assert 40 < len(unseen) < 110 and all(found[i].lang_pred == rows[i][2] for i in unseen)
    assert [found[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3 and found[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.doc_id for r in keep_identified(docs).collect()} == {None, *range(300)}
    assert {r.lang_pred for r in identify_languages(spark.createDataFrame(odd[:1], DOCUMENT)).collect()} == {"und"}


def test_texts_in_no_learned_language_are_dropped(spark):
    rng = random.Random(4)
    # Made-up texts: words drawn from a few sentences per language, and letters in random order.
    learned = {
        "en": "all human beings are born free and equal in dignity and rights they are endowed with reason and conscience and should act towards one another in a spirit of brotherhood everyone has the right to life liberty and security of person",
        "de": "alle menschen sind frei und gleich an würde und rechten geboren sie sind mit vernunft und gewissen begabt und sollen einander im geist der brüderlichkeit begegnen jeder hat das recht auf leben freiheit und sicherheit der person",
    }
    finnish = "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan heille on annettu järki ja omatunto ja heidän on toimittava toisiaan kohtaan veljeyden hengessä"
    rows = [(i, " ".join(rng.choices(learned[lang].split(), k=rng.randint(20, 200))), lang, None, 0) for i in range(300) for lang in [rng.choice(["en", "de"])]]
    odd = [(300, finnish, None, None, 0), (301, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=400)), "en", None, 0),
           (302, "everyone has the right to life " * 50, None, None, 0)]
    kept = {r.doc_id for r in keep_identified(spark.createDataFrame(rows + odd, DOCUMENT)).collect()}
    assert kept == {*range(300), 302}


def test_limits_of_a_rare_language_come_from_all_its_texts(spark):
    # Made-up texts: words of random letters, each language with an alphabet of its own.
    rng = np.random.default_rng(8)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 3)) for _ in range(4))
    rows = spark.createDataFrame([("common", text("abcdefgh")) for _ in range(20_000)] + [("rare", text("wxy")) for _ in range(36)], "lang string, text string")
    profiles = learn_profiles(rows)
    rare = profiles.languages.index("rare")
    together, alone = score_limits(rows, profiles), score_limits(rows.where("lang = 'rare'"), profiles)
    assert together[rare, 63] == alone[rare, 63] != together[1 - rare, 63]
