"""Similarity operators against brute force on small hand-made texts (with copies, case and spacing
variants, short texts and NULL-free edge cases)."""

from __future__ import annotations

import glob
import itertools
import math
import os
import random
import re

import pytest

from fraudlens.operators import similarity
from fraudlens.session import release, shared_dir

WORDS = "win cash now call you prize sale ka hai aap mubarak inaam jeet number rabta".split()


def _texts(seed: int = 7, n: int = 80):
    # Made-up texts from a small word list, with near copies, case and spacing variants.
    rnd = random.Random(seed)
    base = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randint(2, 12))) for _ in range(25)]
    out = []
    for i in range(n):
        t = rnd.choice(base)
        r = rnd.random()
        if r < 0.2:
            t = t.upper()
        elif r < 0.35:
            t = t.replace(" ", "  ", 1)
        elif r < 0.6:
            w = t.split()
            w[rnd.randrange(len(w))] = rnd.choice(WORDS)
            t = " ".join(w)
        out.append((i + 1, t))
    out.append((1000, "a b"))   # fewer than three words: no shingles
    out.append((1001, ""))
    return out


def _shingles(text):
    w = [x for x in re.split(r"[ \t\n\x0b\f\r]+", text.lower()) if x]
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def _keepers(rows):
    best = {}
    for i, t in rows:
        best[t] = min(best.get(t, i), i)
    return sorted((i, t) for t, i in best.items())


def _brute_pairs(rows, t):
    ks = [(i, _shingles(x)) for i, x in _keepers(rows)]
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(ks, 2):
        if sa and sb:
            j = len(sa & sb) / len(sa | sb)
            if j >= t:
                out[(min(a, b), max(a, b))] = j
    return out


def test_jaccard_pairs_equal_brute_force(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, "id long, body string")
    got = {(r.a, r.b): r.similarity for r in similarity.jaccard_pairs(similarity.keepers(docs), 0.8).collect()}
    want = _brute_pairs(rows, 0.8)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_minhash_pairs_meet_error_bounds(spark):
    rows = _texts(seed=11)
    docs = spark.createDataFrame(rows, "id long, body string")
    got = {(r.a, r.b): r.estimate for r in similarity.minhash_pairs(similarity.keepers(docs), 0.7).collect()}
    truth = _brute_pairs(rows, 0.0)
    assert all(truth.get(k, 0) >= 0.6 for k in got)
    assert all(abs(got[k] - truth[k]) <= 0.1 for k in got)
    high = [k for k, v in truth.items() if v >= 0.9]
    assert sum(k in got for k in high) >= 0.9 * len(high)


def _candidates(monkeypatch, search):
    """How many pairs of texts ``search`` compares."""
    verify, counts = similarity._verify, []

    def counted(cands, *rest):
        counts.append(cands.count())
        return verify(cands, *rest)

    monkeypatch.setattr(similarity, "_verify", counted)
    return search().collect(), sum(counts)


@pytest.mark.parametrize("search", [similarity.near_copy_links, similarity.jaccard_pairs])
def test_texts_that_differ_in_a_code_are_compared_as_one(spark, monkeypatch, search):
    # Made-up login codes. Those with a bar resemble each other, but not quite the others.
    text = "is your login code for this shop do not share it with anyone"
    rows = [(i, f"{100000 + i} {text}") for i in range(100)] + [(i, f"{100000 + i} | {text}") for i in range(100, 160)]
    got, compared = _candidates(monkeypatch, lambda: search(spark.createDataFrame(rows, "id long, body string"), 0.8))
    want = _brute_pairs(rows, 0.8)
    assert compared < 1000
    assert {(min(r.a, r.b), max(r.a, r.b)) for r in got} <= want.keys()
    if search is similarity.jaccard_pairs:
        assert len(got) == len(want)
    linked = similarity.connected_components(spark.createDataFrame(rows, "id long, body string"), spark.createDataFrame([(r.a, r.b) for r in got], "a long, b long"))
    every = similarity.connected_components(spark.createDataFrame(rows, "id long, body string"), spark.createDataFrame(sorted(want), "a long, b long"))
    assert sorted(linked.collect()) == sorted(every.collect())


@pytest.mark.parametrize("edges_per_task", [1 << 20, 16])
def test_connected_components_equal_union_find(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(similarity, "EDGES_PER_TASK", edges_per_task)
    rnd = random.Random(3)
    nodes = list(range(1, 200))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(120)] + [(5, 5)] + [(150, n) for n in range(100, 140)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(c) for c in comp.values() for n in c}
    got = similarity.connected_components(spark.createDataFrame([(n,) for n in nodes], "id long"),
                                          spark.createDataFrame(edges, "a long, b long"))
    assert {r.id: r.cluster_id for r in got.collect()} == want


def test_cosine_top_k_equal_brute_force(spark):
    from pyspark.ml.feature import HashingTF

    rows = _texts(seed=5, n=60)
    docs = spark.createDataFrame(rows, "id long, body string")
    probes = spark.createDataFrame([(3,), (10,), (10,), (999,)], "id long")
    got = {(r.probe_id, r.rank): (r.neighbor_id, r.cosine) for r in similarity.cosine_top_k(docs, probes, 5).collect()}
    # Brute force with the same tokens, buckets and IDF.
    htf = HashingTF(numFeatures=1 << 18)
    tok = {}
    for i, t in rows:
        low = t.lower()
        if low and not re.sub(r"[ \t\n\x0b\f\r]", "", low):
            words = []
        else:
            words = re.split(r"[ \t\n\x0b\f\r]", re.sub(r"[ \t\n\x0b\f\r]+\Z", "", low))
        vec = {}
        for w in words:
            b = htf.indexOf(w)
            vec[b] = vec.get(b, 0) + 1
        tok[i] = vec
    n = len(rows)
    df = {}
    for v in tok.values():
        for b in v:
            df[b] = df.get(b, 0) + 1
    idf = {b: math.log((n + 1) / (d + 1)) for b, d in df.items()}
    vecs = {i: {b: c * idf[b] for b, c in v.items()} for i, v in tok.items()}
    norm = {i: math.sqrt(sum(x * x for x in v.values())) for i, v in vecs.items()}
    for p in (3, 10):
        scores = []
        for i in vecs:
            if i == p or norm[i] == 0:
                continue
            dot = sum(vecs[p][b] * vecs[i].get(b, 0.0) for b in vecs[p])
            scores.append((-(dot / (norm[p] * norm[i])), i))
        scores.sort()
        for rank, (neg, i) in enumerate(scores[:5], start=1):
            nid, cos = got[(p, rank)]
            assert cos == pytest.approx(-neg, abs=1e-9)
            if abs(scores[rank - 1][0] - neg) < 1e-12 and nid != i:
                assert abs(-neg - cos) < 1e-9
    assert not any(k[0] == 999 for k in got)


def test_lookalikes_of_a_campaign_are_compared_by_kind(spark, monkeypatch):
    """Messages that differ in a number only are compared with the nearest probe of their kind, and not with each."""
    multiplied, counts = similarity._multiplied, []

    def counted(pairs):
        counts.append(pairs.count())
        return multiplied(pairs)

    monkeypatch.setattr(similarity, "_multiplied", counted)
    # Made-up campaign with a phone number for each message, and other texts, so that its words have a weight.
    text = "your card is blocked today so verify your name and your pin at this office or call"
    rows = [(i, f"{text} {5550000 + i}") for i in range(200)] + [(i, "lunch at home then") for i in range(200, 400)]
    docs = spark.createDataFrame(rows, "id long, body string")
    got = similarity.lookalikes(docs, docs.where("id < 100").select("id"), docs.select("id"), 0.2).collect()
    assert {r.id for r in got} == set(range(100, 200))
    assert sum(counts) < 1000


def test_near_copies_keep_one_table_on_disk(spark):
    """Intermediate tables are several times as large as the texts, so each goes when the next one is written."""
    def tables():
        return set(glob.glob(os.path.join(shared_dir(spark), "jobs", "table-*")))

    before = tables()
    docs = spark.createDataFrame([(i, f"win a new phone today and call us now please code {i}") for i in range(20)], "id long, body string")
    links = similarity.near_copy_links(docs, 0.5)
    assert len(tables() - before) == 1
    assert {r.id for r in similarity.connected_components(docs, links).where("cluster_id = 0").collect()} == set(range(20))
    release(links)
    assert tables() == before
