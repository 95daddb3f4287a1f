"""Best documents against a score of every document for every item."""

import math
import random
import re

import pytest

from fraudlens.llm import impact_search

TERM = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, count):
    terms = [(i, terms_of(text)) for i, text in documents if i is not None]
    terms = [(i, t) for i, t in terms if t]
    n, total = len(terms), sum(len(t) for _, t in terms)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms_of(text))
    rows = []
    for item, query in queries.items():
        weights = {q: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(q in t for _, t in terms) + 1))) for q in query} if n else {}
        scored = []
        for i, t in terms:
            m = 100 - 50 + 50 * len(t) * n // total
            scored.append((-sum(weights[q] * (10**9 * t.count(q) // (1000 * t.count(q) + 20 * m)) for q in query if q in t), i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scored if s[0] < 0)[:count], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("count,depth,size,block", [(50, 64, 16 << 20, 1 << 20), (3, 1, 16 << 20, 1 << 20), (5, 2, 2000, 9)])
def test_equals_full_scores(spark, monkeypatch, tmp_path, count, depth, size, block):
    monkeypatch.setattr(impact_search, "_DEPTH", depth)
    monkeypatch.setattr(impact_search, "SEGMENT_BYTES", size)
    monkeypatch.setattr(impact_search, "QUERY_TERMS", block)
    rng = random.Random(depth)
    vocabulary = [f"t{i}" for i in range(60)] + ["É", "é", "T3", "a-b", "x_y", "..."]
    words = lambda n: " ".join(rng.choice(vocabulary[: rng.choice([5, 20, 66])]) for _ in range(n))
    documents = [(i, words(rng.randrange(80))) for i in rng.sample(range(900), 150)]
    documents += documents[:9] + [(950, documents[3][1]), (951, None), (952, ""), (953, "t1 " * 9000), (None, "t1 t2")]
    items = [(i, words(rng.randrange(12))) for i in range(12)] + [(3, "t1 t1 t9"), (3, "t1 t1 t9"), (None, "t4 T5"), (30, None), (31, "unheard-of")]
    index = impact_search.build_index(spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(3),
                                      str(tmp_path / "index"))
    found = impact_search.best_documents(index, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), count)
    assert sorted(map(tuple, found.collect()), key=str) == expected(documents, items, count)


def test_empty_tables(spark, tmp_path):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert impact_search.best_documents(impact_search.build_index(nothing, str(tmp_path / "a")), items).count() == 0
    index = impact_search.build_index(spark.createDataFrame([(1, "a")], nothing.schema), str(tmp_path / "b"))
    assert impact_search.best_documents(index, items.limit(0)).count() == 0
