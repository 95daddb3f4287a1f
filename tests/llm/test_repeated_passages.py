"""Removed passages against a plain search for every window in all earlier documents."""

import random
import re

import pytest

from fraudlens.llm import repeated_passages


def expected(rows, window):
    words = [(i, re.findall("[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1) if i is not None else ():
            passage = tuple(w[k:k + window])
            first[passage] = min(i, first.get(passage, i))
    result = []
    for i, w in words:
        gone = {j for k in range(len(w) - window + 1) if i is not None and first[tuple(w[k:k + window])] < i for j in range(k, k + window)}
        result.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(result, key=str)


def texts(rng):
    """Made-up texts that share passages of many lengths, from a small vocabulary."""
    vocabulary = [f"w{i}" for i in range(12)] + ["é", "W1", "x y"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice([4, 7, 8, 13, 30]))] for _ in range(12)]
    rows = []
    for i in rng.sample(range(1000), 60):
        words = []
        for _ in range(rng.randrange(6)):
            words += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randrange(20))]
        rows.append((i, " \n".join(words)))
    rows += rows[:5] + [(rows[0][0], rows[7][1]), (None, rows[3][1]), (None, None), (2000, None), (2001, ""), (2002, " \t")]
    return rows + [(2003, "again " * 500), (2004, "again " * 30)]


@pytest.mark.parametrize("window,common,size", [(13, 100_000, 8 << 20), (7, 3, 300), (7, 100_000, 8 << 20)])
def test_equals_plain_search(spark, monkeypatch, window, common, size):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "GROUP_CHARS", size)
    monkeypatch.setattr(repeated_passages, "SHORT_CODES", min(common, 1 << 16))
    rows = texts(random.Random(window))
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, key string").repartition(5)
    found = repeated_passages.remove_repeated_passages(table, window)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, window)


def test_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
