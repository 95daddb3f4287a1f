"""Groups of near copies against a comparison of all pairs."""

import random
import re

import pytest

from fraudlens.llm import shingle_join


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", lower(text))
        whole = [tuple(words)] if words else []
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if len(words) >= width else set(whole)
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return sorted((i, len(s), group[i]) for i, s in sets.items())


def edited_copies(rng, bases, copies):
    vocabulary = [f"w{i}" for i in range(40)]
    rows = []
    for _ in range(bases):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 5, 8, 12, 16, 30, 60, 150]))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = [rng.choice(vocabulary)] * rng.randrange(3) or ["x"]
            rows.append((3 * len(rows), " ".join(words)))
    return rows + [(5000, None), (5001, ""), (5002, " \n\t"), (5003, "É é ß"), (5004, "É é ß")]


@pytest.mark.parametrize("width,percent,block,size", [(4, 85, 256, 16 << 20), (2, 80, 8, 4000)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, percent, block, size):
    monkeypatch.setattr(shingle_join, "_BLOCK", block)  # small blocks, so that groups are split
    monkeypatch.setattr(shingle_join, "_BLOCK_BYTES", size)
    rows = edited_copies(random.Random(width), 25, 14)
    found = shingle_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), width, percent)
    assert sorted(map(tuple, found.collect())) == expected(rows, width, percent)


def test_keeps_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text, 1), (2, text + " more", 2), (9, "another text", 3), (None, text, 4), (None, None, 5)]
    kept = shingle_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, set int"))
    assert kept.columns == ["doc_id", "text", "set"]
    assert sorted(r.set for r in kept.collect()) == [2, 3, 4, 5]


def test_repeated_rows_and_ids_lose_copies_only(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(2, text), (2, text), (4, text + " more"), (4, "a text of its own"), (5, "..."), (5, "..."), (5, "!"), (None, text)]
    kept = shingle_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(2, text), (4, "a text of its own"), (5, "..."), (5, "!"), (None, text)], key=str)


def test_empty_table(spark):
    assert shingle_join.link_documents(spark.createDataFrame([], "doc_id long, text string"), 4, 85).count() == 0
