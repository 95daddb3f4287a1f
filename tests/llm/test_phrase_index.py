"""Benchmark passages against a search of all windows in all texts."""

import random
import re

from fraudlens.llm import phrase_index

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, width):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - width + 1)) if w else ():
            windows.setdefault(tuple(w[k:k + width]), set()).add(str(item))
    rows = []
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for k in range(len(w)):
            for n in range(1, width + 1):
                if names := windows.get(tuple(w[k:k + n])) if k + n <= len(w) else None:
                    hit |= set(range(k, k + n))
                    found |= names
        rows.append((doc, len(w), len(hit), len(found), sorted(found)))
    return sorted(rows, key=str)


def test_overlap_equals_search_of_all_windows(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["a", "B", "c", "é", "7"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    documents = [(i, text(rng.randrange(60))) for i in range(200)] + [(None, "a b c a"), (7, None), (7, "a")]
    items = [(i, text(rng.randrange(9))) for i in range(25)] + [(3, None), (5, "a")]
    found = phrase_index.overlap_with_items(spark.createDataFrame(documents, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, found.collect()), key=str) == expected(documents, items, 4)


def test_proximity_finds_scattered_words(spark, tmp_path):
    documents = spark.createDataFrame([(1, "red x green y blue"), (2, "blue green red"), (3, "red" + " x" * 9 + " green blue")],
                                      "doc_id long, text string")
    index = phrase_index.build_index(documents.coalesce(1), str(tmp_path / "index"))
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    assert phrase_index.find_phrases(index, items).count() == 0
    near = phrase_index.find_phrases(index, items, within=4).collect()
    assert sorted((r["place"], r["first"], r["last"]) for r in near) == [(0, 0, 4), (1, 0, 2)]


def test_removes_contaminated_documents_and_keeps_columns(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"some {passage} text", "a"), (None, passage, "b"), (None, "clean", "c"), (2, None, "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, found string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(r["found"] for r in phrase_index.remove_contaminated(documents, items).collect()) == ["c", "d"]
    assert phrase_index.remove_contaminated(documents, items.limit(0)).count() == 4
