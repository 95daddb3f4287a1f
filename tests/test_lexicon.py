"""Rewrites of tokens with lookup lists."""

from __future__ import annotations

import pytest

from conftest import data_dir
from fraudlens.operators import lexicon
from fraudlens.plans import text_jobs


@pytest.mark.parametrize("rewrite, lookup, want", [
    (lexicon.remove_words, [("ka",), ("ka",), (None,)], [["", "hai", "hai"], [], []]),
    (lexicon.standardize, [("hai", "he"), ("ka", "KE"), (None, "x"), ("", None)], [["ka", "", "he", "he"], ["ka"], []]),
])
def test_messages_are_rewritten_in_place(spark, capsys, rewrite, lookup, want):
    # Made-up tokens and lists. "ka" has two canonical forms, so it stays.
    docs = spark.createDataFrame([(1, ["ka", "", "hai", "hai"]), (1, ["ka"]), (2, [])], "id long, words array<string>")
    if rewrite is lexicon.standardize:
        lookup = spark.createDataFrame([*lookup, ("KA", "ko")], "variant string, canonical string")
    else:
        lookup = spark.createDataFrame(lookup, "word string")
    got = rewrite(docs, "words", lookup)
    assert sorted(r.words for r in got.collect()) == sorted(want)
    got.explain()
    # Exploded tokens would have to be sorted to gather them again.
    assert "Generate" not in capsys.readouterr().out


def test_spellings_are_split_and_counted_once(spark, capsys):
    text_jobs.spelling_by_skeleton(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("split("), plan.count("Generate"), plan.count("Join")) == (1, 1, 0)


def test_most_frequent_spelling_of_a_skeleton(spark):
    # Made-up tokens: two spellings are equally frequent, some are vowels only, and some are no words.
    tokens = ["nahi", "nahi", "nhi", "nhi", "nahhi", "aa", "aa", "io", "Nahi", "nahi!", "n1", "", None]
    found = lexicon.skeleton_canonical(spark.createDataFrame([(t,) for t in tokens], "token string"))
    assert sorted(map(tuple, found.collect())) == [
        ("aa", "", 2, "aa"), ("io", "", 1, "io"), ("nahhi", "nh", 1, "nahi"), ("nahi", "nh", 2, "nahi"), ("nhi", "nh", 2, "nahi")]
    assert lexicon.skeleton_canonical(spark.createDataFrame([], "token string")).count() == 0
