"""The whole pipeline on a small corpus."""

import random

import corpus_pipeline


def test_all_stages_with_clashing_columns(spark, tmp_path):
    """The columns beside id, text and source are made up to clash with names that stages use."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9)))
    texts = [" ".join(word() for _ in range(60)) + "." for _ in range(40)]
    passage = " ".join(word() for _ in range(30))
    rows = [(i, text, f"site{i % 3}") for i, text in enumerate(texts)]
    rows += [(100, texts[0], "site0"), (101, texts[1] + " more", "site1"), (102, f"{texts[2]} {passage}", "site2"), (103, "$$$ !!!", "site0"),
             (104, None, "site1"), (105, "", None), rows[3]]
    clashing = [(*row, 1, "a", 2.0, "b") for row in rows]
    schema = "doc_id long, text string, source string, slot int, found string, m double, key string"
    spark.createDataFrame(clashing, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(range(40))
    assert sorted(r.start for r in found)[0] == 0
