"""Pseudonyms found with less work stay the same."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudlens.llm import pseudonyms

# Made up for the test: no person has these addresses, numbers and keys.
TEXTS = ["tel+49 30 1234567 x10.0.0.1, (030) 1234567", "_a.b@example.org -c@example.org é.d@example.org", "x-0123456789abcdef0123456789abcdef_GB82 WEST 1234 5698 7654 32",
         "éMay 5, 1984 on 31.12.1999x 4111 1111 1111 1111", "1984-02-29 a2001-03-04", "no data", "", None]


def test_places_inside_words_are_ruled_out_without_losing_matches(spark):
    kinds = "|".join(pattern for pattern in (pseudonyms._EMAIL, pseudonyms._SECRET, pseudonyms._IBAN, pseudonyms._ADDRESS, pseudonyms._NAMED_DATE,
                                             pseudonyms._DATE, pseudonyms._PHONE, pseudonyms._CARD, pseudonyms._NATIONAL))
    assert pseudonyms.PERSONAL.startswith(pseudonyms._START)
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    for r in texts.select(*[F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (pseudonyms.PERSONAL, kinds)]).collect():
        assert r[0] == r[1]


def test_dates_do_not_depend_on_how_many_moves_come_first(spark, monkeypatch):
    dates = spark.range(0, 73_049, 365).select(F.col("id").alias("doc_id"), F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    found = []
    for moves in (1, pseudonyms._FEW_MOVES, 400):
        monkeypatch.setattr(pseudonyms, "_FEW_MOVES", moves)
        found.append(sorted(map(tuple, pseudonyms.pseudonymise(dates, "key").collect())))
    assert found[0] == found[1] == found[2]
    assert len({text for _, text, _ in found[0]}) == dates.count()
