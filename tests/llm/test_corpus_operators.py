"""Small texts, made up for these tests, with results that can be worked out by hand or by plain Python."""

import datetime
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fraudlens.llm import (line_dedup, pseudonyms, quality_classifier, quality_rules, source_mixing, token_files,
                           url_filters, warc_archive)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def prose(rng, n):
    return " ".join("".join(rng.choice("aeioubcdfg") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."


def test_measures_of_a_text(spark):
    text = "a b c d e\na b c d e\n\n\nx#$ é"
    row = quality_rules.judge(documents(spark, [text, None, ""])).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (12, 14, 2, 1, 10)
    assert [r.n_words for r in row[1:]] == [0, 0] and all(r.base_failed and not r.kept for r in row[1:])


def test_rules_reject_junk_and_keep_prose(spark):
    rng = random.Random(1)
    good = [prose(rng, 80) for _ in range(60)]
    junk = [prose(rng, 80).replace(" ", "$$$ ") for _ in range(8)] + [prose(rng, 80).upper().replace(" ", "!! ") for _ in range(4)]
    docs = documents(spark, good + junk)
    assert [r.doc_id for r in quality_rules.judge(docs).filter("kept").orderBy("doc_id").collect()] == list(range(60))
    assert quality_rules.keep_good(docs.withColumn("m", F.lit(1))).count() == 60
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_classifier_ranks_held_out_texts(spark):
    rng = random.Random(2)
    texts = [prose(rng, 60).replace(" ", "%% ") if i % 4 == 0 else prose(rng, 60) for i in range(400)] + ["", None]
    docs = quality_classifier.describe(documents(spark, texts))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    scored = quality_classifier.score_documents(docs, quality_classifier.train(docs, labels)).orderBy("doc_id").collect()
    assert [r.held_out for r in scored[:50]] == [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)]
    tested = [r for r in scored[:400] if r.held_out]
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in tested]) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)
    unlearned = quality_classifier.train(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score_documents(docs, unlearned).collect()} == {0.5}


def test_classifier_statistics_cover_all_documents(spark):
    texts = [prose(random.Random(i), 5 + i % 40) for i in range(300)] + ["", None, "x" * 100_000]
    docs = quality_classifier.describe(documents(spark, texts).repartition(7))
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 3)] + [(None, 1)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels, sample_rows=20)
    learned = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5]
    x = quality_classifier.features(pa.array(learned, pa.string())).astype(float)
    assert np.allclose(model.mean, x.mean(0), atol=1e-5) and np.allclose(model.scale, x.std(0) + 1e-3, atol=2e-3)
    cuts = np.quantile(model.margin(x), [0.1, 0.5, 0.9])
    assert np.allclose(quality_classifier._share_above(docs.filter("NOT held_out"), model, cuts), [(model.margin(x) >= c).mean() for c in cuts], atol=0.01)
    assert quality_classifier.score_documents(docs.union(docs), model).count() == 606
    empty = docs.limit(0)
    assert quality_classifier.score_documents(empty, quality_classifier.train(empty, labels)).count() == 0


def test_archive_gives_back_every_record(spark, tmp_path):
    long = "é" * 60
    rows = [(5, "http://a/\r\nx", long), (3, "http://b", long), (9, None, "short"), (8, "u", "short"), (7, "v", None), (None, "w", long)]
    warc_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    records = warc_archive.read_archive(spark, str(tmp_path / "a"))
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc_archive.describe_records(records).collect()}
    assert found == {5: (120, "revisit", 3), 3: (120, "response", None), 9: (5, "response", None), 8: (5, "response", None),
                     7: (0, "response", None), None: (120, "revisit", 3)}
    record = {r.page_id: bytes(r.record) for r in records.collect()}
    assert record[3].endswith(b"Content-Length: 120\r\n\r\n" + long.encode() + b"\r\n\r\n")
    assert b"WARC-Target-URI: http://a/%0D%0Ax\r\n" in record[5] and long.encode() not in record[5]


def test_mix_stays_within_one_block_of_the_targets(spark):
    rows = [(i, str(i), "a" if i % 10 < 6 else "b" if i % 10 < 9 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"a": 0.2, "b": 0.5, None: 0.3}
    shares = source_mixing.source_shares(docs, weights)
    assert sum(r.share for r in shares.collect()) == source_mixing.PERIOD
    slots = source_mixing.period_schedule(shares).orderBy("slot").collect()
    assert [r.slot for r in slots] == list(range(source_mixing.PERIOD))
    share, given = {r.source_key: r.share for r in shares.collect()}, Counter()
    for n, row in enumerate(slots, 1):
        assert row.release <= row.slot < row.deadline
        given[row.source_key] += 1
        assert all(abs(given[k] - n * s / source_mixing.PERIOD) < 1 for k, s in share.items())
    plan = source_mixing.mixing_plan(docs, weights)
    assert plan.select("doc_id").distinct().count() == 3000
    used = {r.source: r["count"] for r in plan.groupBy("source").count().collect()}
    assert abs(used["a"] / plan.count() - 0.2) < 0.02
    assert source_mixing.mix_documents(docs.limit(0)).count() == 0


def test_mix_keeps_weights_of_any_number_of_sources(spark):
    rows = [(i, str(i), "large" if i % 3 == 0 else f"s{i % 1201}") for i in range(7206)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter(source for _, _, source in rows)
    shares = {r.source_key[1:]: r.share for r in source_mixing.source_shares(docs).collect()}
    # Slots hold up to 8 documents, so a source with short blocks needs more of them.
    slots = {source: n**source_mixing.SMOOTHING / (n / -(-n // 8)) for source, n in sizes.items()}
    for source, wanted in slots.items():
        assert abs(shares[source] / sum(shares.values()) / (wanted / sum(slots.values())) - 1) <= 1 / source_mixing.LEAST_SLOTS
    assert source_mixing.mixing_plan(docs).select("doc_id").distinct().count() == len(rows)


def test_blocks_of_the_mix_are_full(spark):
    docs = spark.createDataFrame([(i, str(i), "a" if i % 4 else "b") for i in range(2005)] + [(7, "7", "a")] * 3, "doc_id long, text string, source string")
    first = source_mixing.mixing_plan(docs).filter("epoch = 0").groupBy("source", "block").count().collect()
    for source, n in (("a", 1506), ("b", 502)):
        sizes = {r.block: r["count"] for r in first if r.source == source}
        assert [sizes[i] for i in range(len(sizes))] == [8] * (n // 8) + [n % 8]


def test_mix_uses_very_light_sources_seldom(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "LONGEST", 1000)
    docs = spark.createDataFrame([(i, str(i), "a" if i else "b") for i in range(80_000)], "doc_id long, text string, source string")
    used = source_mixing.mixing_plan(docs, {"a": 0.999975, "b": 0.000025}).filter("source = 'b'").count()
    assert 1 <= used <= 3


def test_token_files_equal_the_tokenizer(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  b\n\nc\n d \n", "é – ×, 'ok' it's we'll x'sfoo", "", None, "  a　b  c ", "12,3 a1!b2 <|endoftext|>", "日本語, ok。",
             "\n", "'s 's's ''ll", "é, é. ñ! ß? ×! ÷.", " \n x\n", "word " * 5000, "a\n\n\nb  \n", "a\r\nb"]
    token_files.write_token_files(documents(spark, texts).orderBy(F.desc("doc_id")), path, str(tmp_path / "t"))
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    for text, row in zip(texts, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_token_files_keep_the_order_of_the_mix(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", "a" if i < 300 else "b") for i in range(400)], "doc_id long, text string, source string")
    corpus_pipeline.mixed_documents(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    order = [r.doc_id for r in mixed.orderBy("slot", "doc_id").collect()]
    found = corpus_pipeline.token_offsets(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in found] == order
    assert 10 < sum(i >= 300 for i in order[:100]) < 50


def test_packed_ranks_of_all_lengths_come_back():
    ranks, counts = np.array([0, 255, 256, 65535, 65536, 1 << 24, 2**32 - 1, 7]), np.array([3, 0, 1, 4])
    control, data = (np.frombuffer(b"".join(x), np.uint8) for x in token_files.pack(ranks, counts))
    assert token_files.unpack(control, data, counts).tolist() == ranks.tolist()


def test_lines_of_many_sites_go(spark):
    notice, local = "All rights reserved by nobody.", "A line that one site repeats a lot."
    rows = [(i, f"text {i} stands alone in the corpus\n{notice}\n{local if i % 2 else 'ok'}\nok", "one" if i % 2 else f"s{i}") for i in range(20)]
    rows += [(20, None, "one"), (21, "", None)]
    found = line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [t and t.replace(notice + "\n", "") for _, t, _ in rows]
    assert [r.n_removed for r in found] == [1] * 20 + [0, 0]


def test_menu_entries_need_more_sites_than_long_lines(spark):
    rows = [(i, f"Home\n{'Yes, indeed' if i < 15 else 'No'}\n\na text of page {i}", f"site{i}") for i in range(30)] + [(30, "Home", "site1")]
    found = line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [t.removeprefix("Home").removeprefix("\n") for _, t, _ in rows]


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["on 2018-02-28 and 2018-02-30", "card 4111 1111 1111 1111, 4111111111111112", "call +1 (017) 555-7713 or 10.0.0.1",
             "again 4111 1111 1111 1111", "write to some.one@mail.example.com", None, "", "no personal data, 12 of 300.1.1.1"]
    rows = pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1, 1, 2, 1, 1, 0, 0, 0] and [r.text for r in rows[5:]] == texts[5:]
    assert rows[0].text.endswith("and 2018-02-30") and "2018-02-28" not in rows[0].text
    card = rows[1].text[5:24]
    assert card != "4111 1111 1111 1111" and rows[3].text == f"again {card}"
    digits = [int(c) for c in card if c != " "]
    assert sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_of_european_and_american_forms(spark):
    # Dates and numbers are made up for this test.
    found = ["31.12.1984", "12/31/1984", "31/12/1984", "1.2.1984", "(017) 555-7713", "+33 6 12 34 56 78", "06 12 34 56 78", "0171 1234567",
             "212-555-0123", "612 34 56 78", "3782 822463 10005", "1984-12-31"]
    left = ["31.02.1984", "3782 822463 10006", "13/13/1984", "version 1.2.3", "1,234,567.89"]
    rows = pseudonyms.pseudonymise(documents(spark, [f"so {x}, yes" for x in found + left]), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1] * len(found) + [0] * len(left)
    new = [r.text[3:-5] for r in rows]
    assert new[len(found):] == left and all(a != b for a, b in zip(new, found))
    shape = lambda x: "".join("0" if c.isdigit() else c for c in x)
    assert [shape(x) for x in new[:3] + new[4:12]] == [shape(x) for x in found[:3] + found[4:]]
    day, month, year = new[0].split(".")
    assert new[2] == f"{day}/{month}/{year}" and new[11] == f"{year}-{month}-{day}" and int(new[1].split("/")[1]) > 12


def test_equal_dates_stay_linked_in_every_form(spark):
    # Dates are made up for the test.
    days = [datetime.date(1984, 1, 1) + datetime.timedelta(37 * i) for i in range(100)]
    forms = ["%Y-%m-%d", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    late = lambda d: ["%m/%d/%Y"] if d.day > 12 else []
    texts = [" | ".join(d.strftime(f) for f in forms + late(d)) for d in days]
    rows = pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()
    seen = set()
    for day, row in zip(days, rows):
        new = {datetime.datetime.strptime(x, f).date() for x, f in zip(row.text.split(" | "), forms + late(day))}
        assert len(new) == 1 and row.n_replaced == 4 + len(late(day))
        seen |= new
    assert len(seen) == 100


def test_named_months_and_accounts(spark):
    # Dates and account numbers are made up for the test, or are the usual examples of their format.
    found = ["3. April 1984", "31 décembre 1984", "31 de diciembre de 1984", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432",
             "FR1420041010050500013M02606", "DE89370400440532013000"]
    left = ["31. Februar 1984", "DE88 3704 0044 0532 0130 00", "May 1984", "AB12 and more"]
    rows = pseudonyms.pseudonymise(documents(spark, [f"so {x}, yes" for x in found + left]), "key").orderBy("doc_id").collect()
    new = [r.text[3:-5] for r in rows]
    assert [r.n_replaced for r in rows] == [1] * len(found) + [0] * len(left) and new[len(found):] == left
    assert new[0].split(". ")[1].split()[0] in pseudonyms.MONTHS[12:24] and new[1].split()[1] in pseudonyms.MONTHS[24:36]
    assert new[2].split(" de ")[1] in pseudonyms.MONTHS[36:] and new[3].replace(" ", "") == new[6] != found[6]
    for account in new[3:7]:
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert pseudonyms.pseudonymise(documents(spark, found).limit(0), "key").count() == 0


def test_permutation_is_one_to_one(spark):
    side = F.lit(30).cast("long")
    new = spark.range(900).select(pseudonyms.permuted(F.col("id"), side, side, "key", "test").alias("x"))
    assert sorted(r.x for r in new.collect()) == list(range(900))


def test_url_rules_and_templates(spark):
    urls = ["https://A.Example.ORG/es/1?q", "http://example.org/en/12", "http://example.org/en/2", "http://x.com/de/5", "x.com/de/5", None,
            "http://x.org", *[f"http://bad.net/spam/{i}" for i in range(40)], *[f"http://bad.net/news/{i}" for i in range(40)]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 47)) for i in range(7, 87, 2)], "page_id long, good int")
    rows = url_filters.judge_urls(pages, labels).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[:4]] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("x.com", "/de/5", "com/de/", "block")]
    assert [(r.host, r.path, r.rule) for r in rows[4:7]] == [("", "", None), ("", "", None), ("x.org", "", None)]
    assert {r.verdict for r in rows[7:47]} == {"block"} and {r.verdict for r in rows[47:]} == {"allow"}
    assert {r.verdict for r in url_filters.judge_urls(pages, labels.limit(0)).filter("rule is null").collect()} == {"allow"}


def test_url_templates_of_any_depth_with_names_in_them(spark):
    # Addresses are made up for the test. Users have names without digits, and the telling segment is the seventh.
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    urls = [f"http://host.net/a/b/c/d/user/{name(i)}/{kind}/{i}" for kind in ("spam", "news") for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(0, 120, 2)], "page_id long, good int")
    rows = url_filters.judge_urls(pages, labels).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block"] * 60 + ["allow"] * 60
    assert {r.template for r in rows} == {f"host.net/a/b/c/d/user/*/{kind}" for kind in ("spam", "news")}


def test_url_siblings_with_equal_shares_are_judged_together(spark):
    # Addresses are made up for the test. No section has enough labelled pages of a kind to tell by itself.
    urls = [f"http://host.net/{section}/{kind}/{i}" for section in "pqrstuvw" for kind in ("ads", "text") for i in range(4)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int("text" in url)) for i, url in enumerate(urls) if i % 2], "page_id long, good int")
    rows = url_filters.judge_urls(pages, labels).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["allow" if "text" in url else "block" for url in urls]


def test_urls_of_empty_and_repeated_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x")] * 2 + [(None, None)], "page_id long, url string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "page_id long, good int")
    assert url_filters.judge_urls(pages, labels).count() == 3
    assert url_filters.judge_urls(pages.limit(0), labels).count() == 0
