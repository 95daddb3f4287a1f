"""SQL views over the current tables, the thread export reader and the null-safe token count."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from fraudlens.functions.text import token_count, tokenize
from fraudlens.plans.context import Study
from fraudlens.sources.tables import read_table
from fraudlens.sources.threads import read_thread_export


def test_views_answer_sql(spark):
    s = Study(spark, data_dir("sf0.001"))
    s.register_views()
    n = spark.sql("SELECT count(*) FROM labeled WHERE body IS NOT NULL").first()[0]
    assert n == s.labeled_usable.count()
    per_label = spark.sql("SELECT label, count(*) AS n FROM curated GROUP BY label").collect()
    assert sum(r.n for r in per_label) == s.curated.count()


def test_thread_export_reader(spark):
    log = read_table(spark, data_dir("sf0.001"), "sms_threads")
    path = os.path.join(tempfile.mkdtemp(prefix="threads-"), "export")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    log.write.option("header", "true").option("sep", "|").option("timestampFormat", fmt) \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    back = read_thread_export(spark, path)
    assert back.schema == log.schema
    norm = lambda rows: sorted((tuple("" if v is None else v for v in r) for r in rows), key=repr)
    assert norm(back.collect()) == norm(log.collect())


def test_token_count_is_null_safe(spark):
    df = spark.createDataFrame([("a b",), ("",), (None,)], "b string")
    assert [r.n for r in df.select(token_count(tokenize(F.col("b"))).alias("n")).collect()] == [2, 1, 0]
