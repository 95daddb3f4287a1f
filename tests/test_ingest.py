"""Ingestion edge cases: export round trips, user-line quarantine and order-free upserts."""

from __future__ import annotations

import os
import random
import re
import tempfile

from pyspark.sql import functions as F

from fraudlens.sources import export
from fraudlens.sources.threads import current_threads, upsert_threads
from fraudlens.sources.upsert import latest_per_key
from fraudlens.sources.users import USER_FIELDS, parse_user_lines, rejected_user_lines

# Made-up message bodies with every character the review files must survive.
AWKWARD = [
    (1, "plain"), (2, "pipe | inside"), (3, 'a "quoted" word'), (4, "line\nbreak"), (5, "cr\r\nlf"),
    (6, "  outer spaces  "), (7, ""), (8, None), (9, "مبارک ہو! آپ کا انعام"), (10, '"'), (11, "|"),
    (12, "trailing backslash \\"), (None, "null id"), (13, "emoji 😀 \t tab"),
]


def test_verified_export_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, "id long, body string")
    back = export.export_verified(df, os.path.join(tempfile.mkdtemp(prefix="export-"), "verified"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(AWKWARD, key=repr)


def test_labeled_export_round_trip(spark):
    rows = [(1, 10, "A", "x\ny", "OK"), (2, 11, None, None, ""), (3, 12, "B", "z", " SPAM"),
            (4, 13, "C", "w", "fraud"), (5, 14, "D", "v", "OK ")]
    df = spark.createDataFrame(rows, "id long, thread_uid_id long, creator string, body string, label string")
    back = export.export_partitioned_by_label(df, os.path.join(tempfile.mkdtemp(prefix="export-"), "labeled"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_user_lines_quarantine(spark):
    header = "|".join(USER_FIELDS)
    good = "|".join(["7"] + [f"f{i}" for i in range(1, 16)])
    stray = "|".join(["8", "d", "p", "p", 'model "x" | pro'] + [f"f{i}" for i in range(5, 16)])
    lines = [(1, header), (2, good), (3, ""), (4, "9|short"), (5, header), (6, good), (7, stray),
             (8, "|".join(["10"] + [""] * 15))]
    df = spark.createDataFrame(lines, "line_id long, line string")
    users = {r.line_id: r for r in parse_user_lines(df).collect()}
    assert sorted(users) == [2, 6, 7, 8]
    assert users[7].phone_model == 'model "x" ' and users[7].user_email == "f14"
    assert users[8].user_email == "" and users[8].device_id == ""
    rejected = {r.line_id: r.reason for r in rejected_user_lines(df).collect()}
    assert rejected == {3: "empty line", 4: "fewer than 16 fields"}


def test_thread_upsert_is_order_free(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(300):
        t = rnd.randint(1, 40)
        ts = f"2018-01-{rnd.randint(1, 3):02d} 00:00:0{rnd.randint(0, 2)}"
        rows.append((t, rnd.randint(1, 3), rnd.choice(["A", "B"]), rnd.choice(["OK", "SPAM", None, "", " SPAM"]),
                     "2018-01-01 00:00:00", ts))
    schema = "thread_uid long, user_id long, address string, label string, created_at string, modified_at string"
    log = (spark.createDataFrame(rows, schema)
           .withColumn("created_at", F.to_timestamp("created_at")).withColumn("modified_at", F.to_timestamp("modified_at")))
    once = sorted(map(tuple, current_threads(log).collect()), key=repr)
    parts = log.randomSplit([0.3, 0.3, 0.4], seed=5)
    merged = current_threads(parts[2])
    for p in (parts[0], parts[1], parts[0]):
        merged = upsert_threads(merged, p)
    assert sorted(map(tuple, merged.collect()), key=repr) == once


def test_upsert_carries_each_column_once(spark):
    """Texts make up most of a message, so a second copy of them in the compared row doubles what is sorted and sent."""
    log = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (2, None, 1)], "id long, body string, synced_at long")
    latest = latest_per_key(log, "id", ["synced_at", "body"])
    compared = re.search(r"max\(.*", latest._jdf.queryExecution().optimizedPlan().toString())[0]
    assert len(re.findall(r"body#\d+", compared)) == 1
    assert sorted(map(tuple, latest.collect())) == [(1, "new", 2), (2, None, 1)]
