"""Contact points and replies compared with their DuckDB statements, and on small made-up messages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from fraudlens.operators import contacts
from fraudlens.plans import contact_jobs, contact_sql as Q

CASES = {"fraud_contact_points": (contact_jobs.fraud_contact_points, Q.FRAUD_CONTACT_POINTS_SQL),
         "fraud_thread_replies": (contact_jobs.fraud_thread_replies, Q.FRAUD_THREAD_REPLIES_SQL)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    rows = [tuple(r) for r in job(spark, d).collect()]
    assert folder == "odd" or rows
    assert_same_rows(rows, duck(d).execute(sql).fetchall())


def test_contact_points_of_a_text(spark):
    # Numbers and addresses are made up for the test.
    texts = {"call +92300123456 or +92300123456, not +1234567 or +1234567890123456": [("phone", "+92300123456")],
             "HTTPS://Pay.Example.-/x http://http://a-b.example.": [("host", "pay.example"), ("host", "http"), ("host", "a-b.example")],
             "http://- https://": [], "": [], None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "body string").select(contacts.contact_points(F.col("body"))).collect()
    assert [r[0] and [tuple(p) for p in r[0]] for r in rows] == list(texts.values())


def test_only_answers_after_the_first_incoming_message_count(spark):
    # Messages are made up for the test.
    at = lambda minute: dt.datetime(2018, 1, 1, 0, minute)
    store = spark.createDataFrame(
        [(1, "me", at(1)), (1, "thief", at(2)), (1, "me", at(3)), (1, "me", at(4)), (1, None, at(5)), (2, "me", at(1)), (2, "thief", at(2)),
         (3, "me", at(3)), (3, "thief", at(2)), (4, "thief", at(1)), (4, "me", at(2))], "thread_uid_id long, creator string, received_at timestamp")
    threads = spark.createDataFrame([(1, 7, "x", "FRAUD"), (2, 7, "x", "FRAUD"), (3, 7, "x", "OK"), (4, 8, "x", "FRAUD")],
                                    "thread_uid long, user_id long, address string, label string")
    profiles = spark.createDataFrame([("7", "me"), ("08", "me")], "user_id string, phone_number string")
    assert [tuple(r) for r in contacts.replies_to_fraud(store, threads, profiles).collect()] == [(1, 7, "x", 1, 2, at(2), at(3))]
