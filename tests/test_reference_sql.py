"""Each job that SQL can state is compared with its DuckDB statement at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from fraudlens.plans import classify, corpus_sql as Q, ingest, reports

CASES = {
    "thread_label_upsert": (ingest.thread_label_upsert, Q.THREAD_LABEL_UPSERT_SQL),
    "message_store_load": (ingest.message_store_load, Q.MESSAGE_STORE_LOAD_SQL),
    "verified_frauds_load": (ingest.verified_frauds_load, Q.VERIFIED_FRAUDS_LOAD_SQL),
    "users_text_scan": (ingest.users_text_scan, Q.USERS_TEXT_SCAN_SQL),
    "user_profile_upsert": (ingest.user_profile_upsert, Q.USER_PROFILE_UPSERT_SQL),
    "labeled_messages": (reports.labeled_messages, Q.LABELED_MESSAGES_SQL),
    "messages_with_threads": (reports.messages_with_threads, Q.MESSAGES_WITH_THREADS_SQL),
    "curated_corpus": (reports.curated_corpus, Q.CURATED_CORPUS_SQL),
    "daily_signups": (reports.daily_signups, Q.DAILY_SIGNUPS_SQL),
    "top_signup_days": (reports.top_signup_days, Q.TOP_SIGNUP_DAYS_SQL),
    "corpus_counts": (reports.corpus_counts, Q.CORPUS_COUNTS_SQL),
    "label_cube": (reports.label_cube, Q.LABEL_CUBE_SQL),
    "category_stats": (reports.category_stats, Q.CATEGORY_STATS_SQL),
    "length_heuristic": (reports.length_heuristic, Q.LENGTH_HEURISTIC_SQL),
    "verified_thread_conflicts": (reports.verified_thread_conflicts, Q.VERIFIED_THREAD_CONFLICTS_SQL),
    "user_fraud_exposure": (reports.user_fraud_exposure, Q.USER_FRAUD_EXPOSURE_SQL),
    "corpus_quality_report": (ingest.corpus_quality_report, Q.CORPUS_QUALITY_REPORT_SQL),
    "sample_to_size": (classify.sample_to_size, Q.SAMPLE_TO_SIZE_SQL),
    "balance_classes": (classify.balance_classes, Q.BALANCE_CLASSES_SQL),
    "train_test_split": (classify.train_test_split, Q.TRAIN_TEST_SPLIT_SQL),
    "label_index": (classify.label_index, Q.LABEL_INDEX_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    got = job(spark, d)
    expected = duck(d).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], expected)
