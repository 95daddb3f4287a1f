"""Text, term, category and sender jobs compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from fraudlens.plans import reports, text_jobs, text_sql as Q

CASES = {
    "tokenize_messages": (text_jobs.tokenize_messages, Q.TOKENIZE_MESSAGES_SQL),
    "regex_tokenize": (text_jobs.regex_tokenize, Q.REGEX_TOKENIZE_SQL),
    "strip_punctuation": (text_jobs.strip_punctuation, Q.STRIP_PUNCTUATION_SQL),
    "remove_stop_words": (text_jobs.remove_stop_words, Q.REMOVE_STOP_WORDS_SQL),
    "standardize_spelling": (text_jobs.standardize_spelling, Q.STANDARDIZE_SPELLING_SQL),
    "spelling_by_skeleton": (text_jobs.spelling_by_skeleton, Q.SPELLING_BY_SKELETON_SQL),
    "top_terms_per_label": (text_jobs.top_terms_per_label, Q.TOP_TERMS_PER_LABEL_SQL),
    "discriminative_terms": (text_jobs.discriminative_terms, Q.DISCRIMINATIVE_TERMS_SQL),
    "scam_categories": (text_jobs.scam_categories, Q.SCAM_CATEGORIES_SQL),
    "scam_category_trends": (text_jobs.scam_category_trends, Q.SCAM_CATEGORY_TRENDS_SQL),
    "sender_profile": (text_jobs.sender_profile, Q.SENDER_PROFILE_SQL),
    "sender_daily_bursts": (text_jobs.sender_daily_bursts, Q.SENDER_DAILY_BURSTS_SQL),
    "script_split": (reports.script_split, Q.SCRIPT_SPLIT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    expected = duck(d).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in job(spark, d).collect()], expected)
