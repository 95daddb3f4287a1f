"""The label jobs compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from fraudlens.plans import label_jobs, label_sql as Q

CASES = {
    "label_spread": (label_jobs.label_spread, Q.LABEL_SPREAD_SQL),
    "thread_label_history": (label_jobs.thread_label_history, Q.THREAD_LABEL_HISTORY_SQL),
    "sender_fraud_reach_daily": (label_jobs.sender_fraud_reach_daily, Q.SENDER_FRAUD_REACH_DAILY_SQL),
    "label_agreement": (label_jobs.label_agreement, Q.LABEL_AGREEMENT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows([tuple(r) for r in job(spark, d).collect()], duck(d).execute(sql).fetchall())
