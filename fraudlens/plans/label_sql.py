"""SQL of the label jobs: the report over the registered views, and DuckDB statements of what the jobs return."""

from fraudlens.plans.corpus_sql import with_corpus

#: Counts per label, over the views users, threads, messages, verified, labeled and curated.
LABEL_SPREAD = """counted AS (
  SELECT label, count(*) AS threads, 0 AS users, 0 AS messages, 0 AS verified, 0 AS labeled, 0 AS curated
  FROM threads GROUP BY label
  UNION ALL SELECT t.label, 0, count(DISTINCT u.user_id), 0, 0, 0, 0
  FROM threads t JOIN users u ON u.user_id = CAST(t.user_id AS STRING) GROUP BY t.label
  UNION ALL SELECT t.label, 0, 0, count(*), 0, 0, 0
  FROM messages m JOIN threads t ON m.thread_uid_id = t.thread_uid GROUP BY t.label
  UNION ALL SELECT label, 0, 0, 0, count(*), 0, 0 FROM verified GROUP BY label
  UNION ALL SELECT label, 0, 0, 0, 0, count(*), 0 FROM labeled GROUP BY label
  UNION ALL SELECT label, 0, 0, 0, 0, 0, count(*) FROM curated GROUP BY label)
SELECT label, sum(threads) AS threads, sum(users) AS users, sum(messages) AS messages, sum(verified) AS verified,
       sum(labeled) AS labeled, sum(curated) AS curated
FROM counted GROUP BY label"""

LABEL_SPREAD_SQL = with_corpus(
    f"WITH threads AS (SELECT * FROM current_threads), messages AS (SELECT * FROM message_store), {LABEL_SPREAD}")

THREAD_LABEL_HISTORY_SQL = """
  WITH steps AS (
    SELECT thread_uid, label, row_number() OVER w AS n, lag(label) OVER w AS old_label
    FROM (SELECT DISTINCT * FROM sms_threads)
    WINDOW w AS (PARTITION BY thread_uid ORDER BY modified_at, created_at, label NULLS FIRST, user_id, address))
  SELECT thread_uid, list(label ORDER BY n) AS labels, CAST(count(*) - 1 AS INTEGER) AS changes
  FROM steps WHERE n = 1 OR label IS DISTINCT FROM old_label GROUP BY thread_uid"""

SENDER_FRAUD_REACH_DAILY_SQL = with_corpus("""
  SELECT m.creator, CAST(m.received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
         count(DISTINCT t.thread_uid) AS threads, count(DISTINCT t.user_id) AS users
  FROM message_store m JOIN current_threads t ON m.thread_uid_id = t.thread_uid
  WHERE m.creator IS NOT NULL AND m.received_at < (
    SELECT min(f.modified_at) FROM sms_threads f WHERE f.label = 'FRAUD' AND f.thread_uid = t.thread_uid)
  GROUP BY ALL""")

LABEL_AGREEMENT_SQL = with_corpus("""
  SELECT body, users, ok_users, spam_users, fraud_users, most / users AS agreement FROM (
    SELECT body, max(n) AS most, coalesce(sum(n) FILTER (label = 'OK'), 0) AS ok_users,
           coalesce(sum(n) FILTER (label = 'SPAM'), 0) AS spam_users,
           coalesce(sum(n) FILTER (label = 'FRAUD'), 0) AS fraud_users
    FROM (SELECT u.body, u.label, count(DISTINCT t.user_id) AS n
          FROM usable u JOIN current_threads t ON u.thread_uid_id = t.thread_uid GROUP BY ALL) GROUP BY body)
  JOIN (SELECT u.body, count(DISTINCT t.user_id) AS users
        FROM usable u JOIN current_threads t ON u.thread_uid_id = t.thread_uid GROUP BY u.body) USING (body)
  WHERE users >= 2""")
