"""DuckDB SQL stating what the corpus and report jobs return, over the raw tables registered as views
under their own names. Tests run each statement and compare it with the Spark job.

The common table expressions define the shared tables: the current threads, the message store, the
aligned verified sheet, the parsed users, and the labeled and curated corpora.
"""

CORPUS_CTES = """
current_threads AS (
  SELECT thread_uid, user_id, address, label, created_at, modified_at FROM (
    SELECT *, row_number() OVER (PARTITION BY thread_uid ORDER BY modified_at DESC, created_at DESC,
      label DESC NULLS LAST, user_id DESC, address DESC) AS rn FROM sms_threads) WHERE rn = 1),
message_store AS (
  SELECT id, thread_uid_id, creator, body, received_at, synced_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC, body DESC NULLS LAST,
      creator DESC NULLS LAST, thread_uid_id DESC NULLS LAST, received_at DESC NULLS LAST) AS rn
    FROM sms_messages) WHERE rn = 1),
verified AS (
  SELECT CASE WHEN id = floor(id) AND abs(id) < 9.2e18 THEN CAST(id AS BIGINT) END AS id,
         CASE WHEN thread_uid_id = floor(thread_uid_id) AND abs(thread_uid_id) < 9.2e18
              THEN CAST(thread_uid_id AS BIGINT) END AS thread_uid_id,
         creator, body, label FROM verified_frauds),
with_threads AS (
  SELECT m.id, m.thread_uid_id, m.creator, m.body, t.label
  FROM message_store m JOIN current_threads t ON m.thread_uid_id = t.thread_uid),
labeled AS (SELECT * FROM with_threads WHERE label IS NOT NULL),
usable AS (SELECT * FROM labeled WHERE body IS NOT NULL),
curated AS (
  SELECT 'thread' AS origin, id, thread_uid_id, creator, body, label FROM labeled WHERE label IN ('OK', 'SPAM')
  UNION ALL SELECT 'verified' AS origin, id, thread_uid_id, creator, body, label FROM verified),
split_lines AS (SELECT line_id, line, string_split(line, '|') AS f FROM user_lines),
users AS (
  SELECT line_id, f[1] AS user_id, f[2] AS device_id, f[3] AS phone_number, f[4] AS phone_number_user_entered,
         f[5] AS phone_model, f[6] AS phone_os, f[7] AS device_api, f[8] AS app_version, f[9] AS date_created,
         f[10] AS created_by, f[11] AS date_modified, f[12] AS modified_by, f[13] AS last_sync_date,
         f[14] AS last_ping_date, f[15] AS label_counts, f[16] AS user_email
  FROM split_lines WHERE line <> '' AND len(f) >= 16 AND f[1] <> 'user_id')
"""


def with_corpus(select: str) -> str:
    return f"WITH {CORPUS_CTES}, q AS ({select}) SELECT * FROM q"


THREAD_LABEL_UPSERT_SQL = with_corpus("SELECT * FROM current_threads")
MESSAGE_STORE_LOAD_SQL = with_corpus("SELECT * FROM message_store")
VERIFIED_FRAUDS_LOAD_SQL = with_corpus("SELECT * FROM verified")
USERS_TEXT_SCAN_SQL = with_corpus("SELECT * FROM users")
LABELED_MESSAGES_SQL = with_corpus("SELECT * FROM labeled")
MESSAGES_WITH_THREADS_SQL = with_corpus("SELECT * FROM with_threads")
CURATED_CORPUS_SQL = with_corpus("SELECT * FROM curated")

USER_PROFILE_UPSERT_SQL = with_corpus("""
  SELECT user_id, line_id, device_id, phone_number, phone_number_user_entered, phone_model, phone_os, device_api,
         app_version, date_created, created_by, date_modified, modified_by, last_sync_date, last_ping_date,
         label_counts, user_email FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
      CASE WHEN regexp_matches(date_modified, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?\\+00$')
           THEN try_strptime(replace(date_modified, '+00', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END
        DESC NULLS LAST, line_id DESC) AS rn FROM users) WHERE rn = 1""")

DAILY_SIGNUPS_SQL = with_corpus("""
  SELECT day, count(*) AS n FROM (
    SELECT CASE WHEN regexp_matches(date_created, '^\\d{4}-\\d{1,2}-\\d{1,2}([ T].*)?$', 's')
      THEN try_cast(regexp_extract(date_created, '^(\\d{4})-', 1) || '-' ||
                    lpad(regexp_extract(date_created, '^\\d{4}-(\\d{1,2})-', 1), 2, '0') || '-' ||
                    lpad(regexp_extract(date_created, '^\\d{4}-\\d{1,2}-(\\d{1,2})', 1), 2, '0') AS DATE) END AS day
    FROM users) GROUP BY day""")

TOP_SIGNUP_DAYS_SQL = f"""
  SELECT CAST(row_number() OVER (ORDER BY n DESC, day ASC NULLS LAST) AS INTEGER) AS rank, day, n
  FROM ({DAILY_SIGNUPS_SQL}) ORDER BY n DESC, day ASC NULLS LAST LIMIT 20"""

CORPUS_COUNTS_SQL = with_corpus("""
  SELECT 'users' AS stage, count(*) AS n FROM users
  UNION ALL SELECT 'threads', count(*) FROM current_threads
  UNION ALL SELECT 'messages', count(*) FROM message_store
  UNION ALL SELECT 'labeled', count(*) FROM labeled
  UNION ALL SELECT 'labeled_with_body', count(*) FROM usable
  UNION ALL SELECT 'curated', count(*) FROM curated
  UNION ALL SELECT 'curated_fraud', count(*) FROM curated WHERE label = 'FRAUD'
  UNION ALL SELECT 'curated_with_body', count(*) FROM curated WHERE body IS NOT NULL""")

LABEL_CUBE_SQL = with_corpus("""
  SELECT label, false AS is_total, count(*) AS n FROM usable GROUP BY label
  UNION ALL SELECT NULL, true, count(*) FROM usable""")

CATEGORY_STATS_SQL = with_corpus("""
  SELECT label, count(*) AS messages, count(DISTINCT thread_uid_id) AS threads,
         count(DISTINCT creator) AS senders, count(*) / sum(count(*)) OVER () AS share,
         avg(length(body)) AS mean_length, median(length(body)) AS median_length
  FROM usable GROUP BY label""")

LENGTH_HEURISTIC_SQL = with_corpus("""
  SELECT bucket_start, messages, fraud, flagged, fraud_flagged / flagged AS precision,
         CASE WHEN all_fraud > 0 THEN fraud_flagged / all_fraud END AS recall FROM (
    SELECT bucket_start, messages, fraud,
           sum(messages) OVER (ORDER BY bucket_start DESC) AS flagged,
           sum(fraud) OVER (ORDER BY bucket_start DESC) AS fraud_flagged,
           sum(fraud) OVER () AS all_fraud FROM (
      SELECT CAST(least(floor(length(body) / 20) * 20, 300) AS INTEGER) AS bucket_start, count(*) AS messages,
             count(*) FILTER (WHERE label = 'FRAUD') AS fraud FROM usable GROUP BY 1))""")

VERIFIED_THREAD_CONFLICTS_SQL = with_corpus("""
  SELECT v.id, CASE WHEN m.id IS NOT NULL THEN w.label END AS thread_label,
         CASE WHEN m.id IS NULL THEN 'missing' WHEN w.label = 'FRAUD' THEN 'confirmed'
              WHEN w.label IS NULL THEN 'unlabeled' ELSE 'conflict' END AS status
  FROM (SELECT DISTINCT id FROM verified WHERE id IS NOT NULL) v
  LEFT JOIN message_store m ON m.id = v.id LEFT JOIN with_threads w ON w.id = v.id""")

USER_FRAUD_EXPOSURE_SQL = with_corpus("""
  SELECT t.user_id, count(*) AS threads, count(*) FILTER (WHERE t.label = 'FRAUD') AS fraud_threads,
         CAST(coalesce(sum(fm.m) FILTER (WHERE t.label = 'FRAUD'), 0) AS BIGINT) AS fraud_messages,
         min(fm.first_at) FILTER (WHERE t.label = 'FRAUD') AS first_fraud_at,
         bool_or(e.user_id IS NOT NULL) AS in_export
  FROM current_threads t
  LEFT JOIN (SELECT thread_uid_id, count(*) AS m, min(received_at) AS first_at FROM message_store
             WHERE thread_uid_id IS NOT NULL GROUP BY 1) fm ON fm.thread_uid_id = t.thread_uid
  LEFT JOIN (SELECT DISTINCT user_id FROM users) e ON e.user_id = CAST(t.user_id AS VARCHAR)
  GROUP BY t.user_id""")

CORPUS_QUALITY_REPORT_SQL = with_corpus("""
  SELECT 'log_rows' AS "check", count(*) AS n FROM sms_messages
  UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM sms_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sms_messages))
  UNION ALL SELECT 'resent_ids', count(*) FROM (SELECT id FROM sms_messages GROUP BY id HAVING count(DISTINCT synced_at) > 1)
  UNION ALL SELECT 'null_body', count(*) FROM message_store WHERE body IS NULL
  UNION ALL SELECT 'empty_body', count(*) FROM message_store WHERE length(body) = 0
  UNION ALL SELECT 'blank_body', count(*) FROM message_store WHERE length(body) > 0 AND regexp_full_match(body, '[ \\t\\n\\x0B\\f\\r]+')
  UNION ALL SELECT 'null_thread_key', count(*) FROM message_store WHERE thread_uid_id IS NULL
  UNION ALL SELECT 'orphan_thread_key', count(*) FROM message_store m WHERE thread_uid_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM sms_threads t WHERE t.thread_uid = m.thread_uid_id)
  UNION ALL SELECT 'late_rows', count(*) FROM message_store WHERE synced_at > received_at + INTERVAL 24 HOURS
  UNION ALL SELECT 'threads_without_messages', count(*) FROM (SELECT DISTINCT thread_uid FROM sms_threads) t
    WHERE NOT EXISTS (SELECT 1 FROM message_store m WHERE m.thread_uid_id = t.thread_uid)""")

MD5_HASH = "CAST(('0x' || substr(md5({}), 1, 8)) AS BIGINT)"


def keyed_hash_sql(prefix: str, key: str) -> str:
    return MD5_HASH.format(f"'{prefix}' || CAST({key} AS VARCHAR)")


SAMPLE_TO_SIZE_SQL = with_corpus(f"""
  SELECT id, label, h FROM (SELECT id, label, {keyed_hash_sql('1234:', 'id')} AS h FROM usable)
  ORDER BY h, id LIMIT 1000""")

BALANCE_CLASSES_SQL = with_corpus(f"""
  SELECT id, label FROM usable WHERE label = 'FRAUD'
  UNION ALL SELECT id, label FROM (
    SELECT id, label, row_number() OVER (PARTITION BY label ORDER BY {keyed_hash_sql('1234:', 'id')}, id) AS r
    FROM usable WHERE label IN ('OK', 'SPAM'))
  WHERE r <= (SELECT count(*) FROM usable WHERE label = 'FRAUD')""")

TRAIN_TEST_SPLIT_SQL = with_corpus(f"""
  SELECT id, label, CASE WHEN {keyed_hash_sql('11:', 'id')} / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side
  FROM usable""")

LABEL_INDEX_SQL = with_corpus("""
  SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index
  FROM (SELECT label, count(*) AS n FROM usable GROUP BY label)""")

VERIFIED_FRAUDS_EXPORT_SQL = with_corpus("SELECT id, body FROM verified")
LABELED_CORPUS_EXPORT_SQL = with_corpus("SELECT * FROM labeled")
