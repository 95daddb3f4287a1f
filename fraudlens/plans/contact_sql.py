"""DuckDB SQL stating what the contact jobs return, over the raw tables."""

from fraudlens.plans.corpus_sql import USER_PROFILE_UPSERT_SQL, with_corpus

FRAUD_CONTACT_POINTS_SQL = with_corpus("""
  SELECT kind, value, count(*) FILTER (fraud) AS fraud_messages, count(*) FILTER (NOT fraud) AS other_messages,
         count(DISTINCT creator) FILTER (fraud) AS senders, count(DISTINCT user_id) FILTER (fraud) AS users,
         min(received_at) FILTER (fraud) AS first_seen, max(received_at) FILTER (fraud) AS last_seen
  FROM (
    SELECT DISTINCT m.id, m.creator, m.received_at, t.user_id, p.kind, p.value,
           coalesce(t.label = 'FRAUD', false) OR m.id IN (SELECT id FROM verified WHERE id IS NOT NULL) AS fraud
    FROM (
      SELECT id, 'phone' AS kind, unnest(list_filter(regexp_extract_all(body, '\\+[0-9]+'), lambda x: length(x) BETWEEN 9 AND 16)) AS value
      FROM message_store
      UNION ALL SELECT id, 'host', lower(unnest(regexp_extract_all(body, '[Hh][Tt][Tt][Pp][Ss]?://([A-Za-z0-9.-]*[A-Za-z0-9])', 1)))
      FROM message_store) p
    JOIN message_store m USING (id) LEFT JOIN current_threads t ON m.thread_uid_id = t.thread_uid)
  GROUP BY kind, value HAVING count(*) FILTER (fraud) > 0""")

FRAUD_THREAD_REPLIES_SQL = with_corpus(f"""
  SELECT thread_uid, user_id, address, any_value(incoming) AS incoming, count(*) AS replies,
         any_value(first_incoming_at) AS first_incoming_at, min(received_at) AS first_reply_at
  FROM (
    SELECT t.thread_uid, t.user_id, t.address, m.received_at, coalesce(m.creator = u.phone_number, false) AS own,
           count(*) FILTER (NOT own) OVER w AS incoming, min(m.received_at) FILTER (NOT own) OVER w AS first_incoming_at
    FROM current_threads t JOIN ({USER_PROFILE_UPSERT_SQL}) u ON u.user_id = CAST(t.user_id AS VARCHAR)
    JOIN message_store m ON m.thread_uid_id = t.thread_uid
    WHERE t.label = 'FRAUD' AND m.creator IS NOT NULL WINDOW w AS (PARTITION BY t.thread_uid))
  WHERE own AND received_at > first_incoming_at GROUP BY ALL""")
