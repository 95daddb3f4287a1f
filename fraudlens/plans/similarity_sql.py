"""DuckDB SQL stating what the duplicate jobs and the streaming jobs' final tables return."""

from fraudlens.plans.corpus_sql import with_corpus
from fraudlens.plans.text_sql import WS

EXACT_DEDUP_SQL = with_corpus("""
  SELECT id, min(id) OVER (PARTITION BY body) AS keep_id, count(*) OVER (PARTITION BY body) AS copies
  FROM message_store WHERE body IS NOT NULL""")

DEDUP_STATS_SQL = with_corpus("""
  SELECT label, count(*) AS messages, count(DISTINCT thread_uid_id) AS threads, count(DISTINCT creator) AS senders,
         avg(length(body)) AS mean_length, median(length(body)) AS median_length,
         sum(c) - count(*) AS removed
  FROM (SELECT label, body, thread_uid_id, creator, count(*) OVER (PARTITION BY label, body) AS c,
               row_number() OVER (PARTITION BY label, body ORDER BY id) AS r FROM usable)
  WHERE r = 1 GROUP BY label""")

# Exact word 3-gram Jaccard between keepers: common shingles counted through an inverted index.
JACCARD_PAIRS_SQL = with_corpus(f"""
  SELECT a, b, inter / (na + nb - inter) AS similarity FROM (
    SELECT x.id AS a, y.id AS b, count(*) AS inter, any_value(x.n) AS na, any_value(y.n) AS nb
    FROM sh x JOIN sh y ON x.s = y.s AND x.id < y.id GROUP BY x.id, y.id)
  WHERE inter * 5 >= (na + nb - inter) * 4""").replace("q AS (", f"""
  keep AS (SELECT min(id) AS id, body FROM message_store WHERE body IS NOT NULL GROUP BY body),
  words AS (SELECT id, list_filter(string_split_regex(lower(body), '{WS}+'), lambda x: x <> '') AS w FROM keep),
  grams AS (SELECT id, list_distinct(list_transform(range(1, len(w) - 1),
                   lambda i: array_to_string(w[i:i + 2], ' '))) AS g FROM words WHERE len(w) >= 3),
  sh AS (SELECT id, unnest(g) AS s, len(g) AS n FROM grams),
  q AS (""", 1)

MESSAGE_SYNC_STREAM_SQL = with_corpus("SELECT * FROM message_store")

STREAM_LABEL_COUNTS_SQL = with_corpus("""
  SELECT CAST(timezone('UTC', m.received_at) AS DATE) AS day, t.label, count(DISTINCT m.id) AS messages
  FROM message_store m JOIN current_threads t ON m.thread_uid_id = t.thread_uid
  WHERE t.label IS NOT NULL GROUP BY 1, 2""")

STREAM_SENDER_HOURLY_VOLUME_SQL = with_corpus("""
  SELECT creator, timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS window_start,
         count(DISTINCT id) AS messages
  FROM message_store WHERE creator IS NOT NULL GROUP BY 1, 2""")

STREAM_EXACT_DEDUP_SQL = """
  SELECT body, arg_min(id, (synced_at, id)) AS first_id, min(synced_at) AS first_synced_at,
         count(DISTINCT id) AS copies
  FROM sms_messages WHERE body IS NOT NULL GROUP BY body"""

# Connected components of exact copies and Jaccard >= 0.8 pairs between keepers, by recursive
# reachability (UNION removes repeats, so the walk ends); each node's cluster is the smallest id it reaches.
_CLUSTER_CTES = JACCARD_PAIRS_SQL.split("q AS (", 1)[0] + """
  pairs AS (
    SELECT a, b FROM (
      SELECT x.id AS a, y.id AS b, count(*) AS inter, any_value(x.n) AS na, any_value(y.n) AS nb
      FROM sh x JOIN sh y ON x.s = y.s AND x.id < y.id GROUP BY x.id, y.id)
    WHERE inter * 5 >= (na + nb - inter) * 4),
  nodes AS (SELECT id, min(id) OVER (PARTITION BY body) AS keep_id FROM message_store WHERE body IS NOT NULL),
  edges AS (SELECT id AS a, keep_id AS b FROM nodes WHERE id <> keep_id
            UNION ALL SELECT keep_id, id FROM nodes WHERE id <> keep_id
            UNION ALL SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs),
  walk(node, root) AS (SELECT id, id FROM nodes UNION SELECT e.b, w.root FROM walk w JOIN edges e ON e.a = w.node),
  comp AS (SELECT node AS id, min(root) AS cluster_id FROM walk GROUP BY node),
  sized AS (SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM comp)"""

DUPLICATE_CLUSTERS_SQL = "WITH RECURSIVE " + _CLUSTER_CTES.split("WITH ", 1)[1] + " SELECT * FROM sized"

NEAR_DUPLICATE_STATS_SQL = "WITH RECURSIVE " + _CLUSTER_CTES.split("WITH ", 1)[1] + """
  SELECT label, sum(m) AS messages, count(*) AS clusters, 1 - count(*) / sum(m) AS duplicate_share, max(m) AS largest
  FROM (SELECT u.label, s.cluster_id, count(*) AS m FROM usable u JOIN sized s USING (id) GROUP BY 1, 2)
  GROUP BY label"""
