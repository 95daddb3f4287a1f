"""DuckDB SQL stating what the text, term, category and sender jobs return (see ``corpus_sql``)."""

from fraudlens.plans.corpus_sql import CORPUS_CTES

WS = "[ \\t\\n\\x0B\\f\\r]"

TEXT_CTES = CORPUS_CTES + f""",
store_words AS (
  SELECT id, CASE WHEN length(body) > 0 AND regexp_full_match(body, '{WS}+') THEN []::VARCHAR[]
                  ELSE string_split_regex(regexp_replace(lower(body), '{WS}+$', ''), '{WS}') END AS words
  FROM message_store WHERE body IS NOT NULL),
labeled_words AS (
  SELECT id, label, CASE WHEN length(body) > 0 AND regexp_full_match(body, '{WS}+') THEN []::VARCHAR[]
                  ELSE string_split_regex(regexp_replace(lower(body), '{WS}+$', ''), '{WS}') END AS words
  FROM usable),
rule_terms AS (
  SELECT term, min({{'p': priority, 'c': category}}) AS r FROM (SELECT lower(term) AS term, priority, category FROM scam_rules)
  GROUP BY term),
fraud_categorized AS (
  SELECT id, body, coalesce((SELECT min(r).c FROM rule_terms WHERE list_contains(w, term)), 'uncategorized') AS category
  FROM (SELECT id, body, regexp_extract_all(lower(body), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS w
        FROM curated WHERE label = 'FRAUD' AND body IS NOT NULL))
"""


def with_text(select: str) -> str:
    return f"WITH {TEXT_CTES}, q AS ({select}) SELECT * FROM q"


TOKENIZE_MESSAGES_SQL = with_text("SELECT id, words, CAST(len(words) AS INTEGER) AS tokens FROM store_words")

REGEX_TOKENIZE_SQL = with_text(f"""
  SELECT id, words, CAST(len(words) AS INTEGER) AS tokens FROM (
    SELECT id, list_filter(string_split_regex(lower(body), '{WS}+'), lambda x: x <> '') AS words
    FROM message_store WHERE body IS NOT NULL)""")

STRIP_PUNCTUATION_SQL = with_text("""
  SELECT id, regexp_replace(body, '\\pP', ' ', 'g') AS clean_body FROM message_store WHERE body IS NOT NULL""")

REMOVE_STOP_WORDS_SQL = with_text("""
  SELECT id, list_filter(words, lambda x: NOT list_contains(sw.stop_list, x)) AS words
  FROM store_words, (SELECT list(word) AS stop_list FROM stop_words) AS sw""")

LEXICON_CTE = ("lex AS (SELECT lower(variant) AS variant, min(lower(canonical)) AS canonical FROM spelling_variants "
               "GROUP BY 1 HAVING count(DISTINCT lower(canonical)) = 1)")

STANDARDIZE_SPELLING_SQL = f"""WITH {TEXT_CTES}, {LEXICON_CTE}
  SELECT id, list_transform(words, lambda x: coalesce(map_extract_value(l.m, x), x)) AS words
  FROM store_words, (SELECT map(list(variant), list(canonical)) AS m FROM lex) AS l"""


def _skeleton_sql(col: str) -> str:
    # Vowels removed, then each run of one consonant collapsed (written per letter, without back-references).
    expr = f"regexp_replace({col}, '[aeiou]', '', 'g')"
    for ch in "bcdfghjklmnpqrstvwxyz":
        expr = f"regexp_replace({expr}, '{ch}+', '{ch}', 'g')"
    return expr


SPELLING_BY_SKELETON_SQL = with_text(f"""
  SELECT token, skeleton, n, CASE WHEN skeleton = '' THEN token ELSE
           first(token ORDER BY n DESC, token) OVER (PARTITION BY skeleton) END AS canonical
  FROM (SELECT token, count(*) AS n, {_skeleton_sql('token')} AS skeleton
        FROM (SELECT unnest(words) AS token FROM store_words) WHERE regexp_full_match(token, '[a-z]+')
        GROUP BY token)""")

TOP_TERMS_PER_LABEL_SQL = with_text("""
  SELECT label, CAST(rank AS INTEGER) AS rank, token, docs FROM (
    SELECT label, token, docs, row_number() OVER (PARTITION BY label ORDER BY docs DESC, token) AS rank FROM (
      SELECT label, token, count(*) AS docs FROM (
        SELECT DISTINCT id, label, unnest(words) AS token FROM labeled_words) WHERE token <> ''
      GROUP BY label, token)) WHERE rank <= 20""")

DISCRIMINATIVE_TERMS_SQL = with_text("""
  SELECT CAST(row_number() OVER (ORDER BY log_odds DESC, token) AS INTEGER) AS rank, token, fraud_docs, ok_docs, log_odds
  FROM (
    SELECT token, fraud_docs, ok_docs,
           ln((fraud_docs + 1) / ((SELECT count(*) FROM labeled_words WHERE label = 'FRAUD') + 2.0))
           - ln((ok_docs + 1) / ((SELECT count(*) FROM labeled_words WHERE label = 'OK') + 2.0)) AS log_odds
    FROM (SELECT token, count(*) FILTER (WHERE label = 'FRAUD') AS fraud_docs,
                 count(*) FILTER (WHERE label = 'OK') AS ok_docs
          FROM (SELECT DISTINCT id, label, unnest(words) AS token FROM labeled_words WHERE label IN ('FRAUD', 'OK'))
          WHERE token <> '' GROUP BY token)
    WHERE fraud_docs + ok_docs >= 5)
  ORDER BY log_odds DESC, token LIMIT 50""")

SCAM_CATEGORIES_SQL = with_text("""
  SELECT category, count(*) AS messages, count(DISTINCT body) AS distinct_bodies FROM fraud_categorized GROUP BY category""")

SCAM_CATEGORY_TRENDS_SQL = with_text("""
  SELECT CAST(date_trunc('week', CAST(timezone('UTC', m.received_at) AS TIMESTAMP)) AS DATE) AS week, c.category,
         count(*) AS messages
  FROM fraud_categorized c JOIN message_store m ON m.id = c.id GROUP BY 1, 2""")

SENDER_PROFILE_SQL = with_text("""
  SELECT m.creator, count(*) AS messages, count(DISTINCT m.thread_uid_id) AS threads,
         count(DISTINCT t.user_id) AS users, count(*) FILTER (WHERE t.label = 'FRAUD') AS fraud_messages,
         count(*) FILTER (WHERE t.label = 'SPAM') AS spam_messages,
         min(m.received_at) AS first_seen, max(m.received_at) AS last_seen
  FROM message_store m LEFT JOIN current_threads t ON t.thread_uid = m.thread_uid_id
  WHERE m.creator IS NOT NULL GROUP BY m.creator""")

SENDER_DAILY_BURSTS_SQL = with_text("""
  SELECT creator, day, messages, prior_mean FROM (
    SELECT d.creator, d.day, d.messages,
           coalesce((SELECT sum(p.messages) FROM daily p WHERE p.creator = d.creator
                     AND p.day >= d.day - 7 AND p.day < d.day), 0) / 7.0 AS prior_mean
    FROM daily d) WHERE messages >= 50 AND messages >= 3 * prior_mean""").replace(
    "q AS (", "daily AS (SELECT creator, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS messages "
              "FROM message_store WHERE creator IS NOT NULL GROUP BY 1, 2), q AS (", 1)

SCRIPT_SPLIT_SQL = with_text("""
  SELECT label, CASE WHEN kinds = 0 THEN 'none' WHEN kinds > 1 THEN 'mixed' WHEN lat THEN 'latin'
                     WHEN ara THEN 'arabic' ELSE 'other' END AS script, count(*) AS messages
  FROM (SELECT label, lat, ara, oth, CAST(lat AS INT) + CAST(ara AS INT) + CAST(oth AS INT) AS kinds FROM (
          SELECT label,
                 len(list_filter(chars, lambda c: regexp_matches(c, '\\p{L}') AND regexp_matches(c, '\\p{Latin}'))) > 0 AS lat,
                 len(list_filter(chars, lambda c: regexp_matches(c, '\\p{L}') AND regexp_matches(c, '\\p{Arabic}'))) > 0 AS ara,
                 len(list_filter(chars, lambda c: regexp_matches(c, '\\p{L}') AND NOT regexp_matches(c, '\\p{Latin}')
                                            AND NOT regexp_matches(c, '\\p{Arabic}'))) > 0 AS oth
          FROM (SELECT label, string_split(body, '') AS chars FROM usable)))
  GROUP BY 1, 2""")
