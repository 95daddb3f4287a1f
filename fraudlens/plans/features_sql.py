"""DuckDB SQL stating what the hashed-feature, Naive Bayes and metric jobs return.

``BUCKET_CTES`` computes the term bucket in SQL: the 32-bit MurmurHash3 (x86, seed 42) of a token's
UTF-8 bytes, taken non-negative modulo 2^18, in steps over the distinct tokens. Products of two 32-bit
values are formed in 128-bit integers and reduced modulo 2^32, so nothing overflows.
"""

from fraudlens.plans.text_sql import TEXT_CTES

M32 = "4294967296"


def _mul(x: str, c: int) -> str:
    return f"CAST((CAST({x} AS HUGEINT) * {c}) % {M32} AS BIGINT)"


def _rotl(x: str, r: int) -> str:
    return f"((({x} << {r}) | ({x} >> {32 - r})) & 4294967295)"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, 0xCC9E2D51), 15), 0x1B873593)


def _le(hx: str, start: str, nbytes: int) -> str:
    parts = " || ".join(f"substr({hx}, 2 * ({start}) + {2 * i + 1}, 2)" for i in reversed(range(nbytes)))
    return f"CAST(('0x' || {parts}) AS BIGINT)"


# Per distinct token: bytes as hex, block words, the block loop, the tail and the final mix.
BUCKET_CTES = f"""
vocab AS (SELECT DISTINCT token FROM doc_tokens),
h0 AS (SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS n FROM vocab),
h1 AS (SELECT token, hx, n, n // 4 AS nb, n % 4 AS tl FROM h0),
h2 AS (SELECT token, hx, n, nb, tl,
         list_transform(range(nb), lambda i: {_mix_k(_le('hx', 'i * 4', 4))}) AS ks FROM h1),
h3 AS (SELECT token, hx, n, nb, tl,
         list_reduce(list_prepend(42, ks), lambda acc, k:
           (({_mul(_rotl('(xor(acc, k))', 13), 5)}) + 3864292196) % {M32}) AS h FROM h2),
h4 AS (SELECT token, n, CASE WHEN tl = 0 THEN h ELSE xor(h, {_mix_k(
    "CASE WHEN tl = 3 THEN " + _le('hx', 'nb * 4', 3) + " WHEN tl = 2 THEN " + _le('hx', 'nb * 4', 2)
    + " ELSE " + _le('hx', 'nb * 4', 1) + " END")}) END AS h FROM h3),
h5 AS (SELECT token, xor(xor(h, n), xor(h, n) >> 16) AS h FROM h4),
h6 AS (SELECT token, {_mul('h', 0x85EBCA6B)} AS h FROM h5),
h7 AS (SELECT token, xor(h, h >> 13) AS h FROM h6),
h8 AS (SELECT token, {_mul('h', 0xC2B2AE35)} AS h FROM h7),
buckets AS (SELECT token, CAST(xor(h, h >> 16) % 262144 AS INTEGER) AS bucket FROM h8)
"""


def with_features(doc_tokens: str, select: str) -> str:
    """``doc_tokens`` is a SELECT of (doc, token) rows; ``select`` may use ``buckets(token, bucket)``."""
    return f"WITH {TEXT_CTES}, doc_tokens AS ({doc_tokens}), {BUCKET_CTES}, q AS ({select}) SELECT * FROM q"


TOKEN_BUCKETS_SQL = with_features(
    "SELECT id AS doc, unnest(words) AS token FROM labeled_words", "SELECT token, bucket FROM buckets")

WS = "[ \\t\\n\\x0B\\f\\r]"


def _words(body: str) -> str:
    return (f"CASE WHEN length({body}) > 0 AND regexp_full_match({body}, '{WS}+') THEN []::VARCHAR[] "
            f"ELSE string_split_regex(regexp_replace(lower({body}), '{WS}+$', ''), '{WS}') END")


def _hash(prefix: str, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{prefix}' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"


LABELED_DOCS = f"SELECT id AS doc, 'thread' AS origin, id, label, body, {_words('body')} AS words FROM usable"
CURATED_DOCS = (f"SELECT row_number() OVER () AS doc, origin, id, label, body, {_words('body')} AS words "
                "FROM curated WHERE body IS NOT NULL AND label IS NOT NULL")


def nb_ctes(docs: str, *, idf_on: str = "all", use_idf: bool = True, balance: bool = False,
            alpha: float = 1.0, side: str | None = None) -> str:
    """CTEs ending in ``pred(doc, id, origin, body, label, label_index, prediction, score)`` for a Naive
    Bayes hold-out experiment over the documents of ``docs``; also ``tf``, ``idf``, ``x``, ``model``."""
    idf_docs = "docs" if idf_on == "all" else "(SELECT * FROM docs WHERE side = 'train')"
    weight = "tf.cnt * idf.idf" if use_idf else "CAST(tf.cnt AS DOUBLE)"
    balanced = """
kept AS (
  SELECT * FROM docs WHERE label = 'FRAUD'
  UNION ALL SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY h1234, id, CASE WHEN origin = 'thread' THEN 0 ELSE 1 END) AS r
    FROM docs WHERE label IN ('OK', 'SPAM'))
  WHERE r <= (SELECT count(*) FROM docs WHERE label = 'FRAUD')),""" if balance else "kept AS (SELECT * FROM docs),"
    return f"""{TEXT_CTES},
docs AS (SELECT *, {side or "CASE WHEN " + _hash('11:', 'id') + " / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END"} AS side,
                {_hash('1234:', 'id')} AS h1234 FROM ({docs})),
doc_tokens AS (SELECT doc, unnest(words) AS token FROM docs),
{BUCKET_CTES},
tf AS (SELECT doc, bucket, count(*) AS cnt FROM doc_tokens JOIN buckets USING (token) GROUP BY doc, bucket),
n_idf AS (SELECT count(*) AS n FROM {idf_docs}),
df AS (SELECT bucket, count(*) AS df FROM tf WHERE doc IN (SELECT doc FROM {idf_docs}) GROUP BY bucket),
idf AS (SELECT bucket, df, ln((n + 1.0) / (df + 1.0)) AS idf FROM df, n_idf),
x AS (SELECT tf.doc, tf.bucket, {weight} AS w FROM tf LEFT JOIN idf USING (bucket)),
lidx AS (SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index
         FROM (SELECT label, count(*) AS n FROM docs GROUP BY label)),
{balanced}
train AS (SELECT * FROM kept WHERE side = 'train'),
test AS (SELECT * FROM kept WHERE side = 'test'),
classes AS (SELECT label, count(*) AS nc FROM train GROUP BY label),
prior AS (SELECT label, ln((nc + {alpha}) / ((SELECT sum(nc) FROM classes) + (SELECT count(*) FROM classes) * {alpha}))
          AS log_prior FROM classes),
s AS (SELECT t.label, x.bucket, sum(x.w) AS s FROM x JOIN train t ON x.doc = t.doc GROUP BY 1, 2 HAVING sum(x.w) > 0),
den AS (SELECT p.label, p.log_prior, ln(coalesce(tot, 0) + 262144 * {alpha}) AS log_den
        FROM prior p LEFT JOIN (SELECT label, sum(s) AS tot FROM s GROUP BY label) USING (label)),
model AS (
  SELECT s.label, CAST(s.bucket AS INTEGER) AS bucket, ln(s.s + {alpha}) - d.log_den AS theta, d.log_prior
  FROM s JOIN den d USING (label)
  UNION ALL SELECT label, CAST(NULL AS INTEGER), ln({alpha}) - log_den, log_prior FROM den),
shared AS (SELECT label, theta AS shared, log_prior FROM model WHERE bucket IS NULL),
xt AS (SELECT x.* FROM x JOIN test t ON x.doc = t.doc),
tw AS (SELECT doc, sum(w) AS tw FROM xt GROUP BY doc),
extra AS (SELECT xt.doc, m.label, sum(xt.w * (m.theta - sh.shared)) AS ex
          FROM xt JOIN model m ON m.bucket = xt.bucket JOIN shared sh ON sh.label = m.label GROUP BY 1, 2),
scores AS (
  SELECT t.doc, sh.label AS cls, sh.log_prior + sh.shared * coalesce(tw.tw, 0) + coalesce(e.ex, 0) AS score
  FROM test t CROSS JOIN shared sh LEFT JOIN tw ON tw.doc = t.doc
  LEFT JOIN extra e ON e.doc = t.doc AND e.label = sh.label),
best AS (
  SELECT doc, cls AS prediction, score FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.doc ORDER BY s.score DESC, l.label_index) AS r
    FROM scores s JOIN lidx l ON l.label = s.cls) WHERE r = 1),
pred AS (SELECT t.doc, t.id, t.origin, t.body, t.label, l.label_index, b.prediction, b.score
         FROM test t JOIN best b USING (doc) JOIN lidx l ON l.label = t.label)"""


METRICS_CTES = """
conf AS (SELECT label, prediction, count(*) AS n FROM pred GROUP BY 1, 2),
per AS (
  SELECT c.label, c.support, c.tp, coalesce(p.predicted, 0) AS predicted, sum(c.support) OVER () AS tt
  FROM (SELECT label, sum(n) AS support, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp FROM conf GROUP BY 1) c
  LEFT JOIN (SELECT prediction AS label, sum(n) AS predicted FROM conf GROUP BY 1) p USING (label)),
cm AS (
  SELECT label, support, precision, recall,
         CASE WHEN precision = 0 AND recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         CASE WHEN precision = 0 AND recall = 0 THEN 0.0 ELSE 1.25 * precision * recall / (0.25 * precision + recall) END AS f05,
         CASE WHEN tt = support THEN 'NaN'::DOUBLE ELSE (predicted - tp) / (tt - support) END AS fpr
  FROM (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision, tp / support AS recall FROM per)),
acc AS (SELECT count(*) AS test_rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM pred),
wm AS (SELECT sum(precision * support) / sum(support) AS precision, sum(recall * support) / sum(support) AS recall,
              sum(f1 * support) / sum(support) AS f1, sum(f05 * support) / sum(support) AS f05,
              sum(fpr * support) / sum(support) AS fpr FROM cm)"""

METRICS_TABLE = """
  SELECT 'overall' AS scope, CAST(NULL AS VARCHAR) AS label, test_rows AS support, accuracy AS precision,
         accuracy AS recall, accuracy AS f1, accuracy AS f05, CAST(NULL AS DOUBLE) AS fpr FROM acc WHERE test_rows > 0
  UNION ALL SELECT 'class', label, CAST(support AS BIGINT), precision, recall, f1, f05, fpr FROM cm
  UNION ALL SELECT 'weighted', NULL, (SELECT test_rows FROM acc), precision, recall, f1, f05, fpr FROM wm
  WHERE (SELECT test_rows FROM acc) > 0"""


def experiment_sql(docs: str, **kw) -> str:
    return f"WITH {nb_ctes(docs, **kw)}, {METRICS_CTES} {METRICS_TABLE}"


def nb_select(select: str, docs: str = LABELED_DOCS, **kw) -> str:
    return f"WITH {nb_ctes(docs, **kw)}, {METRICS_CTES} {select}"


HASHED_TERM_COUNTS_SQL = nb_select("SELECT doc AS id, bucket, cnt AS count FROM tf")
IDF_WEIGHTS_SQL = nb_select("SELECT CAST(bucket AS INTEGER) AS bucket, df, idf FROM idf")
TFIDF_SQL = nb_select("SELECT doc AS id, bucket, w AS weight FROM x")
NAIVE_BAYES_FIT_SQL = nb_select("SELECT * FROM model")
NAIVE_BAYES_PREDICT_SQL = nb_select("SELECT id, label, prediction, score FROM pred")
PREDICTION_LISTING_SQL = nb_select(
    "SELECT id, body, label, label_index, prediction, prediction = label AS correct FROM pred")
CONFUSION_COUNTS_SQL = nb_select("SELECT * FROM conf")
OVERALL_METRICS_SQL = nb_select(
    "SELECT test_rows, accuracy, accuracy AS precision, accuracy AS recall, accuracy AS f1 FROM acc WHERE test_rows > 0")
CLASS_METRICS_SQL = nb_select(
    "SELECT cm.label, l.label_index, CAST(support AS BIGINT) AS support, precision, recall, f1, fpr "
    "FROM cm JOIN lidx l USING (label)")
WEIGHTED_METRICS_SQL = nb_select("SELECT precision, recall, f1, f05, fpr FROM wm")
EXPERIMENT_LABELED_SQL = experiment_sql(LABELED_DOCS)
HOLDOUT_EVALUATION_SQL = experiment_sql(LABELED_DOCS, idf_on="train")
BAG_OF_WORDS_NAIVE_BAYES_SQL = experiment_sql(LABELED_DOCS, use_idf=False)
EXPERIMENT_LABELED_BALANCED_SQL = experiment_sql(LABELED_DOCS, balance=True)
EXPERIMENT_CURATED_SQL = experiment_sql(CURATED_DOCS)
EXPERIMENT_CURATED_BALANCED_SQL = experiment_sql(CURATED_DOCS, balance=True)
CURATED_FEATURES_SQL = nb_select(
    "SELECT d.origin, d.id, d.label, l.label_index, x.bucket, x.w AS weight "
    "FROM x JOIN docs d USING (doc) JOIN lidx l ON l.label = d.label", docs=CURATED_DOCS)


def _cv_sql(alphas=(0.5, 1.0, 2.0), folds: int = 3) -> str:
    parts = []
    for a in alphas:
        for k in range(folds):
            side = f"CASE WHEN {_hash('cv:', 'id')} % {folds} = {k} THEN 'test' ELSE 'train' END"
            inner = f"WITH {nb_ctes(LABELED_DOCS, idf_on='train', alpha=a, side=side)} " \
                    "SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM pred"
            parts.append(f"SELECT {a} AS alpha, ({inner}) AS acc")
    runs = " UNION ALL ".join(parts)
    return f"""SELECT alpha, mean_accuracy, row_number() OVER (ORDER BY mean_accuracy DESC, alpha) = 1 AS best
  FROM (SELECT CAST(alpha AS DOUBLE) AS alpha, avg(acc) AS mean_accuracy FROM ({runs}) GROUP BY alpha)"""


CROSS_VALIDATE_SQL = _cv_sql()

# Scoring of new documents with a model trained on every labeled document: ``targets`` are the
# unlabeled store messages (score_new_messages) or all messages of current threads (thread_fraud_scores).
UNLABELED_TARGETS = (f"SELECT m.id, m.thread_uid_id, {_words('m.body')} AS words FROM message_store m "
                     "WHERE m.body IS NOT NULL AND NOT EXISTS (SELECT 1 FROM current_threads t "
                     "WHERE t.thread_uid = m.thread_uid_id AND t.label IS NOT NULL)")
THREAD_TARGETS = (f"SELECT m.id, m.thread_uid_id, {_words('m.body')} AS words FROM message_store m "
                  "JOIN current_threads t ON t.thread_uid = m.thread_uid_id WHERE m.body IS NOT NULL")


def _scoring_ctes(targets: str) -> str:
    side = "'train'"
    base = nb_ctes(LABELED_DOCS, side=side)
    return base + f""",
targets AS ({targets}),
target_tokens AS (SELECT id, unnest(words) AS token FROM targets),
tvocab AS (SELECT DISTINCT token FROM target_tokens WHERE token NOT IN (SELECT token FROM buckets)),
th0 AS (SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS n FROM tvocab),
th1 AS (SELECT token, hx, n, n // 4 AS nb, n % 4 AS tl FROM th0),
th2 AS (SELECT token, hx, n, nb, tl,
         list_transform(range(nb), lambda i: {_mix_k(_le('hx', 'i * 4', 4))}) AS ks FROM th1),
th3 AS (SELECT token, hx, n, nb, tl,
         list_reduce(list_prepend(42, ks), lambda acc, k:
           (({_mul(_rotl('(xor(acc, k))', 13), 5)}) + 3864292196) % {M32}) AS h FROM th2),
th4 AS (SELECT token, n, CASE WHEN tl = 0 THEN h ELSE xor(h, {_mix_k(
    "CASE WHEN tl = 3 THEN " + _le('hx', 'nb * 4', 3) + " WHEN tl = 2 THEN " + _le('hx', 'nb * 4', 2)
    + " ELSE " + _le('hx', 'nb * 4', 1) + " END")}) END AS h FROM th3),
th5 AS (SELECT token, xor(xor(h, n), xor(h, n) >> 16) AS h FROM th4),
th6 AS (SELECT token, {_mul('h', 0x85EBCA6B)} AS h FROM th5),
th7 AS (SELECT token, xor(h, h >> 13) AS h FROM th6),
th8 AS (SELECT token, {_mul('h', 0xC2B2AE35)} AS h FROM th7),
all_buckets AS (SELECT token, bucket FROM buckets
                UNION ALL SELECT token, CAST(xor(h, h >> 16) % 262144 AS INTEGER) FROM th8),
ttf AS (SELECT id, bucket, count(*) AS cnt FROM target_tokens JOIN all_buckets USING (token) GROUP BY 1, 2),
tx AS (SELECT id, bucket, cnt * coalesce(idf.idf, ln((SELECT n FROM n_idf) + 1.0)) AS w
       FROM ttf LEFT JOIN idf USING (bucket)),
ttw AS (SELECT id, sum(w) AS tw FROM tx GROUP BY id),
tex AS (SELECT tx.id, m.label, sum(tx.w * (m.theta - sh.shared)) AS ex
        FROM tx JOIN model m ON m.bucket = tx.bucket JOIN shared sh ON sh.label = m.label GROUP BY 1, 2),
tscores AS (
  SELECT t.id, sh.label AS cls, sh.log_prior + sh.shared * coalesce(ttw.tw, 0) + coalesce(e.ex, 0) AS score
  FROM targets t CROSS JOIN shared sh LEFT JOIN ttw ON ttw.id = t.id
  LEFT JOIN tex e ON e.id = t.id AND e.label = sh.label),
tbest AS (
  SELECT id, prediction FROM (
    SELECT s.id, s.cls AS prediction,
           row_number() OVER (PARTITION BY s.id ORDER BY s.score DESC, l.label_index) AS r
    FROM tscores s JOIN lidx l ON l.label = s.cls) WHERE r = 1),
tprob AS (
  SELECT id, CASE WHEN bool_or(cls = 'FRAUD') THEN
           sum(CASE WHEN cls = 'FRAUD' THEN exp(score - mx) END) / sum(exp(score - mx)) END AS fraud_probability
  FROM (SELECT *, max(score) OVER (PARTITION BY id) AS mx FROM tscores) GROUP BY id),
tpred AS (SELECT b.id, b.prediction, p.fraud_probability FROM tbest b JOIN tprob p USING (id))"""


SCORE_NEW_MESSAGES_SQL = f"WITH {_scoring_ctes(UNLABELED_TARGETS)} SELECT id, prediction, fraud_probability FROM tpred"
THREAD_FRAUD_SCORES_SQL = f"""WITH {_scoring_ctes(THREAD_TARGETS)}
  SELECT t.thread_uid, t.label, count(*) AS messages, count(*) FILTER (WHERE p.prediction = 'FRAUD') AS predicted_fraud,
         max(p.fraud_probability) AS max_fraud_probability
  FROM tpred p JOIN targets g ON g.id = p.id JOIN current_threads t ON t.thread_uid = g.thread_uid_id
  GROUP BY t.thread_uid, t.label"""

# Distances of TF-IDF vectors (IDF over the labeled documents) to seed centers, one per seed label.
SEED_CTES = nb_ctes(LABELED_DOCS, side="'train'") + f""",
seeds AS (SELECT label AS center, arg_min(id, ({_hash('1:', 'id')}, id)) AS id FROM docs
          WHERE label IN ('OK', 'SPAM', 'FRAUD') AND len(words) >= 1 GROUP BY label),
cvec AS (SELECT s.center, x.bucket, x.w FROM seeds s JOIN x ON x.doc = s.id),
cn AS (SELECT center, sum(w * w) AS cn FROM cvec GROUP BY center),
pn AS (SELECT d.doc, coalesce(sum(x.w * x.w), 0) AS pn FROM docs d LEFT JOIN x ON x.doc = d.doc GROUP BY d.doc),
dots AS (SELECT x.doc, c.center, sum(x.w * c.w) AS dot FROM x JOIN cvec c USING (bucket) GROUP BY 1, 2),
dist AS (SELECT p.doc, c.center, greatest(p.pn - 2 * coalesce(d.dot, 0) + c.cn, 0) AS sq,
                CASE c.center WHEN 'OK' THEN 0 WHEN 'SPAM' THEN 1 ELSE 2 END AS pos
         FROM pn p CROSS JOIN cn c LEFT JOIN dots d ON d.doc = p.doc AND d.center = c.center),
nearest AS (SELECT doc, center, sq FROM (
  SELECT *, row_number() OVER (PARTITION BY doc ORDER BY sq, pos) AS r FROM dist) WHERE r = 1)"""

DISTANCE_TO_CENTER_SQL = f"WITH {SEED_CTES} SELECT doc AS id, center AS center_label, sqrt(sq) AS distance FROM nearest"
KMEANS_COST_SQL = f"""WITH {SEED_CTES}
  SELECT CAST((SELECT count(*) FROM seeds) AS INTEGER) AS centers, sum(sq) AS cost FROM nearest"""

ALL_TARGETS = f"SELECT m.id, m.thread_uid_id, {_words('m.body')} AS words FROM message_store m WHERE m.body IS NOT NULL"
STREAM_SCORE_MESSAGES_SQL = f"WITH {_scoring_ctes(ALL_TARGETS)} SELECT id, prediction, fraud_probability FROM tpred"

FRAUD_STUDY_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS experiment, * FROM ({experiment_sql(docs, balance=bal)})"
    for name, docs, bal in [("experiment_curated", CURATED_DOCS, False),
                            ("experiment_labeled_balanced", LABELED_DOCS, True),
                            ("experiment_curated_balanced", CURATED_DOCS, True)])

# TF-IDF cosine over all stored messages (IDF over them), probes = verified ids among them.
COSINE_CTES = f"""{TEXT_CTES},
docs AS (SELECT id, {_words('body')} AS words FROM message_store WHERE body IS NOT NULL),
doc_tokens AS (SELECT id AS doc, unnest(words) AS token FROM docs),
{BUCKET_CTES},
tf AS (SELECT doc, bucket, count(*) AS cnt FROM doc_tokens JOIN buckets USING (token) GROUP BY doc, bucket),
idf AS (SELECT bucket, ln(((SELECT count(*) FROM docs) + 1.0) / (count(*) + 1.0)) AS idf FROM tf GROUP BY bucket),
x AS (SELECT doc, bucket, cnt * idf AS w FROM tf JOIN idf USING (bucket)),
nrm AS (SELECT doc, sqrt(sum(w * w)) AS nrm FROM x GROUP BY doc HAVING sum(w * w) > 0),
u AS (SELECT x.doc, x.bucket, x.w / n.nrm AS u FROM x JOIN nrm n USING (doc)),
probes AS (SELECT DISTINCT v.id FROM verified v JOIN nrm n ON n.doc = v.id WHERE v.id IS NOT NULL),
pu AS (SELECT u.* FROM u JOIN probes p ON p.id = u.doc),
cos AS (SELECT p.doc AS probe_id, d.doc AS nid, sum(p.u * d.u) AS cosine FROM pu p JOIN u d USING (bucket)
        WHERE d.doc <> p.doc GROUP BY 1, 2)"""

COSINE_NEIGHBORS_SQL = f"""WITH {COSINE_CTES},
zero AS (SELECT doc AS nid FROM nrm ORDER BY doc LIMIT 6),
cand AS (SELECT probe_id, nid, max(cosine) AS cosine FROM (
  SELECT * FROM cos UNION ALL SELECT p.id, z.nid, 0.0 FROM probes p CROSS JOIN zero z WHERE z.nid <> p.id)
  GROUP BY 1, 2)
SELECT probe_id, CAST(rank AS INTEGER) AS rank, nid AS neighbor_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY round(cosine, 12) DESC, nid) AS rank FROM cand)
WHERE rank <= 5"""


def _lookalike_sql(candidates: str) -> str:
    return f"""WITH {COSINE_CTES},
cands AS ({candidates}),
hits AS (SELECT c.nid AS id, c.probe_id, c.cosine FROM cos c JOIN cands k ON k.id = c.nid
         WHERE c.cosine >= 0.8 AND c.nid NOT IN (SELECT id FROM probes))
SELECT id, arg_min(probe_id, (-round(cosine, 12), probe_id)) AS probe_id, max(cosine) AS cosine FROM hits GROUP BY id"""


FRAUD_LOOKALIKE_ALERTS_SQL = _lookalike_sql(
    "SELECT m.id FROM message_store m WHERE m.body IS NOT NULL AND NOT EXISTS (SELECT 1 FROM current_threads t "
    "WHERE t.thread_uid = m.thread_uid_id AND t.label IS NOT NULL)")
STREAM_FRAUD_LOOKALIKE_ALERTS_SQL = _lookalike_sql("SELECT id FROM message_store WHERE body IS NOT NULL")
