"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes the same table as the job of the same name, from the
raw tables registered as views under their names (train_pairs, dev_pairs,
test_pairs, submission_template, model_scores, score_requests, vocab,
token_vectors, synonyms). The tests run both and compare. The SQL favours
obviousness over speed: global window functions and single-table scans
are fine for a check.
"""

from __future__ import annotations

WORDS = "regexp_extract_all({s}, '[^ \\t\\r\\n]+')"


def _words(s: str) -> str:
    return WORDS.format(s=s)


def _inter(a: str, b: str) -> str:
    return f"len(list_intersect(list_distinct({_words(a)}), list_distinct({_words(b)})))"


def _union(a: str, b: str) -> str:
    return f"len(list_distinct(list_concat({_words(a)}, {_words(b)})))"


def _lexical(a: str = "sentence_1", b: str = "sentence_2") -> str:
    """5 × word Jaccard, 0 when both word sets are empty."""
    return (f"(CASE WHEN {_union(a, b)} > 0 THEN 5.0::DOUBLE * {_inter(a, b)} / {_union(a, b)} "
            f"ELSE 0.0::DOUBLE END)")


def _lexical_target(a: str = "sentence_1", b: str = "sentence_2") -> str:
    """round(50·|A∩B|/|A∪B|)/10 on the exact fraction, half to even."""
    n, d = f"(50 * {_inter(a, b)})", _union(a, b)
    q = f"({n} // {d})"
    r = f"({n} % {d})"
    k = f"(CASE WHEN 2 * {r} > {d} THEN {q} + 1 WHEN 2 * {r} = {d} AND {q} % 2 = 1 THEN {q} + 1 ELSE {q} END)"
    return f"(CASE WHEN {d} > 0 THEN {k} / 10.0::DOUBLE ELSE 0.0::DOUBLE END)"


def _pearson(x: str, y: str) -> str:
    return f"(covar_pop({x}, {y}) / nullif(stddev_pop({x}) * stddev_pop({y}), 0))"


def _round_float(x: str) -> str:
    """The float value rounded to one decimal, ties to even, -0.0 as 0.0."""
    return f"(round_even(CAST(CAST({x} AS FLOAT) AS DOUBLE) * 10, 0) / 10 + 0.0)"


VALID = ("(sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL AND label IS NOT NULL "
         "AND NOT isnan(label) AND label BETWEEN 0 AND 5)")

COMMON = f"""WITH
train_raw AS (SELECT 'train' AS split, id, source, sentence_1, sentence_2, CAST(label AS DOUBLE) AS label FROM train_pairs),
dev_raw AS (SELECT 'dev' AS split, id, source, sentence_1, sentence_2, CAST(label AS DOUBLE) AS label FROM dev_pairs),
test_raw AS (SELECT 'test' AS split, id, source, sentence_1, sentence_2, CAST(NULL AS DOUBLE) AS label FROM test_pairs),
labelled_raw AS (SELECT * FROM train_raw UNION ALL SELECT * FROM dev_raw),
labelled_distinct AS (SELECT split, id, source, sentence_1, sentence_2, label, count(*) AS repeats
                      FROM labelled_raw GROUP BY ALL),
id_rows AS (SELECT split, id, count(*) AS n FROM labelled_distinct GROUP BY ALL),
examples AS (SELECT d.*, i.n > 1 AS ambiguous_id FROM labelled_distinct d JOIN id_rows i USING (split, id)
             WHERE {VALID}),
evaluable AS (SELECT id, source, sentence_1, sentence_2, label FROM examples WHERE split = 'dev' AND NOT ambiguous_id),
accepted AS (SELECT DISTINCT model, id, prediction, scored_at FROM model_scores
             WHERE prediction IS NOT NULL AND NOT isnan(prediction)),
current_scores AS (SELECT model, id, arg_max(prediction, scored_at) AS prediction, max(scored_at) AS scored_at,
                          count(*) AS versions FROM accepted GROUP BY ALL),
scored AS (SELECT c.model, c.id, CAST(c.prediction AS DOUBLE) AS prediction, e.label, e.source,
                  e.sentence_1, e.sentence_2
           FROM current_scores c JOIN evaluable e USING (id)),
test_current AS (SELECT * FROM current_scores WHERE id IN (SELECT id FROM test_pairs)),
models AS (SELECT DISTINCT model FROM model_scores),
req_first AS (SELECT request_id, arg_min(struct_pack(client, sentence_1, sentence_2, event_time), arrived_at) AS f,
                     min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
                     CAST(count(*) AS INTEGER) AS deliveries
              FROM score_requests GROUP BY request_id),
firsts AS (SELECT request_id, f.client AS client, f.sentence_1 AS sentence_1, f.sentence_2 AS sentence_2,
                  f.event_time AS event_time, first_arrived_at, last_arrived_at, deliveries,
                  (epoch_us(first_arrived_at) - epoch_us(f.event_time)) / 1e6 AS delay FROM req_first)
"""


def _q(body: str) -> str:
    """A query over the shared CTEs; a body starting with ',' adds CTEs of its own."""
    body = body.strip()
    return COMMON + ("\n" if body.startswith(",") else "\n") + body


FIND_INVALID_PAIRS = _q(f"""
SELECT split, id,
       CASE WHEN sentence_1 IS NULL OR sentence_2 IS NULL THEN 'null_sentence'
            WHEN label IS NULL THEN 'null_label'
            WHEN isnan(label) THEN 'nan_label'
            ELSE 'label_out_of_range' END AS reason,
       label
FROM labelled_distinct WHERE NOT coalesce({VALID}, false)""")

DEDUP_PAIRS = _q("SELECT split, id, sentence_1, sentence_2, label, CAST(repeats AS INTEGER) AS repeats, ambiguous_id FROM examples")

SPLIT_SIZES = _q(f"""
, all_raw AS (SELECT * FROM labelled_raw UNION ALL SELECT * FROM test_raw),
d AS (SELECT split, id, source, sentence_1, sentence_2, label, count(*) AS n FROM all_raw GROUP BY ALL)
SELECT split, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL
                        AND (split = 'test' OR {VALID})) AS examples,
       count(DISTINCT id) AS distinct_ids
FROM d GROUP BY split""")

LABEL_DISTRIBUTION = _q("""
, b AS (SELECT split, least(floor(label / 0.5) * 0.5, 4.5) AS bin_start FROM examples)
SELECT split, CAST(bin_start AS DOUBLE) AS bin_start, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM b GROUP BY split, bin_start""")

BASELINE_SPLIT_METRICS = _q(f"""
, s AS (SELECT split, label, {_lexical()} AS p FROM examples)
SELECT split, count(*) AS rows, avg(abs(p - label)) AS l1, {_pearson('p', 'label')} AS pearson
FROM s GROUP BY split""")

PER_SOURCE_BASELINE = _q(f"""
, s AS (SELECT split, source, label, {_lexical()} AS p FROM examples)
SELECT split, source, count(*) AS rows, avg(abs(p - label)) AS l1, {_pearson('p', 'label')} AS pearson,
       avg(label) AS mean_label
FROM s GROUP BY split, source""")

UPSERT_MODEL_SCORES = _q("SELECT model, id, prediction, scored_at, CAST(versions AS INTEGER) AS versions FROM current_scores")

ROUND_PREDICTIONS = _q(f"SELECT model, id, {_round_float('prediction')} AS target FROM test_current")

SCORE_PAIRS = _q(f"""
SELECT 'dev' AS split, id, {_lexical()} AS prediction FROM evaluable
UNION ALL
SELECT 'test' AS split, id, {_lexical()} AS prediction FROM test_pairs""")

L1_LOSS = _q("""
SELECT m.model, count(s.id) AS rows, avg(abs(s.prediction - s.label)) AS l1
FROM models m LEFT JOIN scored s USING (model) GROUP BY m.model""")

PEARSON = _q(f"""
SELECT m.model, count(s.id) AS rows, {_pearson('s.prediction', 's.label')} AS pearson
FROM models m LEFT JOIN scored s USING (model) GROUP BY m.model""")

PEARSON_CONFIDENCE_INTERVAL = _q(f"""
, p AS (SELECT m.model, count(s.id) AS rows, {_pearson('s.prediction', 's.label')} AS r
        FROM models m LEFT JOIN scored s USING (model) GROUP BY m.model)
SELECT model, rows, r AS pearson,
       CASE WHEN r IS NULL OR rows <= 3 THEN NULL WHEN abs(r) >= 1 THEN r
            ELSE tanh(atanh(r) - 1.959964 / sqrt(rows - 3)) END AS lower,
       CASE WHEN r IS NULL OR rows <= 3 THEN NULL WHEN abs(r) >= 1 THEN r
            ELSE tanh(atanh(r) + 1.959964 / sqrt(rows - 3)) END AS upper
FROM p""")

SCORE_CALIBRATION = _q("""
SELECT model, CAST(least(floor(label), 4) AS INTEGER) AS bin, count(*) AS rows, avg(label) AS mean_label,
       avg(prediction) AS mean_prediction, avg(prediction) - avg(label) AS gap
FROM scored GROUP BY ALL""")

ERROR_ANALYSIS_BY_SOURCE = _q(f"""
, b AS (SELECT *, CASE WHEN label < 1.5 THEN 'low' WHEN label < 3.5 THEN 'mid' ELSE 'high' END AS band FROM scored)
SELECT model, source, band, count(*) AS rows, avg(abs(prediction - label)) AS l1, avg(prediction - label) AS bias,
       {_pearson('prediction', 'label')} AS pearson
FROM b GROUP BY ALL""")

WORST_PREDICTIONS = _q("""
, r AS (SELECT *, abs(prediction - label) AS abs_error,
               row_number() OVER (PARTITION BY model ORDER BY abs(prediction - label) DESC, id ASC) AS rank
        FROM scored)
SELECT model, CAST(rank AS INTEGER) AS rank, id, sentence_1, sentence_2, label, prediction, abs_error
FROM r WHERE rank <= 20""")

SUSPECT_LABELS = _q("""
, c AS (SELECT id, label, avg(prediction) AS consensus, CAST(count(*) AS INTEGER) AS models FROM scored GROUP BY id, label)
SELECT id, label, consensus, models, consensus - label AS gap FROM c WHERE models >= 3 AND abs(consensus - label) >= 2""")

MODEL_AGREEMENT_MATRIX = _q(f"""
, c AS (SELECT model, id, CAST(prediction AS DOUBLE) AS p FROM current_scores)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS rows, {_pearson('a.p', 'b.p')} AS pearson,
       avg(abs(a.p - b.p)) AS mean_abs_diff
FROM c a JOIN c b ON a.id = b.id AND a.model <> b.model GROUP BY ALL""")

COMPARE_MODELS = _q(f"""
, common AS (SELECT id FROM scored GROUP BY id HAVING count(*) = (SELECT count(*) FROM models)),
m AS (SELECT mo.model, count(s.id) AS rows, avg(abs(s.prediction - s.label)) AS l1,
             {_pearson('s.prediction', 's.label')} AS pearson
      FROM models mo LEFT JOIN (SELECT * FROM scored WHERE id IN (SELECT id FROM common)) s USING (model)
      GROUP BY mo.model)
SELECT model, rows, l1, pearson, CAST(rank() OVER (ORDER BY pearson DESC NULLS LAST) AS INTEGER) AS rank FROM m""")

ENSEMBLE = _q(f"""
, w AS (SELECT id, CAST(prediction AS DOUBLE) AS p,
               CASE model WHEN 'enc-small' THEN 1.0 WHEN 'enc-base' THEN 2.0 WHEN 'enc-large' THEN 3.0 END AS wt
        FROM test_current WHERE model IN ('enc-small', 'enc-base', 'enc-large')),
e AS (SELECT id, sum(wt * p) / sum(wt) AS prediction FROM w GROUP BY id HAVING count(*) = 3)
SELECT id, prediction, {_round_float('prediction')} AS target FROM e""")

SUBMISSION_DIFF = _q(f"""
, a AS (SELECT id, {_round_float('prediction')} AS t FROM test_current WHERE model = 'enc-base'),
b AS (SELECT id, {_round_float('prediction')} AS t FROM test_current WHERE model = 'enc-base-meanpool')
SELECT coalesce(a.id, b.id) AS id, a.t AS target_a, b.t AS target_b, b.t - a.t AS diff
FROM a FULL OUTER JOIN b ON a.id = b.id WHERE a.t IS DISTINCT FROM b.t""")

EXTRACT_TARGETS = _q("""
SELECT 'dev' AS split, id, CAST(label AS DOUBLE) AS target, true AS labelled FROM dev_pairs
UNION ALL SELECT 'test', id, CAST(NULL AS DOUBLE), false FROM test_pairs""")

DROP_COLUMNS = _q("SELECT source, sentence_1, sentence_2, label FROM dev_pairs")

JOIN_PAIR_TEXT = _q("SELECT id, sentence_1 || '[SEP]' || sentence_2 AS text FROM test_pairs")

READ_PAIRS = _q("SELECT id, sentence_1, sentence_2, CAST(label AS DOUBLE) AS label FROM train_pairs")

LOAD_SPLITS = _q("""
SELECT 'fit' AS stage, 'train' AS split, id, sentence_1, sentence_2, CAST(label AS DOUBLE) AS label FROM train_pairs
UNION ALL SELECT 'fit', 'dev', id, sentence_1, sentence_2, label FROM dev_pairs
UNION ALL SELECT 'predict', 'test', id, sentence_1, sentence_2, label FROM dev_pairs
UNION ALL SELECT 'predict', 'predict', id, sentence_1, sentence_2, CAST(NULL AS DOUBLE) FROM test_pairs""")

LEXICAL_FEATURES = _q(f"""
, w AS (SELECT id, {_words('sentence_1')} AS w1, {_words('sentence_2')} AS w2 FROM test_pairs),
s AS (SELECT id, w1, w2, list_distinct(w1) AS a, list_distinct(w2) AS b,
             list_distinct(list_transform(range(1, len(w1)), lambda i: w1[i] || ' ' || w1[i + 1])) AS p,
             list_distinct(list_transform(range(1, len(w2)), lambda i: w2[i] || ' ' || w2[i + 1])) AS q FROM w)
SELECT id, CAST(len(w1) AS INTEGER) AS n1, CAST(len(w2) AS INTEGER) AS n2,
       len(list_intersect(a, b)) / nullif(len(list_distinct(list_concat(a, b))), 0) AS word_jaccard,
       len(list_intersect(p, q)) / nullif(len(list_distinct(list_concat(p, q))), 0) AS bigram_jaccard,
       len(list_intersect(a, b)) / nullif(least(len(a), len(b)), 0) AS containment,
       least(len(w1), len(w2)) / nullif(greatest(len(w1), len(w2)), 0) AS length_ratio
FROM s""")

CROSS_SPLIT_ID_COLLISIONS = _q("""
, r AS (SELECT * FROM labelled_raw UNION ALL SELECT * FROM test_raw),
g AS (SELECT id, list_sort(list_distinct(list(split))) AS splits,
             count(DISTINCT (sentence_1, sentence_2, label)) AS contents, count(*) AS rows
      FROM r GROUP BY id)
SELECT id, splits, contents, rows FROM g WHERE contents >= 2""")

CLIENT_USAGE_DAILY = _q("""
SELECT client, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS deliveries,
       count(DISTINCT request_id) AS requests, count(*) - count(DISTINCT request_id) AS retries,
       count(DISTINCT request_id) FILTER (WHERE sentence_1 IS NULL OR sentence_2 IS NULL) AS invalid,
       count(DISTINCT (sentence_1, sentence_2)) FILTER (WHERE sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL)
           AS distinct_pairs
FROM score_requests GROUP BY ALL""")

CLIENT_HOT_PAIR_SHARE = _q("""
, per_pair AS (SELECT client, CAST(timezone('UTC', event_time) AS DATE) AS day, sentence_1, sentence_2, count(*) AS n
               FROM firsts GROUP BY ALL)
SELECT client, day, CAST(sum(n) AS BIGINT) AS requests,
       CAST(sum(CASE WHEN sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL THEN n - 1 ELSE 0 END) AS BIGINT) AS repeats,
       repeats / requests AS share
FROM per_pair GROUP BY client, day""")

REQUEST_DRIFT_DAILY = _q(f"""
, w AS (SELECT NULL AS day, {_words('sentence_1')} AS w1, {_words('sentence_2')} AS w2 FROM examples WHERE split = 'train'
        UNION ALL
        SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE), {_words('sentence_1')}, {_words('sentence_2')}
        FROM firsts WHERE sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL),
s AS (SELECT day, len(w1) AS n1, len(w2) AS n2, list_distinct(w1) AS a, list_distinct(w2) AS b,
             list_distinct([w1[i] || ' ' || w1[i + 1] for i in range(1, len(w1))]) AS p,
             list_distinct([w2[i] || ' ' || w2[i + 1] for i in range(1, len(w2))]) AS q FROM w),
f AS (SELECT day, unnest(['word_jaccard', 'bigram_jaccard', 'containment', 'length_ratio', 'words']) AS feature,
             unnest([len(list_intersect(a, b)) / nullif(len(list_distinct(a || b)), 0),
                     len(list_intersect(p, q)) / nullif(len(list_distinct(p || q)), 0),
                     len(list_intersect(a, b)) / nullif(least(len(a), len(b)), 0),
                     least(n1, n2) / nullif(greatest(n1, n2), 0),
                     CAST(n1 + n2 AS DOUBLE)]) AS v FROM s),
days AS (SELECT day, feature, count(v) AS requests FROM f WHERE day IS NOT NULL GROUP BY ALL),
sizes AS (SELECT feature, count(v) AS examples FROM f WHERE day IS NULL GROUP BY ALL),
points AS (SELECT feature, v, count(*) FILTER (WHERE day IS NULL) AS n FROM f WHERE v IS NOT NULL GROUP BY ALL),
trained AS (SELECT feature, v, sum(n) OVER (PARTITION BY feature ORDER BY v) AS upto FROM points),
daily AS (SELECT day, feature, v, count(*) AS n FROM f WHERE day IS NOT NULL AND v IS NOT NULL GROUP BY ALL),
grid AS (SELECT d.day, t.feature, t.upto, sum(coalesce(y.n, 0)) OVER (PARTITION BY d.day, t.feature ORDER BY t.v) AS day_upto
         FROM days d JOIN trained t USING (feature) LEFT JOIN daily y ON y.day = d.day AND y.feature = t.feature AND y.v = t.v)
SELECT d.day, d.feature, d.requests,
       max(abs(g.upto / nullif(s.examples, 0) - g.day_upto / nullif(d.requests, 0))) AS distance
FROM days d LEFT JOIN grid g USING (day, feature) LEFT JOIN sizes s USING (feature)
GROUP BY ALL""")

MODEL_SCORE_DRIFT = _q("""
, rescored AS (SELECT model, id, CAST(arg_min(prediction, scored_at) AS DOUBLE) AS a, CAST(arg_max(prediction, scored_at) AS DOUBLE) AS b
               FROM accepted GROUP BY ALL HAVING min(scored_at) < max(scored_at))
SELECT m.model, count(r.id) AS rescored_ids, avg(a) AS mean_first, avg(b) AS mean_latest, avg(b - a) AS mean_change,
       avg(abs(b - a)) AS mean_abs_change, max(abs(b - a)) AS max_abs_change
FROM models m LEFT JOIN rescored r USING (model) GROUP BY m.model""")

TOKEN_FREQUENCY_TOP = _q(f"""
, w AS (SELECT unnest({_words('sentence_1')}) AS word FROM score_requests
        UNION ALL SELECT unnest({_words('sentence_2')}) FROM score_requests),
c AS (SELECT word, count(*) AS count FROM w GROUP BY word),
r AS (SELECT word, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM c)
SELECT word, count, rank FROM r WHERE rank <= 100""")

HOT_PAIR_SCORES = _q(f"""
, v AS (SELECT * FROM firsts WHERE sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL),
p AS (SELECT sentence_1, sentence_2, count(*) AS requests, count(DISTINCT client) AS clients,
             min(event_time) AS first_event_time, max(event_time) AS last_event_time FROM v GROUP BY ALL)
SELECT sentence_1, sentence_2, requests, clients, {_lexical()} AS score, first_event_time, last_event_time
FROM p WHERE requests >= 2 AND requests >= 0.001 * (SELECT count(*) FROM v)""")

STREAM_DEDUP_REQUESTS = _q("""
SELECT request_id, client, sentence_1, sentence_2, event_time, first_arrived_at, last_arrived_at, deliveries FROM firsts""")

STREAM_LATE_REQUESTS = _q("""
SELECT request_id, client, event_time, first_arrived_at AS arrived_at, delay AS delay_seconds,
       CASE WHEN delay > 3600 THEN 'late' ELSE 'early' END AS kind
FROM firsts WHERE delay > 3600 OR delay < 0""")

STREAM_SCORE_REQUESTS = _q(f"""
SELECT request_id, client, event_time, first_arrived_at AS arrived_at, {_lexical()} AS score,
       {_lexical_target()} AS target
FROM firsts WHERE sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL""")

RESUME_BATCH_SCORING = _q(f"""
SELECT request_id, client, event_time, CAST(timezone('UTC', event_time) AS DATE) AS day, {_lexical()} AS score
FROM firsts WHERE sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL""")

STREAM_REQUEST_VOLUME = _q("""
, o AS (SELECT *, time_bucket(INTERVAL '10 minutes', timezone('UTC', event_time)) AS ws FROM firsts WHERE delay <= 3600)
SELECT client, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL '10 minutes') AS window_end,
       count(*) AS requests, count(*) FILTER (WHERE sentence_1 IS NULL OR sentence_2 IS NULL) AS invalid
FROM o GROUP BY client, ws""")

STREAM_CLIENT_SCORE_STATS = _q(f"""
, o AS (SELECT *, time_bucket(INTERVAL '1 hour', timezone('UTC', event_time)) AS ws, {_lexical()} AS score
        FROM firsts WHERE delay <= 3600 AND sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL)
SELECT client, timezone('UTC', ws) AS window_start, count(*) AS requests, avg(score) AS mean_score,
       max(score) AS max_score, count(*) FILTER (WHERE score >= 2.5) / count(*) AS share_high
FROM o GROUP BY client, ws""")

ARRIVAL_DELAY_BY_CLIENT = _q("""
, d AS (SELECT client, CAST(timezone('UTC', event_time) AS DATE) AS day, delay FROM firsts),
r AS (SELECT *, row_number() OVER (PARTITION BY client, day ORDER BY delay) AS k,
             count(*) OVER (PARTITION BY client, day) AS n FROM d)
SELECT client, day, count(*) AS requests,
       max(delay) FILTER (WHERE k = greatest(ceil(0.5 * n), 1)) AS p50,
       max(delay) FILTER (WHERE k = greatest(ceil(0.99 * n), 1)) AS p99,
       max(delay) AS max_delay, count(*) FILTER (WHERE delay > 3600) AS late
FROM r GROUP BY client, day""")

FILL_SUBMISSION = _q(f"""
SELECT t.line_no, t.id, s.target FROM submission_template t
JOIN (SELECT id, {_lexical_target()} AS target FROM test_pairs) s USING (id)""")

LEXICAL_SUBMISSION = FILL_SUBMISSION

WRITE_SUBMISSION = _q("""
SELECT row_number() OVER (ORDER BY line_no) AS line, id, target FROM submission_template""")

_BATCHED = """
, b AS (SELECT *, (row_number() OVER (PARTITION BY model ORDER BY id) - 1) AS row_idx FROM scored),
bm AS (SELECT model, row_idx // 16 AS batch_id, CAST(count(*) AS INTEGER) AS rows,
              avg(abs(prediction - label)) AS val_loss, {pearson} AS val_pearson
       FROM b GROUP BY model, row_idx // 16)
"""

BATCH_METRIC_LOG = _q(_BATCHED.format(pearson=_pearson("prediction", "label")) +
                      "SELECT model, CAST(batch_id AS BIGINT) AS batch_id, rows, val_loss, val_pearson FROM bm")

EVALUATE = _q(_BATCHED.format(pearson=_pearson("prediction", "label")) + f"""
, whole AS (SELECT model, {_pearson('prediction', 'label')} AS pearson FROM scored GROUP BY model)
SELECT model, count(*) AS batches, sum(rows * val_loss) / sum(rows) AS val_loss,
       sum(rows * val_pearson) FILTER (WHERE val_pearson IS NOT NULL AND NOT isnan(val_pearson))
         / sum(rows) FILTER (WHERE val_pearson IS NOT NULL AND NOT isnan(val_pearson)) AS val_pearson,
       count(*) FILTER (WHERE val_pearson IS NULL OR isnan(val_pearson)) AS undefined_batches,
       any_value(w.pearson) AS pearson
FROM bm JOIN whole w USING (model) GROUP BY model""")

HOLDOUT_SCORES = _q(f"""
, b AS (SELECT *, CASE WHEN (row_number() OVER (PARTITION BY model ORDER BY id) - 1) % 2 = 0
                       THEN 'public' ELSE 'private' END AS half FROM scored)
SELECT model, half, count(*) AS rows, {_pearson('prediction', 'label')} AS pearson,
       avg(abs(prediction - label)) AS l1
FROM b GROUP BY model, half""")

ASSIGN_BATCHES = _q("""
, o AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_idx, count(*) OVER () AS n FROM evaluable)
SELECT id, CAST(row_idx AS BIGINT) AS row_idx, CAST(row_idx // 16 AS BIGINT) AS batch_id,
       CAST(least(16, n - (row_idx // 16) * 16) AS INTEGER) AS batch_rows FROM o""")

ENSEMBLE_WEIGHT_GRID = _q(f"""
, w AS (SELECT id, label,
               max(prediction) FILTER (WHERE model = 'enc-small') AS s,
               max(prediction) FILTER (WHERE model = 'enc-base') AS b,
               max(prediction) FILTER (WHERE model = 'enc-large') AS l
        FROM scored GROUP BY id, label),
full_rows AS (SELECT * FROM w WHERE s IS NOT NULL AND b IS NOT NULL AND l IS NOT NULL),
g AS (SELECT a.range AS w_small, b.range AS w_base, c.range AS w_large
      FROM range(5) a, range(5) b, range(5) c WHERE a.range + b.range + c.range > 0),
p AS (SELECT w_small, w_base, w_large, label,
             (w_small * s + w_base * b + w_large * l) / (w_small + w_base + w_large) AS prediction
      FROM g, full_rows),
m AS (SELECT w_small, w_base, w_large, count(*) AS rows, avg(abs(prediction - label)) AS l1,
             {_pearson('prediction', 'label')} AS pearson FROM p GROUP BY ALL)
SELECT CAST(w_small AS INTEGER) AS w_small, CAST(w_base AS INTEGER) AS w_base, CAST(w_large AS INTEGER) AS w_large,
       rows, l1, pearson, CAST(rank() OVER (ORDER BY round(l1, 9)) AS INTEGER) AS rank FROM m""")

TOKENIZE = _q(f"""
, w AS (SELECT id, {_words('sentence_1')} AS w1, {_words('sentence_2')} AS w2 FROM test_pairs),
sp AS (SELECT max(token_id) FILTER (WHERE token = '[UNK]') AS unk, max(token_id) FILTER (WHERE token = '[SEP]') AS sep
       FROM vocab),
occ AS (SELECT id, 1 AS sno, unnest(w1) AS word, generate_subscripts(w1, 1) AS pos FROM w
        UNION ALL SELECT id, 2, unnest(w2), generate_subscripts(w2, 1) FROM w),
ids AS (SELECT o.id, o.sno, o.pos, coalesce(v.token_id, (SELECT unk FROM sp)) AS tid
        FROM occ o LEFT JOIN vocab v ON v.token = o.word),
per AS (SELECT w.id,
               coalesce(list(i.tid ORDER BY i.pos) FILTER (WHERE i.sno = 1), []) AS a,
               coalesce(list(i.tid ORDER BY i.pos) FILTER (WHERE i.sno = 2), []) AS b
        FROM w LEFT JOIN ids i USING (id) GROUP BY w.id)
SELECT id, CAST(list_concat(a, [sp.sep], b) AS INTEGER[]) AS ids,
       CAST(len(list_filter(list_concat(a, b), lambda x: x = sp.unk)) AS INTEGER) AS n_unknown
FROM per, sp""")

VOCAB_COVERAGE = _q(f"""
, r AS (SELECT * FROM labelled_raw UNION ALL SELECT * FROM test_raw),
occ AS (SELECT split, source, unnest({_words('sentence_1')}) AS word FROM r
        UNION ALL SELECT split, source, unnest({_words('sentence_2')}) FROM r),
m AS (SELECT o.split, o.source, o.word, o.word IN (SELECT token FROM vocab) AS known FROM occ o),
agg AS (SELECT split, source, count(*) AS words, count(*) FILTER (WHERE NOT known) AS unknown,
               count(DISTINCT word) FILTER (WHERE NOT known) AS distinct_unknown FROM m GROUP BY ALL),
grp AS (SELECT DISTINCT split, source FROM r)
SELECT g.split, g.source, coalesce(words, 0) AS words, coalesce(unknown, 0) AS unknown,
       unknown / nullif(words, 0) AS unknown_share, coalesce(distinct_unknown, 0) AS distinct_unknown
FROM grp g LEFT JOIN agg USING (split, source)""")

SYNONYM_COVERAGE = _q(f"""
, ex AS (SELECT row_number() OVER () AS rk, * FROM examples WHERE split = 'train'),
occ AS (SELECT rk, unnest({_words('sentence_1')}) AS word FROM ex UNION ALL SELECT rk, unnest({_words('sentence_2')}) FROM ex),
m AS (SELECT rk, word, word IN (SELECT word FROM synonyms) AS cov FROM occ)
SELECT count(*) AS words, count(*) FILTER (WHERE cov) AS covered, count(*) FILTER (WHERE cov) / count(*) AS covered_share,
       count(DISTINCT word) AS distinct_words, count(DISTINCT word) FILTER (WHERE cov) AS distinct_covered,
       (SELECT count(*) FROM ex WHERE rk NOT IN (SELECT rk FROM m WHERE cov)) AS examples_without
FROM m""")

_CLEAN = """
, clean AS (SELECT DISTINCT split, id, sentence_1, sentence_2, label FROM (
    SELECT split, id, sentence_1, sentence_2, label FROM labelled_distinct WHERE {valid}
    UNION ALL SELECT split, id, sentence_1, sentence_2, label FROM test_raw
              WHERE sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL))
"""

INGEST_PAIR_FILES = _q(_CLEAN.format(valid=VALID) + "SELECT split, id, sentence_1, sentence_2, label FROM clean")

TRUNCATION_REPORT = _q(_CLEAN.format(valid=VALID) + f"""
, n AS (SELECT split, id, len({_words('sentence_1')}) AS n1,
               len({_words('sentence_1')}) + len({_words('sentence_2')}) + 1 AS n FROM clean)
SELECT split, id, CAST(n AS INTEGER) AS n_ids, CAST(n - 158 AS INTEGER) AS lost_ids,
       CAST(greatest(n1 - 158, 0) AS INTEGER) AS lost_from_sentence_1
FROM n WHERE n > 158""")

LENGTH_STATS_BY_SOURCE = _q(f"""
, r AS (SELECT DISTINCT * FROM (SELECT * FROM labelled_raw UNION ALL SELECT * FROM test_raw)),
s AS (SELECT split, source, sentence_1 AS t FROM r WHERE sentence_1 IS NOT NULL
      UNION ALL SELECT split, source, sentence_2 FROM r WHERE sentence_2 IS NOT NULL),
l AS (SELECT split, source, len({_words('t')}) AS w, length(t) AS c FROM s),
k AS (SELECT *, row_number() OVER (PARTITION BY split, source ORDER BY w) AS pos,
             count(*) OVER (PARTITION BY split, source) AS n FROM l)
SELECT split, source, count(*) AS sentences, avg(w) AS mean_words, CAST(max(w) AS INTEGER) AS max_words,
       CAST(max(w) FILTER (WHERE pos = ceil(n / 2.0)) AS INTEGER) AS p50_words,
       count(*) FILTER (WHERE w > 100) AS over_100, CAST(max(c) AS INTEGER) AS max_chars
FROM k GROUP BY split, source""")

MODEL_COVERAGE_GAPS = _q("""
, ids AS (SELECT DISTINCT 'dev' AS split, id FROM dev_pairs UNION SELECT 'test', id FROM test_pairs),
seen AS (SELECT DISTINCT model, id FROM model_scores)
SELECT m.model, i.split, i.id,
       CASE WHEN (m.model, i.id) IN (SELECT (model, id) FROM seen) THEN 'invalid_only' ELSE 'absent' END AS reason
FROM models m, ids i
WHERE (m.model, i.id) NOT IN (SELECT (model, id) FROM current_scores)
UNION ALL
SELECT model, CAST(NULL AS VARCHAR), id, 'unknown_id' FROM seen WHERE id NOT IN (SELECT id FROM ids)""")

SUBMISSION_CHECK = _q(f"""
, s AS (SELECT id, {_round_float('prediction')} AS target FROM test_current WHERE model = 'enc-large'),
f AS (SELECT t.line_no, t.id, s.target, t.id IN (SELECT id FROM test_pairs) AS known,
             t.line_no > min(t.line_no) OVER (PARTITION BY t.id) AS dup
      FROM submission_template t LEFT JOIN s USING (id))
SELECT line_no, id, 'missing_target' AS problem FROM f WHERE target IS NULL OR isnan(target)
UNION ALL SELECT line_no, id, 'out_of_range' FROM f WHERE target < 0 OR target > 5
UNION ALL SELECT line_no, id, 'not_one_decimal' FROM f WHERE abs(target * 10 - round(target * 10)) > 1e-6
UNION ALL SELECT line_no, id, 'unknown_id' FROM f WHERE NOT known
UNION ALL SELECT line_no, id, 'duplicate_id' FROM f WHERE dup
UNION ALL SELECT CAST(NULL AS BIGINT), id, 'missing_id' FROM test_pairs WHERE id NOT IN (SELECT id FROM submission_template)""")

LABEL_FEATURE_CORRELATION = _q(f"""
, w AS (SELECT split, label, {_words('sentence_1')} AS w1, {_words('sentence_2')} AS w2 FROM examples),
s AS (SELECT split, label, w1, w2, list_distinct(w1) AS a, list_distinct(w2) AS b,
             list_distinct(list_transform(range(1, len(w1)), lambda i: w1[i] || ' ' || w1[i + 1])) AS p,
             list_distinct(list_transform(range(1, len(w2)), lambda i: w2[i] || ' ' || w2[i + 1])) AS q FROM w),
f AS (SELECT split, label,
             len(list_intersect(a, b)) / nullif(len(list_distinct(list_concat(a, b))), 0) AS word_jaccard,
             len(list_intersect(p, q)) / nullif(len(list_distinct(list_concat(p, q))), 0) AS bigram_jaccard,
             len(list_intersect(a, b)) / nullif(least(len(a), len(b)), 0) AS containment,
             least(len(w1), len(w2)) / nullif(greatest(len(w1), len(w2)), 0) AS length_ratio FROM s),
u AS (UNPIVOT f ON word_jaccard, bigram_jaccard, containment, length_ratio INTO NAME feature VALUE value)
SELECT split, feature, count(*) AS rows, {_pearson('value', 'label')} AS pearson, avg(value) AS mean_feature
FROM u WHERE value IS NOT NULL GROUP BY split, feature""")


SOURCE_MIX_BY_SPLIT = _q("""
, r AS (SELECT * FROM labelled_raw UNION ALL SELECT * FROM test_raw)
SELECT split, source, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM r GROUP BY split, source""")


PAD_TRUNCATE = f"""WITH
tok AS ({TOKENIZE}),
sp AS (SELECT max(token_id) FILTER (WHERE token = '[CLS]') AS cls, max(token_id) FILTER (WHERE token = '[SEP]') AS sep,
              max(token_id) FILTER (WHERE token = '[PAD]') AS pad FROM vocab),
k AS (SELECT id, ids, least(len(ids), 158) AS kept FROM tok)
SELECT id,
       CAST(list_concat([sp.cls], ids[1:158], [sp.sep], list_transform(range(158 - kept), lambda x: sp.pad))
            AS INTEGER[]) AS input_ids,
       CAST(list_concat(list_transform(range(kept + 2), lambda x: 1), list_transform(range(158 - kept), lambda x: 0))
            AS INTEGER[]) AS attention_mask,
       len(ids) > 158 AS truncated
FROM k, sp"""

MEAN_POOL = f"""WITH
tv AS (SELECT v.token AS word, CAST(t.vector AS DOUBLE[]) AS vec FROM vocab v JOIN token_vectors t USING (token_id)
       WHERE v.token NOT IN ('[CLS]', '[PAD]', '[SEP]', '[UNK]', '[MASK]')),
tp AS (SELECT row_number() OVER () AS rid, id, sentence_1, sentence_2 FROM test_pairs),
occ AS (SELECT rid, 1 AS sno, unnest({_words('sentence_1')}) AS word FROM tp
        UNION ALL SELECT rid, 2, unnest({_words('sentence_2')}) FROM tp),
used AS (SELECT o.rid, o.sno, tv.vec FROM occ o JOIN tv USING (word)),
el AS (SELECT rid, sno, generate_subscripts(vec, 1) AS i, unnest(vec) AS x FROM used),
s AS (SELECT rid, sno, i, sum(x) AS x FROM el GROUP BY ALL),
n AS (SELECT rid, count(*) FILTER (WHERE sno = 1) AS n1, count(*) FILTER (WHERE sno = 2) AS n2 FROM used GROUP BY rid),
d AS (SELECT a.rid, sum(a.x * b.x) AS dot FROM s a JOIN s b ON a.rid = b.rid AND a.i = b.i AND a.sno = 1 AND b.sno = 2
      GROUP BY a.rid),
l AS (SELECT rid, sqrt(sum(x * x) FILTER (WHERE sno = 1)) AS l1, sqrt(sum(x * x) FILTER (WHERE sno = 2)) AS l2
      FROM s GROUP BY rid)
SELECT t.id, CAST(coalesce(n.n1, 0) AS INTEGER) AS n1, CAST(coalesce(n.n2, 0) AS INTEGER) AS n2,
       CASE WHEN l.l1 > 0 AND l.l2 > 0 THEN d.dot / (l.l1 * l.l2) END AS cosine
FROM tp t LEFT JOIN n USING (rid) LEFT JOIN d USING (rid) LEFT JOIN l USING (rid)"""


def _normalized(s: str) -> str:
    """NFC, tabs/CR/LF to spaces, space runs collapsed, spaces trimmed from both ends."""
    spaced = f"regexp_replace(nfc_normalize({s}), '[\\t\\r\\n]', ' ', 'g')"
    return f"trim(regexp_replace({spaced}, ' {{2,}}', ' ', 'g'), ' ')"


NORMALIZE_TEXT = _q(f"""
, n AS (SELECT id, sentence_1 AS o1, sentence_2 AS o2, {_normalized('sentence_1')} AS n1,
               {_normalized('sentence_2')} AS n2 FROM train_pairs)
SELECT id, n1 AS sentence_1, n2 AS sentence_2, (o1 IS DISTINCT FROM n1) OR (o2 IS DISTINCT FROM n2) AS changed
FROM n""")

CONFLICTING_LABELS = _q(f"""
, k AS (SELECT id, label, least({_normalized('sentence_1')}, {_normalized('sentence_2')}) AS a,
               greatest({_normalized('sentence_1')}, {_normalized('sentence_2')}) AS b FROM examples),
g AS (SELECT a, b, count(*) AS rows, min(label) AS min_label, max(label) AS max_label,
             list_sort(list_distinct(list(id))) AS ids FROM k GROUP BY a, b)
SELECT a AS sentence_a, b AS sentence_b, rows, min_label, max_label, max_label - min_label AS spread, ids
FROM g WHERE min_label <> max_label""")

TRAIN_DEV_LEAKAGE = _q(f"""
, probe_raw AS (SELECT split, id, sentence_1, sentence_2 FROM examples WHERE split = 'dev'
                UNION ALL SELECT 'test', id, sentence_1, sentence_2 FROM test_pairs),
probe AS (SELECT row_number() OVER () AS rid, split, id, {_normalized('sentence_1')} AS n1,
                 {_normalized('sentence_2')} AS n2 FROM probe_raw),
tr AS (SELECT id, label, {_normalized('sentence_1')} AS n1, {_normalized('sentence_2')} AS n2
       FROM examples WHERE split = 'train')
SELECT p.split, p.id, list_sort(list_distinct(list(t.id))) AS train_ids, min(t.label) AS train_label_min,
       max(t.label) AS train_label_max, bool_or(t.n1 = p.n1) AS same_order
FROM probe p JOIN tr t
  ON p.n1 IS NOT NULL AND p.n2 IS NOT NULL
 AND least(p.n1, p.n2) = least(t.n1, t.n2) AND greatest(p.n1, p.n2) = greatest(t.n1, t.n2)
GROUP BY p.rid, p.split, p.id""")


def oracle_queries() -> dict[str, str]:
    """Job name → reference SQL."""
    names = [n for n in globals() if n.isupper() and n not in ("WORDS", "VALID", "COMMON")
             and not n.startswith("_") and isinstance(globals()[n], str)]
    return {n.lower(): globals()[n] for n in names}
