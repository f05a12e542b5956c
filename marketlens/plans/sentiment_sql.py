"""Reference SQL (DuckDB dialect) for the corpus, word statistics and word-list rule queries,
used to test the Spark jobs. Tables are registered as views under their own names."""

from __future__ import annotations

from marketlens.plans.report_sql import REVIEWS_SQL, _clean

# Labelled corpus, hold-out test set and training set.
SPLIT_SQL = f"""
{REVIEWS_SQL},
corpus AS (
  SELECT DISTINCT clean_content, rating, sentiment, COALESCE(label, 0) AS label
  FROM reviews WHERE clean_content IS NOT NULL AND clean_content NOT IN ('', ' ')
),
test0 AS (
  SELECT review_id, {_clean('content')} AS clean_content, CAST(rating AS BIGINT) AS rating,
    CAST(true_label AS INTEGER) AS true_label
  FROM holdout_reviews
),
test AS (
  SELECT review_id, clean_content, rating,
    CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral'
         WHEN rating < 3 THEN 'Negative' END AS sentiment,
    CAST(CASE WHEN rating >= 4 THEN 2 WHEN rating = 3 THEN 1 ELSE 0 END AS INTEGER) AS label,
    true_label
  FROM test0 WHERE clean_content IS NOT NULL AND clean_content NOT IN ('', ' ')
),
train AS (
  SELECT * FROM corpus c WHERE NOT EXISTS (
    SELECT 1 FROM test t WHERE t.clean_content = c.clean_content AND t.rating = c.rating)
)"""

# Merged word lists: positive words, plus negative words not also positive.
LEXICON_SQL = """
lex AS (
  SELECT DISTINCT word, 'positive' AS polarity FROM lexicon_lines WHERE list_name = 'positive'
  UNION ALL
  SELECT DISTINCT word, 'negative' FROM lexicon_lines WHERE list_name = 'negative'
    AND word NOT IN (SELECT word FROM lexicon_lines WHERE list_name = 'positive')
)"""

# Test rows scored by the word-list rule.
SCORED_SQL = f"""
{SPLIT_SQL},
{LEXICON_SQL},
test_ids AS (SELECT row_number() OVER () AS rid, * FROM test),
occ AS (
  SELECT rid, unnest(string_split(clean_content, ' ')) AS word,
    generate_subscripts(string_split(clean_content, ' '), 1) AS pos
  FROM test_ids
),
hits AS (
  SELECT o.rid,
    COUNT(*) FILTER (WHERE l.polarity = 'positive') AS pos_hits,
    COUNT(*) FILTER (WHERE l.polarity = 'negative') AS neg_hits,
    string_agg(o.word, ',' ORDER BY o.pos) FILTER (WHERE l.polarity = 'positive') AS pos_words,
    string_agg(o.word, '|' ORDER BY o.pos) FILTER (WHERE l.polarity = 'negative') AS neg_words
  FROM occ o JOIN lex l ON o.word = l.word GROUP BY o.rid
),
scored AS (
  SELECT t.*, CAST(COALESCE(h.pos_hits, 0) AS INTEGER) AS pos_hits,
    CAST(COALESCE(h.neg_hits, 0) AS INTEGER) AS neg_hits,
    CAST(sign(COALESCE(h.pos_hits, 0) - COALESCE(h.neg_hits, 0)) + 1 AS INTEGER) AS prediction,
    COALESCE(h.pos_words, '') AS pos_words, COALESCE(h.neg_words, '') AS neg_words
  FROM test_ids t LEFT JOIN hits h ON t.rid = h.rid
),
cells AS (SELECT t.c AS true_label, p.c AS prediction FROM range(3) t(c), range(3) p(c)),
conf AS (
  SELECT COALESCE(g.true_label, o.true_label) AS true_label,
    COALESCE(g.prediction, o.prediction) AS prediction, COALESCE(o.n, 0) AS count
  FROM (SELECT CAST(true_label AS INTEGER) AS true_label, CAST(prediction AS INTEGER) AS prediction FROM cells) g
  FULL OUTER JOIN (SELECT true_label, prediction, COUNT(*) AS n FROM scored GROUP BY ALL) o
    ON g.true_label = o.true_label AND g.prediction = o.prediction
),
per_class AS (
  SELECT c.c AS cls,
    SUM(CASE WHEN true_label = c.c AND prediction = c.c THEN count ELSE 0 END) AS tp,
    SUM(CASE WHEN prediction = c.c THEN count ELSE 0 END) AS pn,
    SUM(CASE WHEN true_label = c.c THEN count ELSE 0 END) AS tn
  FROM conf, range(3) c(c) GROUP BY c.c
),
report AS (
  SELECT cls, CASE WHEN pn > 0 THEN tp / pn ELSE 0 END AS precision,
    CASE WHEN tn > 0 THEN tp / tn ELSE 0 END AS recall, tn AS support
  FROM per_class
),
report_f1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
    ELSE 0 END AS f1 FROM report
)"""

NON_BLANK_REVIEWS_SQL = f"""WITH {REVIEWS_SQL}
SELECT id, clean_content, rating FROM reviews
WHERE clean_content IS NOT NULL AND clean_content NOT IN ('', ' ')"""

LABELLED_CORPUS_SQL = f"WITH {SPLIT_SQL} SELECT * FROM corpus"
HOLDOUT_SET_SQL = f"WITH {SPLIT_SQL} SELECT * FROM test"
TRAINING_SET_SQL = f"WITH {SPLIT_SQL} SELECT * FROM train"

SENTIMENT_SPLIT_SQL = f"""WITH {SPLIT_SQL}
SELECT 'train' AS split, CAST(NULL AS BIGINT) AS review_id, clean_content, rating, sentiment, label,
  CAST(NULL AS INTEGER) AS true_label FROM train
UNION ALL
SELECT 'test', review_id, clean_content, rating, sentiment, label, true_label FROM test"""

WORD_COUNTS_SQL = f"""WITH {SPLIT_SQL}
SELECT word, COUNT(*) AS count FROM (SELECT unnest(string_split(clean_content, ' ')) AS word FROM train)
GROUP BY word"""

CLASS_WORD_COUNTS_SQL = f"""WITH {SPLIT_SQL}
SELECT label, word, COUNT(*) AS count
FROM (SELECT label, unnest(string_split(clean_content, ' ')) AS word FROM train) GROUP BY label, word"""

RARE_WORDS_SQL = f"""WITH {SPLIT_SQL}
SELECT word FROM (SELECT unnest(string_split(clean_content, ' ')) AS word FROM train)
GROUP BY word HAVING COUNT(*) < 10"""

DROP_RARE_WORDS_SQL = f"""WITH {SPLIT_SQL},
rare AS (SELECT word FROM (SELECT unnest(string_split(clean_content, ' ')) AS word FROM train)
         GROUP BY word HAVING COUNT(*) < 10),
rows AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT 'train' AS split, clean_content, rating, label, CAST(NULL AS INTEGER) AS true_label FROM train
    UNION ALL SELECT 'test', clean_content, rating, label, true_label FROM test)
),
toks AS (
  SELECT rid, CASE WHEN trim(clean_content) = '' THEN []
    ELSE regexp_split_to_array(trim(clean_content), '\\s+') END AS t FROM rows
),
occ AS (SELECT rid, unnest(t) AS word, generate_subscripts(t, 1) AS pos FROM toks),
kept AS (
  SELECT o.rid, string_agg(o.word, ' ' ORDER BY o.pos) AS filtered
  FROM occ o WHERE o.word NOT IN (SELECT word FROM rare) GROUP BY o.rid
)
SELECT r.split, r.clean_content, COALESCE(k.filtered, '') AS filtered_content, r.rating, r.label,
  r.true_label
FROM rows r LEFT JOIN kept k ON r.rid = k.rid"""

CLASS_WEIGHTS_SQL = f"""WITH {SPLIT_SQL},
c AS (SELECT label, COUNT(*) AS n_rows FROM train GROUP BY label)
SELECT label, n_rows,
  CAST(CASE WHEN label = 2 THEN 1 ELSE greatest(1, COALESCE(
    (SELECT n_rows FROM c WHERE label = 2) // n_rows, 0)) END AS BIGINT) AS weight
FROM c"""

WEIGHTED_TRAINING_ROWS_SQL = f"""WITH {SPLIT_SQL}
SELECT clean_content, rating, label,
  CAST(CASE label WHEN 0 THEN 5 WHEN 1 THEN 5 WHEN 2 THEN 1 END AS DOUBLE) AS weight FROM train"""

OVERSAMPLED_TRAINING_SET_SQL = f"""WITH {SPLIT_SQL},
c AS (SELECT label, COUNT(*) AS n_rows FROM train GROUP BY label),
w AS (SELECT label, CASE WHEN label = 2 THEN 1 ELSE greatest(1, COALESCE(
        (SELECT n_rows FROM c WHERE label = 2) // n_rows, 0)) + 1 END AS copies FROM c)
SELECT t.clean_content, t.rating, t.label FROM train t JOIN w ON t.label = w.label,
  range(w.copies) r(i)"""

MERGED_LEXICON_SQL = f"WITH {LEXICON_SQL} SELECT word, polarity FROM lex"

LEXICON_PREDICTIONS_SQL = f"""WITH {SCORED_SQL}
SELECT review_id, clean_content, true_label, pos_hits, neg_hits, prediction FROM scored"""

LEXICON_EVIDENCE_SQL = f"""WITH {SCORED_SQL}
SELECT review_id, clean_content, pos_words, neg_words FROM scored"""

LEXICON_ERRORS_SQL = f"""WITH {SCORED_SQL}
SELECT review_id, true_label, prediction, clean_content, pos_words, neg_words FROM scored
WHERE prediction IS DISTINCT FROM true_label"""

CONFUSION_MATRIX_SQL = f"WITH {SCORED_SQL} SELECT true_label, prediction, count FROM conf"

LEXICON_ACCURACY_SQL = f"""WITH {SCORED_SQL}
SELECT CAST(COUNT(*) FILTER (WHERE prediction = true_label) AS DOUBLE) / NULLIF(COUNT(*), 0)
  AS accuracy FROM scored"""

CLASS_REPORT_SQL = f"""WITH {SCORED_SQL},
total AS (SELECT SUM(count) AS n FROM conf)
SELECT CAST(cls AS VARCHAR) AS class_name, precision, recall, f1, support FROM report_f1
UNION ALL
SELECT 'macro', AVG(precision), AVG(recall), AVG(f1), (SELECT n FROM total) FROM report_f1
UNION ALL
SELECT 'weighted', SUM(precision * support) / (SELECT n FROM total),
  SUM(recall * support) / (SELECT n FROM total), SUM(f1 * support) / (SELECT n FROM total),
  (SELECT n FROM total) FROM report_f1"""

LEXICON_SENTIMENT_JOB_SQL = f"""WITH {SCORED_SQL},
total AS (SELECT SUM(count) AS n FROM conf)
SELECT 'rule_based' AS model, (SELECT n FROM total) AS support,
  (SELECT CAST(COUNT(*) FILTER (WHERE prediction = true_label) AS DOUBLE) / COUNT(*) FROM scored) AS accuracy,
  SUM(precision * support) / (SELECT n FROM total) AS precision,
  SUM(recall * support) / (SELECT n FROM total) AS recall,
  SUM(f1 * support) / (SELECT n FROM total) AS f1
FROM report_f1"""

LABEL_SLICE_SQL = f"""WITH {SPLIT_SQL}
SELECT clean_content, rating, sentiment, label FROM train WHERE label = 2"""

# Bigram counts of clean review text per sentiment.
BIGRAMS_SQL = f"""
{REVIEWS_SQL},
bigrams AS (
  SELECT sentiment, word, COUNT(*) AS count FROM (
    SELECT sentiment, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS word
    FROM (SELECT sentiment, string_split(clean_content, ' ') AS t FROM reviews
          WHERE clean_content IS NOT NULL))
  GROUP BY sentiment, word
)"""

BIGRAM_COUNTS_SQL = f"WITH {BIGRAMS_SQL} SELECT sentiment, word, count FROM bigrams"

TOP_BIGRAMS_PER_SENTIMENT_SQL = f"""WITH {BIGRAMS_SQL},
r AS (SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY count DESC, word ASC)
        AS INTEGER) AS rank, word, count FROM bigrams)
SELECT sentiment, rank, word, count FROM r WHERE rank <= 100"""

RAW_NGRAM_COUNTS_SQL = f"""WITH {REVIEWS_SQL},
t AS (SELECT label, string_split(content, ' ') AS t FROM reviews WHERE content IS NOT NULL),
g AS (
  SELECT label, 1 AS n, unnest(t) AS word FROM t
  UNION ALL
  SELECT label, 2, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM t
  UNION ALL
  SELECT label, 3, unnest(list_transform(range(1, len(t) - 1),
    lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2])) FROM t
)
SELECT label, CAST(n AS INTEGER) AS n, word, COUNT(*) AS count FROM g GROUP BY label, n, word"""

# Rows of the train and test sets with rare training words removed, with their tokens.
_FILTERED_SQL = f"""
{SPLIT_SQL},
rare AS (SELECT word FROM (SELECT unnest(string_split(clean_content, ' ')) AS word FROM train)
         GROUP BY word HAVING COUNT(*) < 10),
rows AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT 'train' AS split, CAST(NULL AS BIGINT) AS review_id, clean_content, rating FROM train
    UNION ALL SELECT 'test', review_id, clean_content, rating FROM test)
),
toks AS (
  SELECT rid, CASE WHEN trim(clean_content) = '' THEN []
    ELSE regexp_split_to_array(trim(clean_content), '\\s+') END AS t FROM rows
),
occ AS (SELECT rid, unnest(t) AS word, generate_subscripts(t, 1) AS pos FROM toks),
kept AS (
  SELECT o.rid, string_agg(o.word, ' ' ORDER BY o.pos) AS filtered
  FROM occ o WHERE o.word NOT IN (SELECT word FROM rare) GROUP BY o.rid
),
filtered AS (SELECT r.*, COALESCE(k.filtered, '') AS filtered_content FROM rows r LEFT JOIN kept k ON r.rid = k.rid),
terms AS (
  SELECT rid, term, COUNT(*) AS count FROM (
    SELECT rid, unnest(string_split(filtered_content, ' ')) AS term FROM filtered) GROUP BY rid, term
),
vocab AS (SELECT DISTINCT t.term FROM terms t JOIN filtered f ON t.rid = f.rid WHERE f.split = 'train'),
doc_freq AS (SELECT t.term, COUNT(*) AS df FROM terms t JOIN filtered f ON t.rid = f.rid
             WHERE f.split = 'train' GROUP BY t.term),
n_train AS (SELECT COUNT(*) AS n FROM filtered WHERE split = 'train')"""

# Exact while the training vocabulary has at most 262,144 distinct terms.
TERM_COUNTS_SQL = f"""WITH {_FILTERED_SQL}
SELECT f.split, f.review_id, f.clean_content, f.rating, t.term, t.count
FROM terms t JOIN vocab v ON t.term = v.term JOIN filtered f ON t.rid = f.rid"""

TFIDF_FEATURES_SQL = f"""WITH {_FILTERED_SQL}
SELECT f.split, f.review_id, f.clean_content, f.rating, t.term,
  t.count * ln(((SELECT n FROM n_train) + 1.0) / (COALESCE(d.df, 0) + 1.0)) AS weight
FROM terms t JOIN vocab v ON t.term = v.term JOIN filtered f ON t.rid = f.rid
LEFT JOIN doc_freq d ON t.term = d.term"""
