"""The corpus queries restated as DuckDB SQL, to check the Spark results on a second engine.

Each constant computes the same table as the function of the same name in
``corpus_queries`` (or ``model_queries``), over views named after the
tables (``passages``, ``components``). They share the fragments below, which
mirror the column expressions of ``quillspark.functions.text``.
"""

from __future__ import annotations

from quillspark.functions.stopwords import content_stop_words

_WS = r"[ \t\n\x0B\f\r]"

# Integer label from the raw author value, null when malformed.
LABEL_EXPR = (rf"CASE WHEN regexp_matches(author, '^{_WS}*[0-9]+{_WS}*$') "
              r"THEN TRY_CAST(regexp_extract(author, '[0-9]+') AS INTEGER) END")

# 'test' for hash buckets 8000..9999.
SPLIT_EXPR = ("CASE WHEN ('0x' || substr(md5('100:' || passage_id), 1, 8))::BIGINT % 10000 >= 8000 "
              "THEN 'test' ELSE 'train' END")

WORD_TOKENS_EXPR = r"coalesce(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'), []::VARCHAR[])"

_TRIMMED = rf"regexp_replace(lower(text), '{_WS}+$', '')"
WHITESPACE_TOKENS_EXPR = (
    "CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN [''] "
    f"WHEN {_TRIMMED} = '' THEN []::VARCHAR[] "
    f"ELSE string_split_regex({_TRIMMED}, '{_WS}') END")

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in content_stop_words()) + "]"
CONTENT_TOKENS_EXPR = f"list_filter({WHITESPACE_TOKENS_EXPR}, lambda t: NOT list_contains({_STOP_LIST}, lower(t)))"


def ngrams_expr(tokens: str, n: int) -> str:
    return (f"CASE WHEN len({tokens}) >= {n} THEN list_transform(range(1, len({tokens}) - {n} + 2), "
            f"lambda i: array_to_string(({tokens})[i:i + {n - 1}], ' ')) ELSE []::VARCHAR[] END")


_PREPARED = f"SELECT passage_id, text, {LABEL_EXPR} AS label FROM passages"
_WORDS = f"SELECT passage_id, label, {WORD_TOKENS_EXPR} AS tokens FROM ({_PREPARED})"
_DISTINCT = "SELECT DISTINCT ON (passage_id) passage_id, author, text FROM passages"

LABELLED_PASSAGES = _PREPARED

UNLABELLED_PASSAGES = f"""
SELECT passage_id, any_value(author) AS author, count(*) AS n_rows
FROM passages WHERE ({LABEL_EXPR}) IS NULL GROUP BY passage_id"""

PASSAGES_IN_LABEL_RANGE = f"""
WITH p AS ({_PREPARED})
SELECT 'below_4' AS panel, passage_id, label FROM p WHERE label < 4
UNION ALL SELECT '11_13', passage_id, label FROM p WHERE label > 10 AND label < 14
UNION ALL SELECT '21_23', passage_id, label FROM p WHERE label > 20 AND label < 24"""

PASSAGE_SAMPLE = """
SELECT passage_id, author, text FROM passages
WHERE ('0x' || substr(md5('sample:100:' || passage_id), 1, 8))::BIGINT % 1000000 < 100"""

PASSAGE_SPLIT = """
SELECT passage_id, (('0x' || substr(md5('100:' || passage_id), 1, 8))::BIGINT % 10000)::INTEGER AS bucket,
       CASE WHEN ('0x' || substr(md5('100:' || passage_id), 1, 8))::BIGINT % 10000 >= 8000
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT passage_id FROM passages)"""

DISTINCT_LABELS = f"SELECT DISTINCT label FROM ({_PREPARED}) WHERE label IS NOT NULL"

LABEL_COUNTS = f"SELECT label, count(*) AS n_rows FROM ({_PREPARED}) WHERE label IS NOT NULL GROUP BY label"

LABEL_BALANCE = f"""
SELECT count(*) AS n_labels, avg(n_rows) AS mean_rows, stddev_pop(n_rows) AS std_rows,
       min(n_rows) AS min_rows, max(n_rows) AS max_rows
FROM ({LABEL_COUNTS})"""

CORPUS_SHAPE = f"""
WITH w AS ({_WORDS})
SELECT (SELECT count(*) FROM w) AS n_rows,
       (SELECT count(label) FROM w) AS n_labelled,
       (SELECT count(DISTINCT label) FROM w) AS n_labels,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(tokens) AS t FROM w)) AS n_terms,
       (SELECT coalesce(sum(len(list_distinct(tokens))), 0)::BIGINT FROM w) AS n_cells"""

TERM_FREQUENCIES = f"""
SELECT term, count(*) AS frequency FROM (SELECT unnest(tokens) AS term FROM ({_WORDS})) GROUP BY term"""

TOP_TERMS = f"""
SELECT (row_number() OVER (ORDER BY frequency DESC, term))::INTEGER AS rank, term, frequency
FROM ({TERM_FREQUENCIES}) ORDER BY frequency DESC, term LIMIT 100"""

LABEL_TERM_FREQUENCIES = f"""
SELECT label, term, count(*) AS frequency
FROM (SELECT label, unnest(tokens) AS term FROM ({_WORDS}) WHERE label IS NOT NULL)
GROUP BY label, term"""

PASSAGE_LENGTH_STATS = f"""
SELECT label, count(*) AS n_rows, avg(n) AS mean_tokens, stddev_pop(n) AS std_tokens,
       min(n)::BIGINT AS min_tokens, max(n)::BIGINT AS max_tokens
FROM (SELECT label, len(tokens) AS n FROM ({_WORDS}) WHERE label IS NOT NULL) GROUP BY label"""

_CONTENT_ALL = f"SELECT passage_id, {LABEL_EXPR} AS label, {SPLIT_EXPR} AS split, {CONTENT_TOKENS_EXPR} AS t FROM passages"

NGRAM_FREQUENCIES = f"""
WITH c AS ({_CONTENT_ALL})
SELECT n, term, count(*) AS frequency FROM (
  SELECT 2 AS n, unnest({ngrams_expr('t', 2)}) AS term FROM c
  UNION ALL SELECT 3 AS n, unnest({ngrams_expr('t', 3)}) AS term FROM c)
GROUP BY n, term"""

_SPLIT_ROWS = f"SELECT passage_id, text, {LABEL_EXPR} AS label, {SPLIT_EXPR} AS split FROM passages"

SPLIT_LABEL_COUNTS = f"""
SELECT split, label, count(*) AS n_rows, count(DISTINCT passage_id) AS n_passages
FROM ({_SPLIT_ROWS}) WHERE label IS NOT NULL GROUP BY split, label"""

MAJORITY_BASELINE_ACCURACY = f"""
WITH r AS (SELECT * FROM ({_SPLIT_ROWS}) WHERE label IS NOT NULL),
m AS (SELECT label AS majority_label FROM r WHERE split = 'train' GROUP BY label
      ORDER BY count(*) DESC, label LIMIT 1),
s AS (SELECT 'train' AS split UNION ALL SELECT 'test')
SELECT s.split, (SELECT majority_label FROM m) AS majority_label,
       count(r.label) AS n_rows,
       coalesce(sum(CASE WHEN r.label = (SELECT majority_label FROM m) THEN 1 ELSE 0 END), 0)::BIGINT AS n_correct,
       CASE WHEN count(r.label) > 0 THEN coalesce(sum(CASE WHEN r.label = (SELECT majority_label FROM m) THEN 1 ELSE 0 END), 0) / count(r.label) END AS accuracy
FROM s LEFT JOIN r ON r.split = s.split GROUP BY s.split"""

SPLIT_TEXT_OVERLAP = rf"""
WITH r AS (SELECT * FROM ({_SPLIT_ROWS})
           WHERE label IS NOT NULL AND text IS NOT NULL AND NOT regexp_matches(text, '^[\s\p{{Z}}]*$')),
tr AS (SELECT text, count(*) AS n_train_rows FROM r WHERE split = 'train' GROUP BY text),
te AS (SELECT DISTINCT passage_id, text FROM r WHERE split = 'test')
SELECT te.passage_id, tr.n_train_rows FROM te JOIN tr ON te.text = tr.text"""

_DISTINCT_TOKENS = f"SELECT passage_id, text FROM ({_DISTINCT})"

WHITESPACE_TOKENS = f"SELECT passage_id, {WHITESPACE_TOKENS_EXPR} AS tokens FROM ({_DISTINCT_TOKENS})"
CONTENT_TOKENS = f"SELECT passage_id, {CONTENT_TOKENS_EXPR} AS tokens FROM ({_DISTINCT_TOKENS})"
WORD_TOKENS = f"SELECT passage_id, {WORD_TOKENS_EXPR} AS tokens FROM ({_DISTINCT_TOKENS})"

PASSAGE_NGRAMS = f"""
WITH c AS (SELECT passage_id, {CONTENT_TOKENS_EXPR} AS t FROM ({_DISTINCT_TOKENS}))
SELECT 2 AS n, passage_id, {ngrams_expr('t', 2)} AS ngrams FROM c
UNION ALL SELECT 3 AS n, passage_id, {ngrams_expr('t', 3)} AS ngrams FROM c"""

_TRAIN_CONTENT = f"SELECT * FROM ({_CONTENT_ALL}) WHERE label IS NOT NULL AND split = 'train'"


def _vocab(tokens_sql: str, cap: int = 262144) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY frequency DESC, term) - 1)::INTEGER AS term_idx, term, frequency
FROM (SELECT term, count(*) AS frequency FROM (SELECT unnest({tokens_sql}) AS term FROM ({_TRAIN_CONTENT})) GROUP BY term)
QUALIFY term_idx < {cap}"""


TRAINING_VOCABULARY = _vocab("t")

_LABELLED_DISTINCT_CONTENT = f"""
SELECT passage_id, {CONTENT_TOKENS_EXPR} AS t FROM ({_DISTINCT})
WHERE ({LABEL_EXPR}) IS NOT NULL"""

TERM_COUNT_VECTORS = f"""
WITH v AS ({TRAINING_VOCABULARY}),
o AS (SELECT passage_id, unnest(t) AS term FROM ({_LABELLED_DISTINCT_CONTENT}))
SELECT o.passage_id, v.term_idx, v.term, count(*) AS count FROM o JOIN v ON o.term = v.term
GROUP BY o.passage_id, v.term_idx, v.term"""

UNIT_LENGTH_VECTORS = f"""
SELECT passage_id, term_idx, count / sqrt(sum(count * count) OVER (PARTITION BY passage_id)) AS weight
FROM ({TERM_COUNT_VECTORS})"""

NGRAM_VOCABULARY = (f"SELECT 2 AS n, * FROM ({_vocab(ngrams_expr('t', 2))}) "
                    f"UNION ALL SELECT 3 AS n, * FROM ({_vocab(ngrams_expr('t', 3))})")

NGRAM_COUNT_VECTORS = f"""
WITH v AS ({NGRAM_VOCABULARY}),
c AS ({_LABELLED_DISTINCT_CONTENT}),
o AS (SELECT 2 AS n, passage_id, unnest({ngrams_expr('t', 2)}) AS term FROM c
      UNION ALL SELECT 3 AS n, passage_id, unnest({ngrams_expr('t', 3)}) AS term FROM c)
SELECT o.n, o.passage_id, v.term_idx, count(*) AS count FROM o JOIN v ON o.n = v.n AND o.term = v.term
GROUP BY o.n, o.passage_id, v.term_idx"""

TEST_VOCABULARY_COVERAGE = f"""
WITH v AS ({TRAINING_VOCABULARY}),
te AS (SELECT label, t FROM ({_CONTENT_ALL}) WHERE label IS NOT NULL AND split = 'test'),
o AS (SELECT label, unnest(t) AS term FROM te)
SELECT l.label, coalesce(x.n_tokens, 0) AS n_tokens, coalesce(x.n_known, 0)::BIGINT AS n_known,
       CASE WHEN coalesce(x.n_tokens, 0) > 0 THEN x.n_known / x.n_tokens END AS share
FROM (SELECT DISTINCT label FROM te) l LEFT JOIN (
  SELECT o.label, count(*) AS n_tokens, count(v.term) AS n_known FROM o LEFT JOIN v ON o.term = v.term
  GROUP BY o.label) x ON l.label = x.label"""

CLASS_TERM_WEIGHTS = f"""
WITH ltf AS ({LABEL_TERM_FREQUENCIES}),
labels AS (SELECT d.label, coalesce(sum(ltf.frequency), 0) AS n
           FROM ({DISTINCT_LABELS}) d LEFT JOIN ltf ON ltf.label = d.label GROUP BY d.label),
terms AS (SELECT DISTINCT term FROM ltf),
nv AS (SELECT count(*) AS v FROM terms)
SELECT labels.label, terms.term,
       ln((coalesce(ltf.frequency, 0) + 1) / (labels.n + nv.v)) AS coefficient
FROM labels CROSS JOIN terms CROSS JOIN nv
LEFT JOIN ltf ON ltf.label = labels.label AND ltf.term = terms.term"""


def _sides(source: str, value: str, cols: str) -> str:
    return f"""
SELECT label, side, rank::INTEGER AS rank, {cols} FROM (
  SELECT 'top' AS side, row_number() OVER (PARTITION BY label ORDER BY {value} DESC, term) AS rank, * FROM ({source})
  UNION ALL
  SELECT 'bottom' AS side, row_number() OVER (PARTITION BY label ORDER BY {value} ASC, term) AS rank, * FROM ({source}))
WHERE rank <= 10"""


EXTREME_TERMS = _sides(CLASS_TERM_WEIGHTS, "coefficient", "term, coefficient")

_WITH_MEAN = f"""
SELECT label, term, coefficient, avg(coefficient) OVER (PARTITION BY term) AS mean_coefficient,
       coefficient - avg(coefficient) OVER (PARTITION BY term) AS difference,
       round(coefficient - avg(coefficient) OVER (PARTITION BY term), 9) AS k
FROM ({CLASS_TERM_WEIGHTS})"""

CONTRAST_TERMS = _sides(_WITH_MEAN, "k", "term, coefficient, mean_coefficient, difference")

FREQUENT_TERM_COEFFICIENTS = f"""
SELECT w.label, w.term, t.rank AS frequency_rank, w.coefficient
FROM ({CLASS_TERM_WEIGHTS}) w JOIN ({TOP_TERMS}) t ON w.term = t.term"""

FREQUENT_TERM_SPREAD = f"""
WITH s AS (SELECT term, frequency_rank, avg(coefficient) AS mean_coefficient,
                  stddev_pop(coefficient) AS std_coefficient
           FROM ({FREQUENT_TERM_COEFFICIENTS}) GROUP BY term, frequency_rank)
SELECT term, frequency_rank, mean_coefficient, std_coefficient,
       CASE WHEN max(std_coefficient) OVER () > min(std_coefficient) OVER ()
            THEN (std_coefficient - min(std_coefficient) OVER ()) / (max(std_coefficient) OVER () - min(std_coefficient) OVER ())
            ELSE 0.0 END AS scaled_std
FROM s"""

MOST_VARIABLE_TERMS = f"""
WITH s AS (SELECT term, stddev_pop(coefficient) AS std_coefficient FROM ({CLASS_TERM_WEIGHTS}) GROUP BY term)
SELECT (row_number() OVER (ORDER BY round(std_coefficient, 9) DESC, term))::INTEGER AS rank, term, std_coefficient,
       CASE WHEN (SELECT max(std_coefficient) FROM s) <> 0
            THEN std_coefficient / (SELECT max(std_coefficient) FROM s) END AS relative_std
FROM s ORDER BY round(std_coefficient, 9) DESC, term LIMIT 100"""

FREQUENT_VS_VARIABLE_TERMS = f"""
WITH f AS (SELECT term FROM ({TOP_TERMS})), v AS (SELECT term FROM ({MOST_VARIABLE_TERMS}))
SELECT term, 'frequent_only' AS side FROM (SELECT term FROM f EXCEPT SELECT term FROM v)
UNION ALL SELECT term, 'variable_only' FROM (SELECT term FROM v EXCEPT SELECT term FROM f)"""

AUTHOR_STYLE_DISTANCES = f"""
WITH c AS ({LABEL_TERM_FREQUENCIES}), n AS (SELECT label, sum(frequency) AS n FROM c GROUP BY label),
     shares AS (SELECT n.label, t.term, coalesce(c.frequency, 0) / n.n AS share
                FROM n CROSS JOIN ({TOP_TERMS}) t LEFT JOIN c ON c.label = n.label AND c.term = t.term),
     spreads AS (SELECT term, avg(share) AS mean, stddev_pop(share) AS std FROM shares
                 GROUP BY term HAVING min(share) < max(share)),
     scores AS (SELECT label, term, (share - mean) / std AS score FROM shares JOIN spreads USING (term)),
     labels AS ({DISTINCT_LABELS})
SELECT a.label AS label_a, b.label AS label_b, avg(abs(x.score - y.score)) AS distance
FROM labels a JOIN labels b ON a.label < b.label
LEFT JOIN scores x ON x.label = a.label LEFT JOIN scores y ON y.label = b.label AND y.term = x.term
GROUP BY a.label, b.label"""

COMPONENT_SET = """
SELECT passage_id, author, pc1, pc2, pc3, pc4, pc5, pc6, pc7, pc8, pc9, pc10
FROM components WHERE ngram = 1"""

COMPONENT_POINTS = """
WITH c AS (SELECT passage_id, ngram, author, pc1, pc2 FROM components WHERE pc1 IS NOT NULL AND pc2 IS NOT NULL)
SELECT 'ngram_' || ngram AS panel, passage_id, author, pc1, pc2 FROM c
UNION ALL SELECT 'below_4', passage_id, author, pc1, pc2 FROM c WHERE ngram = 1 AND author < 4
UNION ALL SELECT '11_13', passage_id, author, pc1, pc2 FROM c WHERE ngram = 1 AND author > 10 AND author < 14
UNION ALL SELECT '21_23', passage_id, author, pc1, pc2 FROM c WHERE ngram = 1 AND author > 20 AND author < 24"""

# The streaming jobs, once drained, hold exactly these tables.
STREAM_PASSAGE_INGEST = """
SELECT DISTINCT ON (passage_id) passage_id, book_id, chunk, author, text, captured_at, loaded_at FROM passages"""

STREAM_LABEL_COUNTS_DAILY = f"""
SELECT label, CAST(timezone('UTC', captured_at) AS DATE) AS day, count(*) AS n_rows
FROM (SELECT {LABEL_EXPR} AS label, captured_at FROM passages) WHERE label IS NOT NULL GROUP BY 1, 2"""

STREAM_TERM_FREQUENCIES = TERM_FREQUENCIES
