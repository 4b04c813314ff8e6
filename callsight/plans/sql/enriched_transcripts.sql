-- Enrichment of call transcripts, stated relationally for DuckDB.
-- Common table expressions shared by the reference queries; each query appends
-- its own final SELECT. The last expression, enriched, holds one row per usable
-- transcript with original_language, translated_transcript, sentiment,
-- primary_topic and secondary_topic.
base AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, *
  FROM call_transcripts
  WHERE length(transcript) > 5
),
stop_list AS (
  SELECT DISTINCT lang, lower(trim(word)) AS word
  FROM stop_words
  WHERE lower(trim(word)) <> ''
),
src_tokens AS (
  SELECT rid, unnest(regexp_extract_all(lower(transcript), '\p{L}+')) AS tok
  FROM base
),
lang_hits AS (
  SELECT t.rid, s.lang, count(*) AS n
  FROM src_tokens t JOIN stop_list s ON s.word = t.tok
  GROUP BY t.rid, s.lang
),
lang_best AS (
  SELECT rid, lang
  FROM (SELECT rid, lang, row_number() OVER (PARTITION BY rid ORDER BY n DESC, lang) AS r FROM lang_hits)
  WHERE r = 1
),
detected AS MATERIALIZED (
  SELECT b.*, coalesce(l.lang, 'unknown') AS original_language
  FROM base b LEFT JOIN lang_best l ON l.rid = b.rid
),
gloss_lang AS (
  SELECT src_lang AS lang, lower(trim(src_word)) AS word, min(lower(trim(en_word))) AS en
  FROM glossary
  WHERE regexp_full_match(lower(trim(src_word)), '\p{L}+')
  GROUP BY 1, 2
),
gloss AS (
  SELECT lang, word, en FROM gloss_lang
  UNION ALL
  SELECT 'unknown', word, arg_min(en, lang) FROM gloss_lang GROUP BY word
),
runs AS (
  SELECT rid, original_language, unnest(rs) AS run, generate_subscripts(rs, 1) AS pos
  FROM (SELECT rid, original_language, regexp_extract_all(transcript, '\p{L}+|\P{L}+') AS rs
        FROM detected WHERE original_language <> 'en')
),
glossed AS (
  SELECT r.rid, string_agg(coalesce(g.en, r.run), '' ORDER BY r.pos) AS txt
  FROM runs r LEFT JOIN gloss g ON g.lang = r.original_language AND g.word = lower(r.run)
  GROUP BY r.rid
),
translated AS MATERIALIZED (
  SELECT d.*, CASE WHEN d.original_language = 'en' THEN d.transcript ELSE coalesce(g.txt, '') END
                AS translated_transcript
  FROM detected d LEFT JOIN glossed g ON g.rid = d.rid
),
en_tokens AS MATERIALIZED (
  SELECT rid, unnest(tk) AS tok, generate_subscripts(tk, 1) AS pos
  FROM (SELECT rid, regexp_extract_all(lower(translated_transcript), '\p{L}+') AS tk FROM translated)
),
word_kinds AS (
  SELECT lower(trim(word)) AS word, lower(trim(kind)) AS kind FROM sentiment_words
),
polarity AS (
  SELECT word, CASE WHEN min(kind) = 'positive' THEN 1 ELSE -1 END AS sign
  FROM (SELECT DISTINCT word, kind FROM word_kinds WHERE kind IN ('positive', 'negative'))
  GROUP BY word
  HAVING count(*) = 1
),
negator AS (
  SELECT DISTINCT word FROM word_kinds WHERE kind = 'negator'
),
signed AS (
  SELECT t.rid,
         p.sign * CASE WHEN n.word IS NOT NULL THEN -1 ELSE 1 END AS s
  FROM en_tokens t
  JOIN polarity p ON p.word = t.tok
  LEFT JOIN en_tokens prev ON prev.rid = t.rid AND prev.pos = t.pos - 1
  LEFT JOIN negator n ON n.word = prev.tok
),
counts AS (
  SELECT rid, count(*) FILTER (WHERE s > 0) AS pos_n, count(*) FILTER (WHERE s < 0) AS neg_n
  FROM signed GROUP BY rid
),
scored AS (
  SELECT t.*,
         CASE WHEN coalesce(c.pos_n, 0) + coalesce(c.neg_n, 0) = 0 THEN 0.0
              ELSE sign(c.pos_n - c.neg_n)
                   * ((200 * abs(c.pos_n - c.neg_n) + (c.pos_n + c.neg_n)) // (2 * (c.pos_n + c.neg_n)))
                   / 100.0
         END AS sentiment
  FROM translated t LEFT JOIN counts c ON c.rid = t.rid
),
en_stop AS (
  SELECT word FROM stop_list WHERE lang = 'en'
),
topic_labels AS (
  SELECT DISTINCT topic AS label FROM topic_taxonomy WHERE topic IS NOT NULL
),
topic_words AS (
  SELECT DISTINCT label, w AS word
  FROM (SELECT label, unnest(regexp_extract_all(lower(label), '\p{L}+')) AS w FROM topic_labels)
  WHERE w NOT IN (SELECT word FROM en_stop)
),
distinct_tokens AS MATERIALIZED (
  SELECT DISTINCT rid, tok FROM en_tokens
),
topic_scores AS (
  SELECT d.rid, w.label, count(*) AS score
  FROM distinct_tokens d JOIN topic_words w ON w.word = d.tok
  WHERE w.label <> 'N/A'
  GROUP BY d.rid, w.label
),
topic_best AS (
  SELECT rid, label
  FROM (SELECT rid, label, row_number() OVER (PARTITION BY rid ORDER BY score DESC, label) AS r
        FROM topic_scores)
  WHERE r = 1
),
with_topic AS MATERIALIZED (
  SELECT s.*, coalesce(b.label, (SELECT max(label) FROM topic_labels WHERE label = 'N/A')) AS primary_topic
  FROM scored s LEFT JOIN topic_best b ON b.rid = s.rid
),
children AS (
  SELECT DISTINCT lower(topic) AS topic_key, subtopic AS label
  FROM topic_taxonomy WHERE topic IS NOT NULL AND subtopic IS NOT NULL
),
child_words AS (
  SELECT DISTINCT label, w AS word
  FROM (SELECT label, unnest(regexp_extract_all(lower(label), '\p{L}+')) AS w
        FROM (SELECT DISTINCT label FROM children))
  WHERE w NOT IN (SELECT word FROM en_stop)
),
child_scores AS (
  SELECT t.rid, c.label, count(*) AS score
  FROM with_topic t
  JOIN children c ON c.topic_key = lower(t.primary_topic)
  JOIN child_words w ON w.label = c.label
  JOIN distinct_tokens d ON d.rid = t.rid AND d.tok = w.word
  WHERE c.label <> 'N/A'
  GROUP BY t.rid, c.label
),
child_best AS (
  SELECT rid, label
  FROM (SELECT rid, label, row_number() OVER (PARTITION BY rid ORDER BY score DESC, label) AS r
        FROM child_scores)
  WHERE r = 1
),
child_na AS (
  SELECT DISTINCT topic_key FROM children WHERE label = 'N/A'
),
enriched AS MATERIALIZED (
  SELECT t.* EXCLUDE (rid),
         t.rid AS _rid,
         CASE WHEN t.primary_topic IS NULL THEN NULL
              ELSE coalesce(b.label, CASE WHEN n.topic_key IS NOT NULL THEN 'N/A' END)
         END AS secondary_topic
  FROM with_topic t
  LEFT JOIN child_best b ON b.rid = t.rid
  LEFT JOIN child_na n ON n.topic_key = lower(t.primary_topic)
)
