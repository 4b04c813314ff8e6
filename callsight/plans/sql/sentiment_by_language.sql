-- uses: enriched_transcripts
SELECT original_language, n_interactions,
       CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 END AS avg_sentiment_score
FROM (SELECT original_language, count(*) AS n_interactions, sum(CAST(round(sentiment * 100) AS BIGINT)) AS s,
             count(sentiment) AS n
      FROM enriched GROUP BY original_language)
