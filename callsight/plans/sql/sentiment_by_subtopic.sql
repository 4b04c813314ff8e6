-- uses: enriched_transcripts
SELECT CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100.0 END AS avg_sentiment_score,
       primary_topic, secondary_topic
FROM (SELECT primary_topic, secondary_topic, sum(CAST(round(sentiment * 100) AS BIGINT)) AS s,
             count(sentiment) AS n
      FROM enriched GROUP BY primary_topic, secondary_topic)
