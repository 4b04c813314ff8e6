-- uses: enriched_transcripts
, classed AS (
  SELECT primary_topic,
         CASE WHEN sentiment IS NULL THEN NULL WHEN sentiment > 0.25 THEN 'Positive'
              WHEN sentiment < -0.25 THEN 'Negative' ELSE 'Neutral' END AS sentiment_class
  FROM enriched
)
SELECT primary_topic, sentiment_class, false AS is_total, count(*) AS n_interactions
FROM classed GROUP BY primary_topic, sentiment_class
UNION ALL
SELECT NULL, sentiment_class, true, count(*) FROM classed GROUP BY sentiment_class
