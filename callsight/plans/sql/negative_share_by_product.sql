-- uses: enriched_transcripts
SELECT product, primary_topic, count(*) AS n_scored, count(*) FILTER (WHERE sentiment < -0.25) AS n_negative,
       count(*) FILTER (WHERE sentiment < -0.25) / count(*) AS negative_share
FROM enriched WHERE sentiment IS NOT NULL GROUP BY 1, 2
