-- uses: enriched_transcripts
SELECT date_created, primary_topic, count(*) AS n_interactions
FROM enriched WHERE date_created IS NOT NULL GROUP BY 1, 2
