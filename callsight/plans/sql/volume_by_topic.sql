-- uses: enriched_transcripts
SELECT primary_topic, secondary_topic, count(*) AS n_interactions,
       count(*) / (SELECT count(*) FROM enriched) AS share
FROM enriched GROUP BY primary_topic, secondary_topic
