-- uses: enriched_transcripts
SELECT primary_topic, count(*) AS n_interactions,
       count(*) FILTER (WHERE secondary_topic = 'N/A') AS n_na,
       count(*) FILTER (WHERE secondary_topic IS NULL) AS n_null,
       (count(*) FILTER (WHERE secondary_topic = 'N/A') + count(*) FILTER (WHERE secondary_topic IS NULL))
         / count(*) AS na_share
FROM enriched WHERE primary_topic IS NOT NULL GROUP BY primary_topic
