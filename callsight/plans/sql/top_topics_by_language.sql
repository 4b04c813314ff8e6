-- uses: enriched_transcripts
SELECT original_language, CAST(r AS INTEGER) AS rank, primary_topic, n_interactions
FROM (SELECT original_language, primary_topic, n_interactions,
             row_number() OVER (PARTITION BY original_language ORDER BY n_interactions DESC, primary_topic) AS r
      FROM (SELECT original_language, primary_topic, count(*) AS n_interactions
            FROM enriched WHERE primary_topic IS NOT NULL GROUP BY 1, 2))
WHERE r <= 3
