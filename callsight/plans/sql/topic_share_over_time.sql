-- uses: enriched_transcripts
SELECT period, primary_topic, n_interactions, n_interactions / sum(n_interactions) OVER (PARTITION BY period) AS share
FROM (SELECT CAST(date_trunc('month', date_created) AS DATE) AS period, primary_topic, count(*) AS n_interactions
      FROM enriched WHERE date_created IS NOT NULL GROUP BY 1, 2)
