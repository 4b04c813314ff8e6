-- uses: enriched_transcripts
SELECT upper(trim(country)) AS country, primary_topic, count(*) AS n_interactions,
       count(*) / sum(count(*)) OVER (PARTITION BY upper(trim(country))) AS share
FROM enriched GROUP BY upper(trim(country)), primary_topic
