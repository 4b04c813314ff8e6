-- uses: enriched_transcripts
SELECT declared_language, original_language,
       coalesce(declared_language = original_language, false) AS agrees, count(*) AS n_interactions
FROM (SELECT original_language,
             CASE lower(trim(language)) WHEN 'english' THEN 'en' WHEN 'german' THEN 'de' WHEN 'french' THEN 'fr'
                  WHEN 'spanish' THEN 'es' WHEN 'dutch' THEN 'nl' ELSE lower(trim(language)) END
               AS declared_language
      FROM enriched)
GROUP BY 1, 2
