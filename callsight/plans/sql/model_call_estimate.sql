-- uses: enriched_transcripts
SELECT original_language, count(*) AS n_rows,
       CAST(sum(CASE WHEN original_language = 'en' THEN 3 ELSE 4 END) AS BIGINT) AS n_model_calls,
       CAST(coalesce(sum(CASE WHEN original_language <> 'en' THEN length(transcript) END), 0) AS BIGINT)
         AS translate_chars
FROM enriched GROUP BY original_language
