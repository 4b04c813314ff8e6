SELECT *,
       CASE WHEN length(language) > 60 THEN 'language'
            WHEN length(country) > 60 THEN 'country'
            WHEN length(product) > 60 THEN 'product'
            WHEN length(category) > 60 THEN 'category'
            WHEN length(damage_type) > 90 THEN 'damage_type'
       END AS violation
FROM call_transcripts
