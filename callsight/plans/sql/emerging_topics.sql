-- uses: enriched_transcripts
, weekly AS (
  SELECT primary_topic, CAST(date_trunc('week', date_created) AS DATE) AS week_start, count(*) AS n_week
  FROM enriched WHERE date_created IS NOT NULL AND primary_topic IS NOT NULL GROUP BY 1, 2
)
SELECT w.primary_topic, w.week_start, w.n_week,
       coalesce((SELECT sum(p.n_week) FROM weekly p
                 WHERE p.primary_topic = w.primary_topic
                   AND p.week_start >= w.week_start - INTERVAL 28 DAY
                   AND p.week_start < w.week_start), 0) / 4.0 AS baseline,
       CASE WHEN coalesce((SELECT sum(p.n_week) FROM weekly p
                           WHERE p.primary_topic = w.primary_topic
                             AND p.week_start >= w.week_start - INTERVAL 28 DAY
                             AND p.week_start < w.week_start), 0) = 0 THEN NULL
            ELSE w.n_week / ((SELECT sum(p.n_week) FROM weekly p
                              WHERE p.primary_topic = w.primary_topic
                                AND p.week_start >= w.week_start - INTERVAL 28 DAY
                                AND p.week_start < w.week_start) / 4.0)
       END AS ratio
FROM weekly w
