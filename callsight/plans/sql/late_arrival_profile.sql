SELECT bucket, count(*) AS n_rows, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT lag_days,
             CASE WHEN lag_days <= 0 THEN 'same day' WHEN lag_days = 1 THEN '1 day'
                  WHEN lag_days <= 7 THEN '2-7 days' WHEN lag_days <= 30 THEN '8-30 days'
                  ELSE 'over 30 days' END AS bucket
      FROM (SELECT date_diff('day', date_created, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag_days
            FROM call_transcripts WHERE date_created IS NOT NULL))
GROUP BY bucket
