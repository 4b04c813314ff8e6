SELECT * FROM call_transcripts
WHERE CAST(('0x' || substr(md5('0:' || CAST(interaction_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 30
