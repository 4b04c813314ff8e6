-- uses: enriched_transcripts
SELECT interaction_id, transcript, original_language, translated_transcript, sentiment, primary_topic,
       secondary_topic
FROM enriched WHERE translated_transcript IS NOT NULL
