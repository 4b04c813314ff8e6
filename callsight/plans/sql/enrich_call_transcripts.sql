-- uses: enriched_transcripts
SELECT interaction_id, date_created, language, country, product, category, damage_type, transcript,
       loaded_at, original_language, translated_transcript, sentiment, primary_topic, secondary_topic
FROM enriched
