-- uses: enriched_transcripts
SELECT interaction_id, transcript, original_language, translated_transcript FROM enriched
