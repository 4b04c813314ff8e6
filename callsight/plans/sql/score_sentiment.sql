-- uses: enriched_transcripts
SELECT interaction_id, translated_transcript, sentiment FROM enriched
