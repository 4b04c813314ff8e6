-- uses: enriched_transcripts
SELECT interaction_id, transcript, original_language FROM enriched
