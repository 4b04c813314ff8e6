-- uses: enriched_transcripts
SELECT interaction_id, translated_transcript, primary_topic FROM enriched
