SELECT * FROM call_transcripts WHERE length(transcript) > 5
