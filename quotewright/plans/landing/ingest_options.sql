-- uses: stream_ingest_options
SELECT * EXCLUDE (response_id) FROM stream_ingest_options
