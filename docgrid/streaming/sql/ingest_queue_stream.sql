SELECT * FROM ingest_queue_batch
