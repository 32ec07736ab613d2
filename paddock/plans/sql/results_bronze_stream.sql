-- One bronze row per broker message, the earliest ingestion of repeated reads.
SELECT topic, kafka_partition, kafka_offset, message_key, raw_json, broker_ts, _ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY _ingested_at) AS rn FROM result_feed
) WHERE rn = 1
