-- The ten newest requests with chunk count and a 120-character answer preview.
SELECT request_id, requested_at, question, category_filter, use_retrieval,
       CASE WHEN retrieved_chunk_ids IS NULL THEN NULL ELSE len(retrieved_chunk_ids) END AS chunks,
       substring(answer, 1, 120) AS answer_preview, latency_ms
FROM ask_log
ORDER BY requested_at DESC, request_id DESC
LIMIT 10
