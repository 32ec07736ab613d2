-- Newest answer per matched question and configuration, side by side.
WITH uq AS (SELECT question FROM eval_questions GROUP BY question HAVING count(*) = 1),
m AS (
  SELECT l.*, CASE WHEN NOT use_retrieval THEN 'no_rag' ELSE 'rag_' || chunk_size::VARCHAR END AS config
  FROM ask_log l JOIN uq USING (question)
),
n AS (
  SELECT question, config, answer FROM (
    SELECT *, row_number() OVER (PARTITION BY question, config ORDER BY requested_at DESC, request_id DESC) AS rn FROM m) WHERE rn = 1
)
SELECT question,
       max(answer) FILTER (WHERE config = 'no_rag') AS no_rag,
       max(answer) FILTER (WHERE config = 'rag_200') AS rag_200,
       max(answer) FILTER (WHERE config = 'rag_400') AS rag_400
FROM n GROUP BY question
