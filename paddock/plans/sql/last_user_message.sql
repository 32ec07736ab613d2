-- Latest non-blank user turn per conversation, ties by the greatest text, stripped.
WITH u AS (
  SELECT conv_id, turn, text,
         row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, text DESC) AS rn
  FROM conversations
  WHERE role = 'user' AND text IS NOT NULL AND regexp_replace(text, '^\s+|\s+$', '', 'g') <> ''
)
SELECT conv_id, turn, regexp_replace(text, '^\s+|\s+$', '', 'g') AS text FROM u WHERE rn = 1
