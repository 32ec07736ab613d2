-- Newest daily message count per topic against the previous day's, with drop alerts.
WITH log AS (
  SELECT topic AS table_name, CAST(_ingested_at AS DATE)::TIMESTAMP AS log_ts, count(*) AS rows_num
  FROM result_feed GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY log_ts DESC) AS rn,
         lead(rows_num) OVER (PARTITION BY table_name ORDER BY log_ts DESC) AS prev_rows
  FROM log
)
SELECT table_name, rows_num AS curr_rows, prev_rows,
       CASE WHEN prev_rows IS NULL OR prev_rows = 0 THEN 0.0 ELSE 100.0 * (rows_num - prev_rows) / prev_rows END AS volume_change_pct,
       CASE WHEN prev_rows IS NULL OR prev_rows = 0 THEN 0.0 ELSE 100.0 * (rows_num - prev_rows) / prev_rows END < -20 AS alert
FROM r WHERE rn = 1
