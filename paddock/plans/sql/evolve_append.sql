-- All push rows, then the status-2 rows with widened laps and a session tag.
SELECT result_id, laps::BIGINT AS laps, status_id, points, _produced_at, NULL::VARCHAR AS session_tag FROM pushed_results
UNION ALL
SELECT result_id, laps::BIGINT, status_id, points, _produced_at, 'R' FROM pushed_results WHERE status_id = 2
