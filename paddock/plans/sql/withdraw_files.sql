-- Results that change when all correction files of the push feed are taken back.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY _produced_at DESC, _source_file DESC) AS place,
         row_number() OVER (PARTITION BY result_id, _source_file LIKE '%\_fix.csv' ESCAPE '\' ORDER BY _produced_at DESC, _source_file DESC) AS own_place,
         row(race_id, driver_id, constructor_id, number, grid, position, position_text, position_order, points, laps, time, milliseconds,
             fastest_lap, rank, fastest_lap_time, fastest_lap_speed, status_id) AS content
  FROM pushed_results
),
rest AS (SELECT * FROM ranked WHERE own_place = 1 AND _source_file NOT LIKE '%\_fix.csv' ESCAPE '\')
SELECT r.result_id, CASE WHEN rest.result_id IS NULL THEN 'removed' ELSE 'reverted' END AS action,
       r.points AS old_points, rest.points AS new_points, r.status_id AS old_status_id, rest.status_id AS new_status_id
FROM ranked r LEFT JOIN rest ON r.result_id = rest.result_id
WHERE r.place = 1 AND (rest.result_id IS NULL OR r.content IS DISTINCT FROM rest.content)
