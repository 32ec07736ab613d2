-- One silver row per result: the newest pushed row (ties by the greater source file).
SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, position_order, points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed, status_id, _produced_at FROM (
  SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY _produced_at DESC, _source_file DESC) AS rn FROM pushed_results
) WHERE rn = 1
