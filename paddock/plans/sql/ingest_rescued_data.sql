-- Race payloads typed against the results schema; values failing their type are kept as a JSON object.
WITH obj AS (
  SELECT raw_json FROM result_feed
  WHERE topic = 'results.race.v1' AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
),
txt AS (
  SELECT
    NULLIF(NULLIF(json_extract_string(raw_json, '$.resultId'), '\N'), '') AS resultId,
    NULLIF(NULLIF(json_extract_string(raw_json, '$.raceId'), '\N'), '') AS raceId,
    NULLIF(NULLIF(json_extract_string(raw_json, '$.driverId'), '\N'), '') AS driverId,
    NULLIF(NULLIF(json_extract_string(raw_json, '$.constructorId'), '\N'), '') AS constructorId,
    NULLIF(NULLIF(json_extract_string(raw_json, '$.grid'), '\N'), '') AS grid,
    NULLIF(NULLIF(json_extract_string(raw_json, '$.position'), '\N'), '') AS position,
    NULLIF(NULLIF(json_extract_string(raw_json, '$.positionOrder'), '\N'), '') AS positionOrder,
    NULLIF(NULLIF(json_extract_string(raw_json, '$.laps'), '\N'), '') AS laps,
    NULLIF(NULLIF(json_extract_string(raw_json, '$.points'), '\N'), '') AS points,
    NULLIF(NULLIF(json_extract_string(raw_json, '$.time'), '\N'), '') AS time
  FROM obj
)
SELECT
    CASE WHEN regexp_full_match(trim(resultId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(resultId, ' \t') AS BIGINT) END AS resultId,
    CASE WHEN regexp_full_match(trim(raceId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(raceId, ' \t') AS BIGINT) END AS raceId,
    CASE WHEN regexp_full_match(trim(driverId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(driverId, ' \t') AS BIGINT) END AS driverId,
    CASE WHEN regexp_full_match(trim(constructorId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(constructorId, ' \t') AS BIGINT) END AS constructorId,
    CASE WHEN regexp_full_match(trim(grid, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(grid, ' \t') AS INTEGER) END AS grid,
    CASE WHEN regexp_full_match(trim(position, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(position, ' \t') AS INTEGER) END AS position,
    CASE WHEN regexp_full_match(trim(positionOrder, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(positionOrder, ' \t') AS INTEGER) END AS positionOrder,
    CASE WHEN regexp_full_match(trim(laps, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(laps, ' \t') AS INTEGER) END AS laps,
    CASE WHEN regexp_full_match(trim(points, ' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(points, ' \t') AS DOUBLE) END AS points,
    time AS time,
    CASE WHEN concat_ws(',',
      CASE WHEN resultId IS NOT NULL AND (CASE WHEN regexp_full_match(trim(resultId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(resultId, ' \t') AS BIGINT) END) IS NULL THEN '"resultId":' || to_json(resultId) END,
      CASE WHEN raceId IS NOT NULL AND (CASE WHEN regexp_full_match(trim(raceId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(raceId, ' \t') AS BIGINT) END) IS NULL THEN '"raceId":' || to_json(raceId) END,
      CASE WHEN driverId IS NOT NULL AND (CASE WHEN regexp_full_match(trim(driverId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(driverId, ' \t') AS BIGINT) END) IS NULL THEN '"driverId":' || to_json(driverId) END,
      CASE WHEN constructorId IS NOT NULL AND (CASE WHEN regexp_full_match(trim(constructorId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(constructorId, ' \t') AS BIGINT) END) IS NULL THEN '"constructorId":' || to_json(constructorId) END,
      CASE WHEN grid IS NOT NULL AND (CASE WHEN regexp_full_match(trim(grid, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(grid, ' \t') AS INTEGER) END) IS NULL THEN '"grid":' || to_json(grid) END,
      CASE WHEN position IS NOT NULL AND (CASE WHEN regexp_full_match(trim(position, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(position, ' \t') AS INTEGER) END) IS NULL THEN '"position":' || to_json(position) END,
      CASE WHEN positionOrder IS NOT NULL AND (CASE WHEN regexp_full_match(trim(positionOrder, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(positionOrder, ' \t') AS INTEGER) END) IS NULL THEN '"positionOrder":' || to_json(positionOrder) END,
      CASE WHEN laps IS NOT NULL AND (CASE WHEN regexp_full_match(trim(laps, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(laps, ' \t') AS INTEGER) END) IS NULL THEN '"laps":' || to_json(laps) END,
      CASE WHEN points IS NOT NULL AND (CASE WHEN regexp_full_match(trim(points, ' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(points, ' \t') AS DOUBLE) END) IS NULL THEN '"points":' || to_json(points) END,
      CASE WHEN time IS NOT NULL AND (time) IS NULL THEN '"time":' || to_json(time) END) = '' THEN NULL
    ELSE '{' || concat_ws(',',
      CASE WHEN resultId IS NOT NULL AND (CASE WHEN regexp_full_match(trim(resultId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(resultId, ' \t') AS BIGINT) END) IS NULL THEN '"resultId":' || to_json(resultId) END,
      CASE WHEN raceId IS NOT NULL AND (CASE WHEN regexp_full_match(trim(raceId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(raceId, ' \t') AS BIGINT) END) IS NULL THEN '"raceId":' || to_json(raceId) END,
      CASE WHEN driverId IS NOT NULL AND (CASE WHEN regexp_full_match(trim(driverId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(driverId, ' \t') AS BIGINT) END) IS NULL THEN '"driverId":' || to_json(driverId) END,
      CASE WHEN constructorId IS NOT NULL AND (CASE WHEN regexp_full_match(trim(constructorId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(constructorId, ' \t') AS BIGINT) END) IS NULL THEN '"constructorId":' || to_json(constructorId) END,
      CASE WHEN grid IS NOT NULL AND (CASE WHEN regexp_full_match(trim(grid, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(grid, ' \t') AS INTEGER) END) IS NULL THEN '"grid":' || to_json(grid) END,
      CASE WHEN position IS NOT NULL AND (CASE WHEN regexp_full_match(trim(position, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(position, ' \t') AS INTEGER) END) IS NULL THEN '"position":' || to_json(position) END,
      CASE WHEN positionOrder IS NOT NULL AND (CASE WHEN regexp_full_match(trim(positionOrder, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(positionOrder, ' \t') AS INTEGER) END) IS NULL THEN '"positionOrder":' || to_json(positionOrder) END,
      CASE WHEN laps IS NOT NULL AND (CASE WHEN regexp_full_match(trim(laps, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(laps, ' \t') AS INTEGER) END) IS NULL THEN '"laps":' || to_json(laps) END,
      CASE WHEN points IS NOT NULL AND (CASE WHEN regexp_full_match(trim(points, ' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(points, ' \t') AS DOUBLE) END) IS NULL THEN '"points":' || to_json(points) END,
      CASE WHEN time IS NOT NULL AND (time) IS NULL THEN '"time":' || to_json(time) END) || '}' END AS _rescued_data
FROM txt
