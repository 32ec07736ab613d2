-- Deduplicated race results that break a rule, with the payload and the broken rules in order.
WITH races AS (
  SELECT DISTINCT TRY_CAST(trim(raceId, ' \t') AS BIGINT) AS race_id
  FROM race_files
  WHERE regexp_full_match(trim(raceId, ' \t'), '[+-]?[0-9]+')
    AND regexp_full_match(trim(circuitId, ' \t'), '[+-]?[0-9]+')
    AND TRY_CAST(trim(raceId, ' \t') AS BIGINT) IS NOT NULL
    AND TRY_CAST(trim(circuitId, ' \t') AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim("year", ' \t'), '[+-]?[0-9]+')
    AND TRY_CAST(trim("year", ' \t') AS INTEGER) BETWEEN 1950 AND year(current_date)
    AND regexp_full_match(trim("round", ' \t'), '[+-]?[0-9]+')
    AND TRY_CAST(trim("round", ' \t') AS INTEGER) >= 1
    AND regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_STRPTIME("date", '%Y-%m-%d') IS NOT NULL
),
msg AS (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j
  FROM result_feed WHERE topic = 'results.race.v1'
),
txt AS (
  SELECT _ingested_at, broker_ts, kafka_offset, raw_json,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.resultId'), '\N'), ''), ' \t') AS resultId,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.raceId'), '\N'), ''), ' \t') AS raceId,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.driverId'), '\N'), ''), ' \t') AS driverId,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.constructorId'), '\N'), ''), ' \t') AS constructorId,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.grid'), '\N'), ''), ' \t') AS grid,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.position'), '\N'), ''), ' \t') AS position,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.positionOrder'), '\N'), ''), ' \t') AS positionOrder,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.points'), '\N'), ''), ' \t') AS points,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.laps'), '\N'), ''), ' \t') AS laps,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.milliseconds'), '\N'), ''), ' \t') AS milliseconds,
    trim(NULLIF(NULLIF(json_extract_string(j, '$.fastestLapSpeed'), '\N'), ''), ' \t') AS fastestLapSpeed
  FROM msg
),
typed AS (
  SELECT _ingested_at, broker_ts, kafka_offset, raw_json,
    CASE WHEN regexp_full_match(resultId, '[+-]?[0-9]+') THEN TRY_CAST(resultId AS BIGINT) END AS resultId,
    CASE WHEN regexp_full_match(raceId, '[+-]?[0-9]+') THEN TRY_CAST(raceId AS BIGINT) END AS raceId,
    CASE WHEN regexp_full_match(driverId, '[+-]?[0-9]+') THEN TRY_CAST(driverId AS BIGINT) END AS driverId,
    CASE WHEN regexp_full_match(constructorId, '[+-]?[0-9]+') THEN TRY_CAST(constructorId AS BIGINT) END AS constructorId,
    CASE WHEN regexp_full_match(grid, '[+-]?[0-9]+') THEN TRY_CAST(grid AS INTEGER) END AS grid,
    CASE WHEN regexp_full_match(position, '[+-]?[0-9]+') THEN TRY_CAST(position AS INTEGER) END AS position,
    CASE WHEN regexp_full_match(positionOrder, '[+-]?[0-9]+') THEN TRY_CAST(positionOrder AS INTEGER) END AS positionOrder,
    CASE WHEN regexp_full_match(points, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(points AS DOUBLE) END AS points,
    CASE WHEN regexp_full_match(laps, '[+-]?[0-9]+') THEN TRY_CAST(laps AS INTEGER) END AS laps,
    CASE WHEN regexp_full_match(milliseconds, '[+-]?[0-9]+') THEN TRY_CAST(milliseconds AS BIGINT) END AS milliseconds,
    CASE WHEN regexp_full_match(fastestLapSpeed, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fastestLapSpeed AS DOUBLE) END AS fastestLapSpeed
  FROM txt
),
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY _ingested_at DESC, broker_ts DESC, kafka_offset DESC) AS rn
    FROM typed
  ) WHERE rn = 1 OR resultId IS NULL
),
flagged AS (
  SELECT *, list_filter([
    CASE WHEN coalesce((resultId IS NOT NULL), false) THEN NULL ELSE 'valid_result_id' END,
    CASE WHEN coalesce((raceId IS NOT NULL), false) THEN NULL ELSE 'valid_race_id' END,
    CASE WHEN coalesce((driverId IS NOT NULL), false) THEN NULL ELSE 'valid_driver_id' END,
    CASE WHEN coalesce((constructorId IS NOT NULL), false) THEN NULL ELSE 'valid_constructor_id' END,
    CASE WHEN coalesce((grid IS NOT NULL AND grid >= 0), false) THEN NULL ELSE 'valid_grid' END,
    CASE WHEN coalesce((positionOrder IS NOT NULL), false) THEN NULL ELSE 'valid_position_order' END,
    CASE WHEN coalesce((position IS NULL OR position >= 1), false) THEN NULL ELSE 'valid_position' END,
    CASE WHEN coalesce((points IS NOT NULL AND points >= 0), false) THEN NULL ELSE 'valid_points' END,
    CASE WHEN coalesce((laps IS NULL OR laps >= 0), false) THEN NULL ELSE 'valid_laps' END,
    CASE WHEN coalesce((fastestLapSpeed IS NULL OR fastestLapSpeed > 0), false) THEN NULL ELSE 'valid_speed' END,
    CASE WHEN coalesce((raceId IN (SELECT race_id FROM races)), false) THEN NULL ELSE 'race_exists' END], lambda x: x IS NOT NULL) AS _failed_rules
  FROM dedup
)
SELECT resultId, raceId, driverId, constructorId, grid, position, positionOrder, points, laps, milliseconds, fastestLapSpeed,
       _ingested_at, raw_json, _failed_rules
FROM flagged WHERE len(_failed_rules) > 0
