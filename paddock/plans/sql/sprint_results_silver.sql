-- Sprint results: newest message per result id, rows with points only.
WITH m AS (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j
  FROM result_feed WHERE topic = 'results.sprint.v1'
),
t AS (
  SELECT _ingested_at, broker_ts, kafka_offset,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.resultId'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.resultId'), '\N'), ''), ' \t') AS BIGINT) END AS resultId,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.raceId'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.raceId'), '\N'), ''), ' \t') AS BIGINT) END AS raceId,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.driverId'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.driverId'), '\N'), ''), ' \t') AS BIGINT) END AS driverId,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.constructorId'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.constructorId'), '\N'), ''), ' \t') AS BIGINT) END AS constructorId,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.grid'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.grid'), '\N'), ''), ' \t') AS INTEGER) END AS grid,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.position'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.position'), '\N'), ''), ' \t') AS INTEGER) END AS position,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.positionOrder'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.positionOrder'), '\N'), ''), ' \t') AS INTEGER) END AS positionOrder,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.points'), '\N'), ''), ' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.points'), '\N'), ''), ' \t') AS DOUBLE) END AS points,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.laps'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.laps'), '\N'), ''), ' \t') AS INTEGER) END AS laps,
    NULLIF(NULLIF(json_extract_string(j, '$.time'), '\N'), '') AS time,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.milliseconds'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.milliseconds'), '\N'), ''), ' \t') AS BIGINT) END AS milliseconds,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(json_extract_string(j, '$.statusId'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(json_extract_string(j, '$.statusId'), '\N'), ''), ' \t') AS INTEGER) END AS statusId
  FROM m
),
d AS (
  SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY _ingested_at DESC, broker_ts DESC, kafka_offset DESC) AS rn
  FROM t WHERE resultId IS NOT NULL
)
SELECT resultId, raceId, driverId, constructorId, grid, position, positionOrder, points, laps, time, milliseconds, statusId, _ingested_at FROM d WHERE rn = 1 AND points IS NOT NULL
