-- Race payloads as typed push records; rows missing a required field are rejected.
WITH once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY _ingested_at) AS rn
    FROM result_feed WHERE topic = 'results.race.v1') WHERE rn = 1
),
m AS (SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j FROM once),
t AS (
  SELECT
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.resultId'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.resultId'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS BIGINT) END AS result_id,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.raceId'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.raceId'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS BIGINT) END AS race_id,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.driverId'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.driverId'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS BIGINT) END AS driver_id,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.constructorId'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.constructorId'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS BIGINT) END AS constructor_id,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.number'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.number'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS INTEGER) END AS number,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.grid'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.grid'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS INTEGER) END AS grid,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.position'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.position'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS INTEGER) END AS position,
    NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.positionText'), '^\s+|\s+$', '', 'g'), '\N'), '') AS position_text,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.positionOrder'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.positionOrder'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS INTEGER) END AS position_order,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.points'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.points'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS DOUBLE) END AS points,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.laps'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.laps'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS INTEGER) END AS laps,
    NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.time'), '^\s+|\s+$', '', 'g'), '\N'), '') AS time,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.milliseconds'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.milliseconds'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS BIGINT) END AS milliseconds,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.fastestLap'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.fastestLap'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS INTEGER) END AS fastest_lap,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.rank'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.rank'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS INTEGER) END AS rank,
    NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.fastestLapTime'), '^\s+|\s+$', '', 'g'), '\N'), '') AS fastest_lap_time,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.fastestLapSpeed'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.fastestLapSpeed'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS DOUBLE) END AS fastest_lap_speed,
    CASE WHEN regexp_full_match(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.statusId'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(NULLIF(regexp_replace(json_extract_string(j, '$.statusId'), '^\s+|\s+$', '', 'g'), '\N'), ''), ' \t') AS INTEGER) END AS status_id,
    topic || ':' || kafka_partition::VARCHAR || ':' || kafka_offset::VARCHAR AS _source_file,
    broker_ts AS _produced_at
  FROM m
)
SELECT * FROM t WHERE result_id IS NOT NULL AND race_id IS NOT NULL AND driver_id IS NOT NULL AND constructor_id IS NOT NULL AND grid IS NOT NULL AND position_order IS NOT NULL AND laps IS NOT NULL AND status_id IS NOT NULL AND position_text IS NOT NULL AND points IS NOT NULL
