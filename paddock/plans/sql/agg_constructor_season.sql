-- Races, wins, podiums and points per constructor and season.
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
  SELECT _ingested_at, broker_ts, kafka_offset,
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
  SELECT _ingested_at, broker_ts, kafka_offset,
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
silver AS (
SELECT resultId, raceId, driverId, constructorId, grid, position, positionOrder, points, laps,
       milliseconds, fastestLapSpeed, _ingested_at
FROM dedup
WHERE resultId IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
  AND grid >= 0 AND positionOrder IS NOT NULL
  AND (position IS NULL OR position >= 1)
  AND points >= 0
  AND (laps IS NULL OR laps >= 0)
  AND (fastestLapSpeed IS NULL OR fastestLapSpeed > 0)
  AND raceId IN (SELECT race_id FROM races)

),
races_typed AS (
  SELECT CASE WHEN regexp_full_match(trim(raceId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(raceId, ' \t') AS BIGINT) END AS raceId, CASE WHEN regexp_full_match(trim("year", ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim("year", ' \t') AS INTEGER) END AS "year", CASE WHEN regexp_full_match(trim("round", ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim("round", ' \t') AS INTEGER) END AS "round",
         CASE WHEN regexp_full_match(trim(circuitId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(circuitId, ' \t') AS BIGINT) END AS circuitId, NULLIF(name, '\N') AS name, CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME("date", '%Y-%m-%d')::DATE END AS "date",
         CASE WHEN regexp_full_match("time", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN "time" END AS "time",
         _source_file, _ingested_at
  FROM race_files
),
silver_races AS (
  SELECT * FROM races_typed
  WHERE raceId IS NOT NULL AND circuitId IS NOT NULL AND "year" BETWEEN 1950 AND year(current_date)
    AND "round" >= 1 AND "date" IS NOT NULL
),
races1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY _ingested_at DESC, _source_file DESC, "year" DESC NULLS LAST,
           "round" DESC NULLS LAST, circuitId DESC NULLS LAST, name DESC NULLS LAST, "date" DESC NULLS LAST, "time" DESC NULLS LAST) AS rn
    FROM silver_races) WHERE rn = 1
),
dim_race AS (
  SELECT raceId AS race_id, "year" AS season_year, "round" AS season_round, name AS race_name, "date" AS race_date FROM races1
),
fact AS (
  SELECT s.resultId AS result_id, s.raceId AS race_id, s.driverId AS driver_id, s.constructorId AS constructor_id,
         r.circuitId AS circuit_id,
         CASE WHEN s.grid IS NULL OR s.grid <= 0 THEN max(s.grid) OVER (PARTITION BY s.raceId) + 1 ELSE s.grid END AS grid,
         s.position AS position, s.positionOrder AS position_order, s.points AS points, s.laps AS laps,
         s.milliseconds AS milliseconds, s.fastestLapSpeed AS fastest_lap_speed
  FROM silver s JOIN races1 r ON s.raceId = r.raceId
)
SELECT f.constructor_id, d.season_year, count(DISTINCT f.race_id) AS races_count,
         count(*) FILTER (WHERE f.position_order = 1) AS wins,
         count(*) FILTER (WHERE f.position_order <= 3) AS podiums,
         sum(f.points) AS points_sum
  FROM fact f JOIN dim_race d ON f.race_id = d.race_id GROUP BY f.constructor_id, d.season_year
