-- Mean positions gained and finish rate per driver in wet and dry races from 2022 on.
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
silver_circuits AS (
  SELECT CASE WHEN regexp_full_match(trim(circuitId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(circuitId, ' \t') AS BIGINT) END AS circuitId, NULLIF(circuitRef, '\N') AS circuitRef, NULLIF(name, '\N') AS name, NULLIF(location, '\N') AS location,
         NULLIF(country, '\N') AS country, CASE WHEN regexp_full_match(trim(NULLIF(lat, '\N'), ' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NULLIF(lat, '\N'), ' \t') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(trim(NULLIF(lng, '\N'), ' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NULLIF(lng, '\N'), ' \t') AS DOUBLE) END AS lng, CASE WHEN regexp_full_match(trim(NULLIF(alt, '\N'), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(alt, '\N'), ' \t') AS INTEGER) END AS alt,
         _source_file, _ingested_at
  FROM circuit_files
  WHERE CASE WHEN regexp_full_match(trim(circuitId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(circuitId, ' \t') AS BIGINT) END IS NOT NULL
),
dim_circuit AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name AS circuit_name, country, location, lat, lng, alt FROM (
    SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY _ingested_at DESC, _source_file DESC, circuitRef DESC NULLS LAST,
           name DESC NULLS LAST, location DESC NULLS LAST, country DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST, alt DESC NULLS LAST) AS rn
    FROM silver_circuits) WHERE rn = 1
),
drivers_typed AS (
  SELECT CASE WHEN regexp_full_match(trim(driverId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(driverId, ' \t') AS BIGINT) END AS driverId, NULLIF(driverRef, '\N') AS driverRef, CASE WHEN regexp_full_match(trim(NULLIF(number, '\N'), ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(NULLIF(number, '\N'), ' \t') AS INTEGER) END AS number, NULLIF(code, '\N') AS code,
         NULLIF(forename, '\N') AS forename, NULLIF(surname, '\N') AS surname, CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(dob, '%Y-%m-%d')::DATE END AS dateOfBirth, NULLIF(nationality, '\N') AS nationality,
         _source_file, _ingested_at
  FROM driver_files
),
driver_points AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY driverId, _ingested_at ORDER BY _source_file DESC, driverRef DESC NULLS LAST, number DESC NULLS LAST, code DESC NULLS LAST, forename DESC NULLS LAST, surname DESC NULLS LAST, dateOfBirth DESC NULLS LAST, nationality DESC NULLS LAST) AS rn
    FROM drivers_typed WHERE driverId IS NOT NULL) WHERE rn = 1
),
driver_changes AS (
  SELECT *, lag(struct_pack(driverRef, number, code, forename, surname, dateOfBirth, nationality)) OVER (PARTITION BY driverId ORDER BY _ingested_at) AS prev
  FROM driver_points
),
history AS (
  SELECT driverId, driverRef, number, code, forename, surname, dateOfBirth, nationality, _ingested_at AS start_at,
         lead(_ingested_at) OVER (PARTITION BY driverId ORDER BY _ingested_at) AS end_at
  FROM driver_changes
  WHERE prev IS NULL OR prev.driverRef IS DISTINCT FROM driverRef OR prev.number IS DISTINCT FROM number OR prev.code IS DISTINCT FROM code OR prev.forename IS DISTINCT FROM forename OR prev.surname IS DISTINCT FROM surname OR prev.dateOfBirth IS DISTINCT FROM dateOfBirth OR prev.nationality IS DISTINCT FROM nationality
),
dim_driver AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number AS driver_number, code AS driver_code, forename, surname,
         dateOfBirth AS date_of_birth, nationality AS driver_nationality, start_at AS valid_from, end_at AS valid_to,
         CASE WHEN end_at IS NULL THEN 1 ELSE 0 END AS is_current
  FROM history
),
cur AS (SELECT driver_id, driver_code, forename, surname, CASE WHEN forename IS NULL AND surname IS NULL THEN NULL ELSE concat_ws(' ', forename, surname) END AS driver_name FROM dim_driver WHERE is_current = 1),
wm AS (
  SELECT r.race_id, m.precipitation_mm FROM (SELECT DISTINCT race_id FROM weather_responses) r LEFT JOIN (
    SELECT race_id, CASE WHEN len(w) > 0 THEN list_sum(w) / len(w) ELSE 0.0 END AS precipitation_mm FROM (
      SELECT race_id, list_filter(hourly_precipitation[13:19], lambda x: x IS NOT NULL) AS w FROM (
        SELECT race_id, hourly_precipitation, row_number() OVER (PARTITION BY race_id ORDER BY fetched_at DESC) AS rn
        FROM weather_responses WHERE status_code = 200) WHERE rn = 1)) m USING (race_id)
),
wda AS (
  SELECT d.driver_code, d.forename, d.surname,
         CASE WHEN w.precipitation_mm >= 0.1 THEN 'Wet' ELSE 'Dry' END AS weather_condition,
         round(avg(s.grid - s.position), 2) AS avg_positions_gained,
         round(100.0 * sum(CASE WHEN s.position IS NOT NULL THEN 1 ELSE 0 END) / count(*), 2) AS finishes_percentage,
         count(*) AS races_count
  FROM silver s
  JOIN races1 r ON s.raceId = r.raceId AND r."year" >= 2022 AND r.circuitId IN (SELECT circuit_id FROM dim_circuit WHERE circuit_id IS NOT NULL)
  JOIN cur d ON s.driverId = d.driver_id
  JOIN wm w ON s.raceId = w.race_id AND w.precipitation_mm IS NOT NULL
  WHERE s.grid > 0
  GROUP BY d.driver_code, d.forename, d.surname, CASE WHEN w.precipitation_mm >= 0.1 THEN 'Wet' ELSE 'Dry' END
  HAVING count(*) >= 5
)
SELECT * FROM wda
