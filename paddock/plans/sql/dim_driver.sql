-- Type-2 driver dimension from the sequenced driver versions.
WITH drivers_typed AS (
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
)
SELECT * FROM dim_driver
