-- Circuit dimension: newest row per circuit id.
WITH silver_circuits AS (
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
)
SELECT * FROM dim_circuit
