-- Constructor dimension: newest row per constructor id.
WITH silver_constructors AS (
  SELECT CASE WHEN regexp_full_match(trim(constructorId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(constructorId, ' \t') AS BIGINT) END AS constructorId, NULLIF(constructorRef, '\N') AS constructorRef, NULLIF(name, '\N') AS name,
         NULLIF(nationality, '\N') AS nationality, _source_file, _ingested_at
  FROM constructor_files
  WHERE CASE WHEN regexp_full_match(trim(constructorId, ' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(constructorId, ' \t') AS BIGINT) END IS NOT NULL AND NULLIF(name, '\N') IS NOT NULL
),
dim_constructor AS (
  SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name AS constructor_name, nationality AS constructor_nationality FROM (
    SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY _ingested_at DESC, _source_file DESC, constructorRef DESC NULLS LAST,
           name DESC NULLS LAST, nationality DESC NULLS LAST) AS rn
    FROM silver_constructors) WHERE rn = 1
)
SELECT * FROM dim_constructor
