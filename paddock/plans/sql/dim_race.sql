-- Race dimension: newest row per race id.
WITH races_typed AS (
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
)
SELECT * FROM dim_race
