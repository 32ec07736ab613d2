-- Mean precipitation of hours 12 to 18 of each race's latest successful response.
WITH ok AS (
  SELECT race_id, hourly_precipitation,
         row_number() OVER (PARTITION BY race_id ORDER BY fetched_at DESC) AS rn
  FROM weather_responses WHERE status_code = 200
),
win AS (
  SELECT race_id, list_filter(hourly_precipitation[13:19], lambda x: x IS NOT NULL) AS w FROM ok WHERE rn = 1
),
means AS (
  SELECT race_id, CASE WHEN len(w) > 0 THEN list_sum(w) / len(w) ELSE 0.0 END AS precipitation_mm FROM win
)
SELECT r.race_id, m.precipitation_mm
FROM (SELECT DISTINCT race_id FROM weather_responses) r LEFT JOIN means m USING (race_id)
