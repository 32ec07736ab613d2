-- Race rows as JSON payloads with null tokens turned into JSON null and every key kept.
SELECT NULLIF(NULLIF(raceId, '\N'), '') AS "key",
       json_object('raceId', NULLIF(NULLIF(raceId, '\N'), ''), 'year', NULLIF(NULLIF("year", '\N'), ''),
                   'round', NULLIF(NULLIF("round", '\N'), ''), 'circuitId', NULLIF(NULLIF(circuitId, '\N'), ''),
                   'name', NULLIF(NULLIF(name, '\N'), ''), 'date', NULLIF(NULLIF("date", '\N'), ''),
                   'time', NULLIF(NULLIF("time", '\N'), ''), 'url', NULLIF(NULLIF(url, '\N'), ''))::VARCHAR AS "value"
FROM race_files
