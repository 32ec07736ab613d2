-- Revisions with an ISO UTC fetch time, each (page, revision) once: earliest ingestion, then smallest source file.
SELECT page_id, title, requested_title, category, url, revision_id, fetched_at, text, _source_file, _ingested_at FROM (
  SELECT * REPLACE (strptime(fetched_at, '%Y-%m-%dT%H:%M:%SZ') AS fetched_at),
         row_number() OVER (PARTITION BY page_id, revision_id ORDER BY _ingested_at, _source_file) AS rn
  FROM article_revisions
  WHERE regexp_full_match(fetched_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    AND try_strptime(fetched_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
) WHERE rn = 1
