-- Complete type-2 customer history: the version-1 snapshot, then every later change applied
-- one version at a time by walking each customer's changes recursively.
WITH RECURSIVE
v1 AS (SELECT max(_commit_timestamp) AS t FROM contact_feed WHERE _commit_version = 1),
snap1 AS (
  SELECT CustomerID, FirstName, LastName, CompanyName, EmailAddress FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _commit_version DESC) AS rn
    FROM contact_feed WHERE _change_type <> 'update_preimage' AND _commit_version <= 1)
  WHERE rn = 1 AND _change_type <> 'delete'
),
ev AS (
  SELECT CustomerID, FirstName, LastName, CompanyName, EmailAddress, _change_type AS kind, _commit_timestamp AS ts,
         row_number() OVER (PARTITION BY CustomerID ORDER BY _commit_version) AS n
  FROM contact_feed WHERE _change_type <> 'update_preimage' AND _commit_version > 1
),
keys AS (SELECT DISTINCT CustomerID FROM contact_feed),
walk(CustomerID, n, has_open, FirstName, LastName, CompanyName, EmailAddress, open_from) AS (
  SELECT k.CustomerID, 0::BIGINT, s.CustomerID IS NOT NULL, s.FirstName, s.LastName, s.CompanyName, s.EmailAddress,
         CASE WHEN s.CustomerID IS NOT NULL THEN (SELECT t FROM v1) END
  FROM keys k LEFT JOIN snap1 s USING (CustomerID)
  UNION ALL
  SELECT w.CustomerID, e.n,
         CASE WHEN e.kind = 'delete' THEN false ELSE true END,
         CASE WHEN e.kind = 'delete' THEN NULL WHEN w.has_open AND same THEN w.FirstName ELSE e.FirstName END,
         CASE WHEN e.kind = 'delete' THEN NULL WHEN w.has_open AND same THEN w.LastName ELSE e.LastName END,
         CASE WHEN e.kind = 'delete' THEN NULL WHEN w.has_open AND same THEN w.CompanyName ELSE e.CompanyName END,
         CASE WHEN e.kind = 'delete' THEN NULL WHEN w.has_open AND same THEN w.EmailAddress ELSE e.EmailAddress END,
         CASE WHEN e.kind = 'delete' THEN NULL WHEN w.has_open AND same THEN w.open_from ELSE e.ts + INTERVAL 1 SECOND END
  FROM walk w
  JOIN (SELECT *, true AS dummy FROM ev) e ON e.CustomerID = w.CustomerID AND e.n = w.n + 1,
  LATERAL (SELECT (w.FirstName IS NOT DISTINCT FROM e.FirstName AND w.LastName IS NOT DISTINCT FROM e.LastName
                   AND w.CompanyName IS NOT DISTINCT FROM e.CompanyName
                   AND w.EmailAddress IS NOT DISTINCT FROM e.EmailAddress) AS same)
),
closed AS (
  SELECT w.CustomerID, w.FirstName, w.LastName, w.CompanyName, w.EmailAddress, w.open_from AS valid_from, e.ts AS valid_to
  FROM walk w JOIN ev e ON e.CustomerID = w.CustomerID AND e.n = w.n + 1
  WHERE w.has_open AND (e.kind = 'delete' OR NOT (w.FirstName IS NOT DISTINCT FROM e.FirstName
        AND w.LastName IS NOT DISTINCT FROM e.LastName AND w.CompanyName IS NOT DISTINCT FROM e.CompanyName
        AND w.EmailAddress IS NOT DISTINCT FROM e.EmailAddress))
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC) AS rn FROM walk) WHERE rn = 1
)
SELECT CustomerID, FirstName, LastName, CompanyName, EmailAddress, valid_from, valid_to FROM closed
UNION ALL
SELECT CustomerID, FirstName, LastName, CompanyName, EmailAddress, open_from, NULL FROM last WHERE has_open
