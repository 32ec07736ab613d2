-- Type-2 customer history after one cursor-driven load: the version-1 snapshot with the
-- newest change per customer since version 1 applied (close at commit time, open one second later).
WITH v1 AS (SELECT max(_commit_timestamp) AS t FROM contact_feed WHERE _commit_version = 1),
snap1 AS (
  SELECT CustomerID, FirstName, LastName, CompanyName, EmailAddress FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _commit_version DESC) AS rn
    FROM contact_feed WHERE _change_type <> 'update_preimage' AND _commit_version <= 1)
  WHERE rn = 1 AND _change_type <> 'delete'
),
net AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _commit_version DESC) AS rn
    FROM contact_feed WHERE _change_type <> 'update_preimage' AND _commit_version > 1)
  WHERE rn = 1
),
j AS (
  SELECT s.CustomerID AS sid, s.FirstName AS sf, s.LastName AS sl, s.CompanyName AS sc, s.EmailAddress AS se,
         n.CustomerID AS nid, n.FirstName AS nf, n.LastName AS nl, n.CompanyName AS nc, n.EmailAddress AS ne,
         n._change_type AS kind, n._commit_timestamp AS ts,
         (s.FirstName IS NOT DISTINCT FROM n.FirstName AND s.LastName IS NOT DISTINCT FROM n.LastName
          AND s.CompanyName IS NOT DISTINCT FROM n.CompanyName AND s.EmailAddress IS NOT DISTINCT FROM n.EmailAddress) AS same
  FROM snap1 s FULL OUTER JOIN net n ON s.CustomerID = n.CustomerID
)
SELECT sid AS CustomerID, sf AS FirstName, sl AS LastName, sc AS CompanyName, se AS EmailAddress, (SELECT t FROM v1) AS valid_from,
       CASE WHEN nid IS NULL THEN NULL WHEN kind = 'delete' THEN ts WHEN same THEN NULL ELSE ts END AS valid_to
FROM j WHERE sid IS NOT NULL
UNION ALL
SELECT nid, nf, nl, nc, ne, ts + INTERVAL 1 SECOND, NULL
FROM j WHERE nid IS NOT NULL AND kind IN ('insert', 'update_postimage') AND (sid IS NULL OR NOT same)
