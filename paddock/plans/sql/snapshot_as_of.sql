-- Customer table at the newest version: newest non-pre-image change per key, unless a delete.
WITH v AS (SELECT max(_commit_version) AS m FROM contact_feed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _commit_version DESC) AS rn
  FROM contact_feed, v
  WHERE _change_type <> 'update_preimage' AND _commit_version <= v.m
)
SELECT CustomerID, FirstName, LastName, CompanyName, EmailAddress, _commit_version AS last_version
FROM ranked WHERE rn = 1 AND _change_type <> 'delete'
