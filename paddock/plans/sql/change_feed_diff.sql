-- Change rows turning the customer snapshot at version 100 into the one at version 200.
WITH a AS (SELECT CustomerID, FirstName, LastName, CompanyName, EmailAddress FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _commit_version DESC) AS rn
    FROM contact_feed WHERE _change_type <> 'update_preimage' AND _commit_version <= 100) WHERE rn = 1 AND _change_type <> 'delete'),
b AS (SELECT CustomerID, FirstName, LastName, CompanyName, EmailAddress FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _commit_version DESC) AS rn
    FROM contact_feed WHERE _change_type <> 'update_preimage' AND _commit_version <= 200) WHERE rn = 1 AND _change_type <> 'delete'),
ts AS (SELECT max(_commit_timestamp) AS t FROM contact_feed WHERE _commit_version = 200)
SELECT b.CustomerID, b.FirstName, b.LastName, b.CompanyName, b.EmailAddress, 'insert' AS _change_type, 200::BIGINT AS _commit_version, (SELECT t FROM ts) AS _commit_timestamp
FROM b WHERE b.CustomerID NOT IN (SELECT CustomerID FROM a)
UNION ALL
SELECT a.CustomerID, a.FirstName, a.LastName, a.CompanyName, a.EmailAddress, 'delete', 200, (SELECT t FROM ts) FROM a WHERE a.CustomerID NOT IN (SELECT CustomerID FROM b)
UNION ALL
SELECT a.CustomerID, a.FirstName, a.LastName, a.CompanyName, a.EmailAddress, 'update_preimage', 200, (SELECT t FROM ts) FROM a JOIN b USING (CustomerID) WHERE a.FirstName IS DISTINCT FROM b.FirstName OR a.LastName IS DISTINCT FROM b.LastName OR a.CompanyName IS DISTINCT FROM b.CompanyName OR a.EmailAddress IS DISTINCT FROM b.EmailAddress
UNION ALL
SELECT b.CustomerID, b.FirstName, b.LastName, b.CompanyName, b.EmailAddress, 'update_postimage', 200, (SELECT t FROM ts) FROM a JOIN b USING (CustomerID) WHERE a.FirstName IS DISTINCT FROM b.FirstName OR a.LastName IS DISTINCT FROM b.LastName OR a.CompanyName IS DISTINCT FROM b.CompanyName OR a.EmailAddress IS DISTINCT FROM b.EmailAddress
