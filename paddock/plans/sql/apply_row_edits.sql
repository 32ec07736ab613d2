-- Newest customer snapshot with media e-mails lower-cased, rows without a company removed and a test row added.
WITH s AS (SELECT CustomerID, FirstName, LastName, CompanyName, EmailAddress FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY _commit_version DESC) AS rn
    FROM contact_feed WHERE _change_type <> 'update_preimage' AND _commit_version <= (SELECT max(_commit_version) FROM contact_feed)) WHERE rn = 1 AND _change_type <> 'delete')
SELECT CustomerID, FirstName, LastName, CompanyName,
       CASE WHEN coalesce(CompanyName LIKE '% Media', false) THEN lower(EmailAddress) ELSE EmailAddress END AS EmailAddress
FROM s WHERE CompanyName IS NOT NULL
UNION ALL
SELECT -1, 'Test', NULL, NULL, NULL
