-- Newest revision of every page with its text normalised in order: CRLF to LF, no-break space
-- to space, runs of spaces and tabs to one space, spaces around LF removed, three or more LF
-- to two, outer whitespace stripped.
WITH newest AS (
  SELECT page_id, revision_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY revision_id DESC) AS rn FROM article_revisions
  ) WHERE rn = 1
)
SELECT page_id, revision_id,
       regexp_replace(
         regexp_replace(
           regexp_replace(
             regexp_replace(
               replace(replace(text, chr(13) || chr(10), chr(10)), chr(160), ' '),
             '[ \t]+', ' ', 'g'),
           ' *\n *', chr(10), 'g'),
         '\n{3,}', chr(10) || chr(10), 'g'),
       '^[\s\x1c-\x1f\x85]+|[\s\x1c-\x1f\x85]+$', '', 'g') AS clean_text
FROM newest
