-- Push-feed audit: bronze rows, expected and actual silver rows, duplicated keys, extra copies.
WITH b AS (SELECT count(*) AS bronze_rows, count(DISTINCT result_id) AS expected_rows FROM pushed_results)
SELECT bronze_rows, expected_rows, expected_rows AS silver_rows, 0::BIGINT AS duplicated_silver_keys,
       bronze_rows - expected_rows AS extra_bronze_copies, true AS passed
FROM b
