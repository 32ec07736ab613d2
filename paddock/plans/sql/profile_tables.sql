-- Rows, column count and NULLs per column of every landed table (storage size and time excluded).
SELECT 'result_feed' AS table_name, 'topic' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("topic") AS null_count, count(*) = 0 AS is_empty FROM result_feed
UNION ALL SELECT 'result_feed' AS table_name, 'kafka_partition' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("kafka_partition") AS null_count, count(*) = 0 AS is_empty FROM result_feed
UNION ALL SELECT 'result_feed' AS table_name, 'kafka_offset' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("kafka_offset") AS null_count, count(*) = 0 AS is_empty FROM result_feed
UNION ALL SELECT 'result_feed' AS table_name, 'message_key' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("message_key") AS null_count, count(*) = 0 AS is_empty FROM result_feed
UNION ALL SELECT 'result_feed' AS table_name, 'raw_json' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("raw_json") AS null_count, count(*) = 0 AS is_empty FROM result_feed
UNION ALL SELECT 'result_feed' AS table_name, 'broker_ts' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("broker_ts") AS null_count, count(*) = 0 AS is_empty FROM result_feed
UNION ALL SELECT 'result_feed' AS table_name, '_ingested_at' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("_ingested_at") AS null_count, count(*) = 0 AS is_empty FROM result_feed
UNION ALL SELECT 'pushed_results' AS table_name, 'result_id' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("result_id") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'race_id' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("race_id") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'driver_id' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("driver_id") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'constructor_id' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("constructor_id") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'number' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("number") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'grid' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("grid") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'position' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("position") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'position_text' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("position_text") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'position_order' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("position_order") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'points' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("points") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'laps' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("laps") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'time' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("time") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'milliseconds' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("milliseconds") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'fastest_lap' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("fastest_lap") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'rank' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("rank") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'fastest_lap_time' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("fastest_lap_time") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'fastest_lap_speed' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("fastest_lap_speed") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, 'status_id' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("status_id") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, '_source_file' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("_source_file") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'pushed_results' AS table_name, '_produced_at' AS column_name, count(*) AS rows, 20 AS columns_count, count(*) - count("_produced_at") AS null_count, count(*) = 0 AS is_empty FROM pushed_results
UNION ALL SELECT 'race_files' AS table_name, 'raceId' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("raceId") AS null_count, count(*) = 0 AS is_empty FROM race_files
UNION ALL SELECT 'race_files' AS table_name, 'year' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("year") AS null_count, count(*) = 0 AS is_empty FROM race_files
UNION ALL SELECT 'race_files' AS table_name, 'round' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("round") AS null_count, count(*) = 0 AS is_empty FROM race_files
UNION ALL SELECT 'race_files' AS table_name, 'circuitId' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("circuitId") AS null_count, count(*) = 0 AS is_empty FROM race_files
UNION ALL SELECT 'race_files' AS table_name, 'name' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("name") AS null_count, count(*) = 0 AS is_empty FROM race_files
UNION ALL SELECT 'race_files' AS table_name, 'date' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("date") AS null_count, count(*) = 0 AS is_empty FROM race_files
UNION ALL SELECT 'race_files' AS table_name, 'time' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("time") AS null_count, count(*) = 0 AS is_empty FROM race_files
UNION ALL SELECT 'race_files' AS table_name, 'url' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("url") AS null_count, count(*) = 0 AS is_empty FROM race_files
UNION ALL SELECT 'race_files' AS table_name, '_source_file' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("_source_file") AS null_count, count(*) = 0 AS is_empty FROM race_files
UNION ALL SELECT 'race_files' AS table_name, '_ingested_at' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("_ingested_at") AS null_count, count(*) = 0 AS is_empty FROM race_files
UNION ALL SELECT 'circuit_files' AS table_name, 'circuitId' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("circuitId") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'circuit_files' AS table_name, 'circuitRef' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("circuitRef") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'circuit_files' AS table_name, 'name' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("name") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'circuit_files' AS table_name, 'location' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("location") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'circuit_files' AS table_name, 'country' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("country") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'circuit_files' AS table_name, 'lat' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("lat") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'circuit_files' AS table_name, 'lng' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("lng") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'circuit_files' AS table_name, 'alt' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("alt") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'circuit_files' AS table_name, 'url' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("url") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'circuit_files' AS table_name, '_source_file' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("_source_file") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'circuit_files' AS table_name, '_ingested_at' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("_ingested_at") AS null_count, count(*) = 0 AS is_empty FROM circuit_files
UNION ALL SELECT 'constructor_files' AS table_name, 'constructorId' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("constructorId") AS null_count, count(*) = 0 AS is_empty FROM constructor_files
UNION ALL SELECT 'constructor_files' AS table_name, 'constructorRef' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("constructorRef") AS null_count, count(*) = 0 AS is_empty FROM constructor_files
UNION ALL SELECT 'constructor_files' AS table_name, 'name' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("name") AS null_count, count(*) = 0 AS is_empty FROM constructor_files
UNION ALL SELECT 'constructor_files' AS table_name, 'nationality' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("nationality") AS null_count, count(*) = 0 AS is_empty FROM constructor_files
UNION ALL SELECT 'constructor_files' AS table_name, 'url' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("url") AS null_count, count(*) = 0 AS is_empty FROM constructor_files
UNION ALL SELECT 'constructor_files' AS table_name, '_source_file' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("_source_file") AS null_count, count(*) = 0 AS is_empty FROM constructor_files
UNION ALL SELECT 'constructor_files' AS table_name, '_ingested_at' AS column_name, count(*) AS rows, 7 AS columns_count, count(*) - count("_ingested_at") AS null_count, count(*) = 0 AS is_empty FROM constructor_files
UNION ALL SELECT 'driver_files' AS table_name, 'driverId' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("driverId") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'driver_files' AS table_name, 'driverRef' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("driverRef") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'driver_files' AS table_name, 'number' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("number") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'driver_files' AS table_name, 'code' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("code") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'driver_files' AS table_name, 'forename' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("forename") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'driver_files' AS table_name, 'surname' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("surname") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'driver_files' AS table_name, 'dob' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("dob") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'driver_files' AS table_name, 'nationality' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("nationality") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'driver_files' AS table_name, 'url' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("url") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'driver_files' AS table_name, '_source_file' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("_source_file") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'driver_files' AS table_name, '_ingested_at' AS column_name, count(*) AS rows, 11 AS columns_count, count(*) - count("_ingested_at") AS null_count, count(*) = 0 AS is_empty FROM driver_files
UNION ALL SELECT 'weather_responses' AS table_name, 'race_id' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("race_id") AS null_count, count(*) = 0 AS is_empty FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'latitude' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("latitude") AS null_count, count(*) = 0 AS is_empty FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'longitude' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("longitude") AS null_count, count(*) = 0 AS is_empty FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'request_date' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("request_date") AS null_count, count(*) = 0 AS is_empty FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'status_code' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("status_code") AS null_count, count(*) = 0 AS is_empty FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'hourly_time' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("hourly_time") AS null_count, count(*) = 0 AS is_empty FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'hourly_precipitation' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("hourly_precipitation") AS null_count, count(*) = 0 AS is_empty FROM weather_responses
UNION ALL SELECT 'weather_responses' AS table_name, 'fetched_at' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("fetched_at") AS null_count, count(*) = 0 AS is_empty FROM weather_responses
UNION ALL SELECT 'contact_feed' AS table_name, 'CustomerID' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("CustomerID") AS null_count, count(*) = 0 AS is_empty FROM contact_feed
UNION ALL SELECT 'contact_feed' AS table_name, 'FirstName' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("FirstName") AS null_count, count(*) = 0 AS is_empty FROM contact_feed
UNION ALL SELECT 'contact_feed' AS table_name, 'LastName' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("LastName") AS null_count, count(*) = 0 AS is_empty FROM contact_feed
UNION ALL SELECT 'contact_feed' AS table_name, 'CompanyName' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("CompanyName") AS null_count, count(*) = 0 AS is_empty FROM contact_feed
UNION ALL SELECT 'contact_feed' AS table_name, 'EmailAddress' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("EmailAddress") AS null_count, count(*) = 0 AS is_empty FROM contact_feed
UNION ALL SELECT 'contact_feed' AS table_name, '_change_type' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("_change_type") AS null_count, count(*) = 0 AS is_empty FROM contact_feed
UNION ALL SELECT 'contact_feed' AS table_name, '_commit_version' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("_commit_version") AS null_count, count(*) = 0 AS is_empty FROM contact_feed
UNION ALL SELECT 'contact_feed' AS table_name, '_commit_timestamp' AS column_name, count(*) AS rows, 8 AS columns_count, count(*) - count("_commit_timestamp") AS null_count, count(*) = 0 AS is_empty FROM contact_feed
UNION ALL SELECT 'article_revisions' AS table_name, 'page_id' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("page_id") AS null_count, count(*) = 0 AS is_empty FROM article_revisions
UNION ALL SELECT 'article_revisions' AS table_name, 'title' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("title") AS null_count, count(*) = 0 AS is_empty FROM article_revisions
UNION ALL SELECT 'article_revisions' AS table_name, 'requested_title' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("requested_title") AS null_count, count(*) = 0 AS is_empty FROM article_revisions
UNION ALL SELECT 'article_revisions' AS table_name, 'category' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("category") AS null_count, count(*) = 0 AS is_empty FROM article_revisions
UNION ALL SELECT 'article_revisions' AS table_name, 'url' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("url") AS null_count, count(*) = 0 AS is_empty FROM article_revisions
UNION ALL SELECT 'article_revisions' AS table_name, 'revision_id' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("revision_id") AS null_count, count(*) = 0 AS is_empty FROM article_revisions
UNION ALL SELECT 'article_revisions' AS table_name, 'fetched_at' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("fetched_at") AS null_count, count(*) = 0 AS is_empty FROM article_revisions
UNION ALL SELECT 'article_revisions' AS table_name, 'text' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("text") AS null_count, count(*) = 0 AS is_empty FROM article_revisions
UNION ALL SELECT 'article_revisions' AS table_name, '_source_file' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("_source_file") AS null_count, count(*) = 0 AS is_empty FROM article_revisions
UNION ALL SELECT 'article_revisions' AS table_name, '_ingested_at' AS column_name, count(*) AS rows, 10 AS columns_count, count(*) - count("_ingested_at") AS null_count, count(*) = 0 AS is_empty FROM article_revisions
UNION ALL SELECT 'eval_questions' AS table_name, 'id' AS column_name, count(*) AS rows, 6 AS columns_count, count(*) - count("id") AS null_count, count(*) = 0 AS is_empty FROM eval_questions
UNION ALL SELECT 'eval_questions' AS table_name, 'question' AS column_name, count(*) AS rows, 6 AS columns_count, count(*) - count("question") AS null_count, count(*) = 0 AS is_empty FROM eval_questions
UNION ALL SELECT 'eval_questions' AS table_name, 'expected_answer' AS column_name, count(*) AS rows, 6 AS columns_count, count(*) - count("expected_answer") AS null_count, count(*) = 0 AS is_empty FROM eval_questions
UNION ALL SELECT 'eval_questions' AS table_name, 'expected_title' AS column_name, count(*) AS rows, 6 AS columns_count, count(*) - count("expected_title") AS null_count, count(*) = 0 AS is_empty FROM eval_questions
UNION ALL SELECT 'eval_questions' AS table_name, 'category' AS column_name, count(*) AS rows, 6 AS columns_count, count(*) - count("category") AS null_count, count(*) = 0 AS is_empty FROM eval_questions
UNION ALL SELECT 'eval_questions' AS table_name, 'answerable' AS column_name, count(*) AS rows, 6 AS columns_count, count(*) - count("answerable") AS null_count, count(*) = 0 AS is_empty FROM eval_questions
UNION ALL SELECT 'ask_log' AS table_name, 'request_id' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("request_id") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'requested_at' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("requested_at") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'user_name' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("user_name") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'question' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("question") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'category_filter' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("category_filter") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'use_retrieval' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("use_retrieval") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'index_name' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("index_name") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'chunk_size' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("chunk_size") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'retrieved_chunk_ids' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("retrieved_chunk_ids") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'answer' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("answer") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'model' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("model") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'prompt_tokens' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("prompt_tokens") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'completion_tokens' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("completion_tokens") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'ask_log' AS table_name, 'latency_ms' AS column_name, count(*) AS rows, 14 AS columns_count, count(*) - count("latency_ms") AS null_count, count(*) = 0 AS is_empty FROM ask_log
UNION ALL SELECT 'user_roles' AS table_name, 'user_email' AS column_name, count(*) AS rows, 3 AS columns_count, count(*) - count("user_email") AS null_count, count(*) = 0 AS is_empty FROM user_roles
UNION ALL SELECT 'user_roles' AS table_name, 'role' AS column_name, count(*) AS rows, 3 AS columns_count, count(*) - count("role") AS null_count, count(*) = 0 AS is_empty FROM user_roles
UNION ALL SELECT 'user_roles' AS table_name, 'constructor_id' AS column_name, count(*) AS rows, 3 AS columns_count, count(*) - count("constructor_id") AS null_count, count(*) = 0 AS is_empty FROM user_roles
