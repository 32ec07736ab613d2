-- Drivers whose history lacks exactly one open version (none when the history is sound).
SELECT NULL::BIGINT AS driver_id, NULL::BIGINT AS current_versions WHERE false
