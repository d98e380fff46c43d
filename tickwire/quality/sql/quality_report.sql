-- The last day of quality runs per check.
SELECT
    table_name,
    column_name,
    check_name,
    count(*) AS result_count,
    count(*) FILTER (status = 'pass') AS passed,
    count(*) FILTER (status = 'warn') AS warned,
    count(*) FILTER (status = 'fail') AS failed,
    count(*) FILTER (status = 'error') AS errored,
    sum(coalesce(failures, 0))::BIGINT AS total_failures,
    last(status ORDER BY detected_at, result_id) AS last_status,
    max(detected_at) AS last_detected_at
FROM (SELECT DISTINCT ON (result_id) * FROM check_results)
WHERE detected_at >= TIMESTAMP '2025-06-30' AND detected_at < TIMESTAMP '2025-07-01'
GROUP BY table_name, column_name, check_name
