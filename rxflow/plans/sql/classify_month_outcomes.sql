-- Outcome of each requested month from its latest logged attempt.
WITH attempts AS (SELECT DISTINCT * FROM rx_fetch_log), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY attempted_at DESC, attempt_id DESC) AS r,
              count(DISTINCT attempt_id) OVER (PARTITION BY month) AS attempts
    FROM attempts
)
SELECT month,
       CASE WHEN http_status = 200 AND success THEN 'ok' WHEN http_status = 404 THEN 'not_found' ELSE 'error' END AS outcome,
       attempts, attempted_at AS last_attempt_at
FROM ranked WHERE r = 1
