-- Per distinct listed pair with responses: the latest response (fetched_at, then response_id).
WITH pairs AS (
    SELECT DISTINCT name AS model_name, e.name AS explore_name
    FROM (SELECT name, unnest(explores) AS e FROM model_listing)
),
ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.model_name, r.explore_name
                                   ORDER BY r.fetched_at DESC, r.response_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM explore_responses) r
    WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.model_name = r.model_name AND p.explore_name = r.explore_name)
)
SELECT model_name, explore_name, response_id, run_id, status, body, error, fetched_at
FROM ranked
WHERE rn = 1
