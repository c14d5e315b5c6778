-- Pairs requested at least twice whose statuses (null as its own value) differ.
WITH responses AS (
    SELECT DISTINCT response_id, run_id, model_name, explore_name, status, fetched_at
    FROM explore_responses
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, explore_name
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM responses
),
grouped AS (
    SELECT model_name, explore_name,
           count(*) AS requests,
           count(DISTINCT run_id) AS runs,
           count(DISTINCT COALESCE(CAST(status AS VARCHAR), 'null')) AS outcomes,
           list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses,
           max(status) FILTER (WHERE rn = 1) AS latest_status
    FROM ranked
    GROUP BY model_name, explore_name
)
SELECT model_name, explore_name, CAST(requests AS BIGINT) AS requests, CAST(runs AS BIGINT) AS runs,
       COALESCE(statuses, []::INTEGER[]) AS statuses, latest_status
FROM grouped
WHERE requests >= 2 AND outcomes > 1
