-- Per run over distinct responses: requests, pairs, outcome classes, repeated pairs, time span.
WITH responses AS (
    SELECT DISTINCT response_id, run_id, model_name, explore_name, status, fetched_at
    FROM explore_responses
),
per_pair AS (
    SELECT run_id, model_name, explore_name,
           count(*) AS requests,
           count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
           count(*) FILTER (WHERE status = 404) AS not_found,
           count(*) FILTER (WHERE status IS NULL OR NOT (status BETWEEN 200 AND 299 OR status = 404)) AS other_failed,
           min(fetched_at) AS first_fetched_at,
           max(fetched_at) AS last_fetched_at
    FROM responses
    GROUP BY run_id, model_name, explore_name
)
SELECT run_id,
       CAST(sum(requests) AS BIGINT) AS requests,
       CAST(count(*) AS BIGINT) AS pairs,
       CAST(sum(ok) AS BIGINT) AS ok,
       CAST(sum(not_found) AS BIGINT) AS not_found,
       CAST(sum(other_failed) AS BIGINT) AS other_failed,
       CAST(count(*) FILTER (WHERE requests > 1) AS BIGINT) AS repeated_pairs,
       min(first_fetched_at) AS first_fetched_at,
       max(last_fetched_at) AS last_fetched_at
FROM per_pair
GROUP BY run_id
