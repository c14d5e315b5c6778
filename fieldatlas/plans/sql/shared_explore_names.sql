-- Explore names listed by at least two distinct models of one (non-null) project.
SELECT project_name, explore_name, CAST(count(DISTINCT model_name) AS BIGINT) AS model_count,
       list_sort(list(DISTINCT model_name)) AS models
FROM (
    SELECT project_name, name AS model_name, unnest(explores).name AS explore_name
    FROM model_listing
    WHERE project_name IS NOT NULL
)
GROUP BY project_name, explore_name
HAVING count(DISTINCT model_name) >= 2
