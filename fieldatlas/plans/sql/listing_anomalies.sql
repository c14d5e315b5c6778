-- Empty lists, null lists, and explore names listed more than once in one model.
SELECT name AS model_name, 'empty' AS anomaly, CAST(NULL AS VARCHAR) AS explore_name,
       CAST(NULL AS BIGINT) AS occurrences
FROM model_listing WHERE explores IS NOT NULL AND len(explores) = 0
UNION ALL
SELECT name, 'null_list', NULL, NULL FROM model_listing WHERE explores IS NULL
UNION ALL
SELECT model_name, 'repeated', explore_name, CAST(count(*) AS BIGINT)
FROM (SELECT name AS model_name, unnest(explores).name AS explore_name FROM model_listing)
GROUP BY model_name, explore_name
HAVING count(*) > 1
