-- One row per element of each model's explores array, with its 1-based position.
SELECT model_name, CAST(i AS INTEGER) AS position, explores[i].name AS explore_name, project_name
FROM (
    SELECT name AS model_name, project_name, explores,
           unnest(generate_series(1, len(explores))) AS i
    FROM model_listing
    WHERE len(explores) > 0
)
