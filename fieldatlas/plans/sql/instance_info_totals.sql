-- All models, empty ones included, and all listed explores (0 when none).
SELECT CAST(count(*) AS BIGINT) AS model_count,
       CAST(COALESCE(sum(COALESCE(len(explores), 0)), 0) AS BIGINT) AS explore_count
FROM model_listing
