-- Explores listed per model, largest first then by name; empty and null lists left out.
SELECT CAST(row_number() OVER (ORDER BY len(explores) DESC, name) AS INTEGER) AS rank,
       name AS model_name, project_name, CAST(len(explores) AS BIGINT) AS explore_count
FROM model_listing
WHERE len(explores) > 0
