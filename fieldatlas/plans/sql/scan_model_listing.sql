-- One row per listing row with its explore names in listing order, [] for a null or empty list.
SELECT name, project_name, label,
       COALESCE(list_transform(explores, lambda e: e.name), []::VARCHAR[]) AS explore_names
FROM model_listing
