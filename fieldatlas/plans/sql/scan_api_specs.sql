-- Per snapshot: whether it is one JSON object with a definitions object, and its
-- definition and property counts (null when it does not parse).
WITH snapshots AS (
    SELECT snapshot_id, taken_at, spec_json,
           CASE WHEN json_valid(spec_json)
                THEN COALESCE(json_type(spec_json) = 'OBJECT' AND json_type(spec_json, '$.definitions') = 'OBJECT',
                              false)
                ELSE false END AS parsed
    FROM api_specs
),
per_definition AS (
    SELECT snapshot_id, unnest(map_values(CAST(CASE WHEN parsed THEN json_extract(spec_json, '$.definitions') END
                                   AS MAP(VARCHAR, JSON)))) AS d
    FROM snapshots
    WHERE parsed
),
counts AS (
    SELECT snapshot_id,
           CAST(count(*) AS BIGINT) AS definition_count,
           CAST(sum(CASE WHEN json_type(d, '$.properties') = 'OBJECT' THEN len(json_keys(d, '$.properties')) ELSE 0 END)
                AS BIGINT) AS property_count
    FROM per_definition
    GROUP BY snapshot_id
)
SELECT s.snapshot_id, s.taken_at, s.parsed,
       CASE WHEN s.parsed THEN COALESCE(c.definition_count, 0) END AS definition_count,
       CASE WHEN s.parsed THEN COALESCE(c.property_count, 0) END AS property_count
FROM snapshots s
LEFT JOIN counts c ON c.snapshot_id = s.snapshot_id
