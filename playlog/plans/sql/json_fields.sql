-- The fields of each line and of its track_metadata; of repeated keys the last.
WITH top AS MATERIALIZED (FROM {{json_members}}),
nested AS (
    SELECT file_path, line_no, body, has_foreign_padding, member.key, member.value, member.type
    FROM (FROM top WHERE key = 'track_metadata' AND type = 'OBJECT') AS metadata,
         json_each(metadata.value) AS member
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no, member.key ORDER BY member.id DESC) = 1
)
SELECT file_path, line_no, body, has_foreign_padding, scope, key, value ->> '$' AS text,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS type
FROM (SELECT 'record' AS scope, * FROM top UNION ALL SELECT 'track_metadata', * FROM nested)
