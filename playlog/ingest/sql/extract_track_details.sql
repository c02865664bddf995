WITH lines AS MATERIALIZED (
    SELECT file_path, line_no, track_id FROM {{validated_lines}}
    WHERE reason IS NULL AND NOT list_contains({{null_tokens}}, track_id)
),
metadata AS MATERIALIZED (
    SELECT * FROM lines JOIN {{json_fields}} USING (file_path, line_no) WHERE scope = 'track_metadata'
),
info AS MATERIALIZED (
    SELECT track_id, member.key, member.value, member.type
    FROM (FROM metadata WHERE key = 'additional_info' AND type = 'object') AS parent, json_each(parent.text) AS member
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no, member.key ORDER BY member.id DESC) = 1
),
texts AS (
    SELECT track_id, key, {{normalised_name}} AS text, count(*) AS votes
    FROM (
        SELECT track_id, key, text AS name FROM metadata WHERE key = 'release_name' AND type = 'string'
        UNION ALL
        SELECT track_id, 'tags', tag.value ->> '$'
        FROM (FROM info WHERE key = 'tags' AND type = 'ARRAY') AS parent, json_each(parent.value) AS tag
        WHERE tag.type = 'VARCHAR'
    )
    WHERE text <> '' GROUP BY ALL
),
numbers AS (
    SELECT track_id, key, try_cast(value ->> '$' AS DOUBLE) AS number, count(*) AS votes
    FROM info
    WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND number = floor(number) AND number BETWEEN 1 AND 2147483647
    GROUP BY ALL
)
SELECT track_id, num_lines, release_name, duration_ms, track_number, coalesce(tags, []) AS tags
FROM (SELECT track_id, count(*) AS num_lines FROM lines GROUP BY ALL)
LEFT JOIN (
    SELECT track_id, first(text ORDER BY votes DESC, text) FILTER (key = 'release_name') AS release_name,
           list(text ORDER BY text) FILTER (key = 'tags') AS tags
    FROM texts GROUP BY ALL
) USING (track_id)
LEFT JOIN (
    SELECT track_id, (first(number ORDER BY votes DESC, number) FILTER (key = 'duration_ms'))::INT AS duration_ms,
           (first(number ORDER BY votes DESC, number) FILTER (key = 'tracknumber'))::INT AS track_number
    FROM numbers GROUP BY ALL
) USING (track_id)
