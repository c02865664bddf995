-- The top-level members of each line that, stripped of white space, is one strict JSON object.
-- DuckDB's parser also takes trailing commas and NaN, so these are looked for outside strings.
WITH stripped AS (
    SELECT file_path, line_no, line_text,
           regexp_replace(line_text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS body
    FROM listen_lines
),
objects AS MATERIALIZED (
    SELECT file_path, line_no, body, body <> trim(line_text, E' \t') AS has_foreign_padding
    FROM stripped
    WHERE json_valid(body) AND body LIKE '{%'
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
)
SELECT file_path, line_no, body, has_foreign_padding, member.key, member.value, member.type
FROM objects LEFT JOIN json_each(body) AS member ON true
QUALIFY row_number() OVER (PARTITION BY file_path, line_no, member.key ORDER BY member.id DESC) = 1
