-- An expression: `name` stripped of white space and in lower case.
-- DuckDB lower-cases letter by letter, so a dotted capital I and a final sigma are handled first.
lower(regexp_replace(
    replace(regexp_replace(name, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
            'İ', 'i' || chr(775)),
    '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'))
